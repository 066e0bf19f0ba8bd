"""Classifiers and the Spark jobs that fit, cross-validate and tune them."""
