"""Readers and writers for tables, archives, CSV exports, baselines, run logs and models."""
