"""Structured Streaming jobs. All resume after a restart without losing or duplicating rows."""
