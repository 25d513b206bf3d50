"""Fitting, scoring and explaining regression forests."""
