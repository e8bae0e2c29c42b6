"""Flatten nested vulnerability records into one dataset, keep it up to date, and analyse it."""

__version__ = "0.3.0"
