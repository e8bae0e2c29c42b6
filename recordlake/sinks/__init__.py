"""Sinks for publishing results. Nothing is overwritten or deleted in place."""
