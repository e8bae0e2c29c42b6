"""Analytical and operational queries over the dataset, its feeds and its logs."""
