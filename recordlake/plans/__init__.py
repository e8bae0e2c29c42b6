"""Batch jobs that build and refresh the dataset and maintain its data folder."""
