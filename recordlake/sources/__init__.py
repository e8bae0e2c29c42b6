"""Input readers for Parquet tables, streams and raw upstream files."""
