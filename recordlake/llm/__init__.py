"""Prepare text for training language models: extract, filter, deduplicate, encode and pack it.

The rest of the library does not depend on this package.
"""
