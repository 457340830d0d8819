"""Exact top-k maximum inner product search using a pivot-based distance index."""
