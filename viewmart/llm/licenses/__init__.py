"""Detect licenses by sentence matching, using only Spark SQL expressions."""
