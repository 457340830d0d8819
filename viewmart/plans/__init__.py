"""Batch jobs and reports.

Functions whose first parameters are ``(spark, source)`` run a complete job on the tables in
``source``, which is a directory of Parquet tables or a published release. Jobs that write also
accept ``target``, the output warehouse location, and default to a new temporary warehouse.
The source is never modified.
"""
