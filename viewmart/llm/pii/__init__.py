"""PII detection and redaction without hand-labeled data, using only Spark SQL expressions."""
