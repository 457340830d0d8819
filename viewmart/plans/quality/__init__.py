"""Data quality checks and profiles that preview a load or diagnose problems in its input."""
