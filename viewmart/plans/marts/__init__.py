"""Materialized aggregates that dashboards query instead of the fact table."""
