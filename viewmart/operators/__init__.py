"""Skew-resistant DataFrame operators that are independent of the broadcast domain model."""
