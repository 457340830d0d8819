"""A star-schema warehouse of live game broadcasts, built and queried with Spark."""

from viewmart.session import build_session
from viewmart.sources.warehouse import Release, Warehouse

__all__ = ["Release", "Warehouse", "build_session"]
