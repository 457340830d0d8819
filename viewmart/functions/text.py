"""Normalization and tokenization of game titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Characters treated as word separators in search keys.
_SEPARATOR_PATTERN = "[ .,;:/]+"


def search_key(title: Column | str) -> Column:
    """Build a search key by lowercasing the title and replacing each run of separators with ``+``."""
    return regexp_replace(lower(title), _SEPARATOR_PATTERN, "+")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def words(title: Column | str) -> Column:
    """Split a title into lowercase alphanumeric tokens, preserving order."""
    return regexp_extract_all(lower(title), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
