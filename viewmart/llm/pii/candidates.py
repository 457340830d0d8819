"""Extract candidate PII spans from text.

All patterns run in linear time and constant stack space: quantifiers are possessive, and
lookbehinds prevent retrying a match inside a character run that has already failed.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from viewmart.llm.columns import let, prefix_scan

# Number of characters before a span that are passed to the context labeling functions.
CONTEXT_CHARS = 40


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


class PiiType(NamedTuple):
    """A PII type and its regex. ``hint`` names a cheap prefilter that any matching text passes."""

    name: str
    pattern: str
    hint: str | None = None
    is_valid: Callable[[Column], Column] | None = None


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_AREA_CODE_PHONE_PATTERN = r"(?:\+\d{1,3} )?\(\d{3}\) ?\d{3}-\d{4}"
_DIGIT_GROUPS_PATTERN = r"[(\d](?:[ ()./-]{0,2}+\d){6,14}+"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

# For these types, ``is_valid`` alone determines whether a match is PII.
BASE_PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        lambda value: lit(True),
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "digit",
        _has_valid_octets,
    ),
    PiiType("card", "[0-9](?:[ -]?[0-9])++", "digit", _is_card_number),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "plus_sign",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)

# The remaining types are decided by the classifier. Some recover values that a base pattern misses
# when it greedily consumes an adjacent number.
PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType(
        "payment_card",
        r"\d(?<!\w.)\d{3}(?:\d{11,12}+|([ -])\d{4}\1\d{4}\1\d{4})(?!\w)",
        "digit",
        _passes_luhn,
    ),
    PiiType(
        "number",
        rf"(?=[+(\d])(?<![\w+.-])(?:{_AREA_CODE_PHONE_PATTERN}|{_DIGIT_GROUPS_PATTERN})(?!\w)",
        "digit",
    ),
    PiiType(
        "spelled_email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        "spelled_at",
    ),
    PiiType(
        "account",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}+(?: ?\d{1,3})?+",
        "digit",
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})[A-Za-z_-]*+[0-9][\w-]*+(?<![0-9]{16})",
        "digit",
    ),
    PiiType(
        "address",
        rf"[0-9](?<![\w.].)[0-9]{{0,4}}+(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}+",
        "digit",
    ),
    PiiType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?:[ -]{_CAPITALIZED_WORD_PATTERN}){{1,3}}+(?!\p{{L}})",
    ),
)


def candidates(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each PII type, grouped by type.

    Each match has a ``kind``, ``start`` and ``end`` offsets in code points, its ``value``, the
    lowercase context ``before`` it (bounded by the previous match), and a ``valid`` flag, which is
    null if the type has no validator.
    """
    hints = struct(
        text.contains("@").alias("at_sign"),
        text.contains("+").alias("plus_sign"),
        (text.contains("[at") | text.contains("(at")).alias("spelled_at"),
        text.rlike("[0-9]").alias("digit"),
    )
    return let(
        hints,
        lambda flags: concat(
            *(_find_matches(text, pii_type, flags) for pii_type in PII_TYPES)
        ),
    )


def _find_matches(text: Column, pii_type: PiiType, hints: Column) -> Column:
    """Find spans of one type. Offsets are cumulative lengths of alternating gaps and matches."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = get(values, index)
            valid = (
                pii_type.is_valid(value)
                if pii_type.is_valid
                else lit(None).cast("boolean")
            )
            return struct(
                lit(pii_type.name).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                lower(right(get(gaps, index), lit(CONTEXT_CHARS))).alias("before"),
                valid.alias("valid"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_span)

    def build_spans_if_matched(values: Column) -> Column:
        spans = let(
            split(text, pii_type.pattern), lambda gaps: build_spans(values, gaps)
        )
        return when(size(values) > 0, spans).otherwise(array())

    values = regexp_extract_all(text, lit(pii_type.pattern), 0)
    return let(
        when(hints[pii_type.hint], values) if pii_type.hint else values,
        build_spans_if_matched,
    )
