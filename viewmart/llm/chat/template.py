"""Chat template formatting and parsing.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Control tokens inside a role or text are escaped with a backslash after the ``<``; already escaped
ones get an extra backslash. This prevents content from opening or closing a turn and leaves all
other text unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    zip_with,
)

START_TOKEN = "<|im_start|>"
END = "<|im_end|>\n"

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+\|(?:im_start|im_end|endoftext)\|>)"


def escape_control_tokens(text: Column) -> Column:
    return regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape_control_tokens(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def header(role: Column) -> Column:
    """Build a turn's header line. Newlines and percent signs in the role are percent-encoded."""
    encoded_role = regexp_replace(
        regexp_replace(escape_control_tokens(role), "%", "%25"), "\n", "%0A"
    )
    return concat(lit(START_TOKEN), encoded_role, lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window back into the original ``role`` and ``text`` of each turn."""

    def decode_turn(role: Column, text: Column) -> Column:
        role = regexp_replace(regexp_replace(role, "%0A", "\n"), "%25", "%")
        return struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(text).alias("text"),
        )

    turn_pattern = lit(r"(?s)<\|im_start\|>([^\n]*+)\n(.*?)<\|im_end\|>\n")
    roles, texts = (
        regexp_extract_all(formatted, turn_pattern, group) for group in (1, 2)
    )
    return zip_with(roles, texts, decode_turn)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract the original, unescaped text covered by each span of a loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape_control_tokens(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return transform(spans, extract_span)
