"""Column expressions for detecting and redacting PII spans.

The expressions depend only on the row's own text, so they need no shuffle and are unaffected by
other columns or duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from viewmart.llm.columns import let, merge_spans, prefix_scan
from viewmart.llm.pii.candidates import BASE_PII_TYPES, PII_TYPES, candidates
from viewmart.llm.pii.model import SpanClassifier

# Spark scans a string from the start to find an offset, so texts are split into pages of this size.
_PAGE_SIZE = 512


def find_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return an array of ``kind, start, end, base`` structs, sorted by PII type and start.

    Matches of the base types are included if and only if they are valid. A candidate of any other
    type is included if the classifier accepts it and it is not contained in another span. The
    array is empty for a null or empty text.
    """
    type_names = array(*(lit(pii_type.name) for pii_type in PII_TYPES))

    def is_base(candidate: Column) -> Column:
        return candidate["kind"].isin([pii_type.name for pii_type in BASE_PII_TYPES])

    def is_pii(candidate: Column) -> Column:
        return when(is_base(candidate), candidate["valid"]).otherwise(
            classifier.chance(candidate) >= 0.5
        )

    def position_sort_key(candidate: Column) -> Column:
        return struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("back"),
            (~is_base(candidate)).alias("added"),
            array_position(type_names, candidate["kind"]).cast("int").alias("rank"),
        )

    def drop_nested(spans: Column, running_min: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: ~span["added"]
            | (i == 0)
            | (span["back"] < get(running_min, i - 1)),
        )

    def type_sort_key(span: Column) -> Column:
        return struct(
            span["rank"].alias("rank"),
            element_at(type_names, span["rank"]).alias("kind"),
            span["start"].alias("start"),
            (-span["back"]).alias("end"),
            (~span["added"]).alias("base"),
        )

    accepted = F.filter(candidates(text), is_pii)
    pii_spans = let(
        sort_array(transform(accepted, position_sort_key)),
        lambda spans: let(
            prefix_scan(spans["back"], least),
            lambda running_min: drop_nested(spans, running_min),
        ),
    )
    return transform(
        sort_array(transform(pii_spans, type_sort_key)),
        lambda span: span.dropFields("rank"),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its type, e.g. ``[EMAIL]``. Overlapping spans use the first's type."""

    def slice_pages(pages: Column, start: Column, end: Column) -> Column:
        page_indices = sequence(
            (start / _PAGE_SIZE).cast("int"), (end / _PAGE_SIZE).cast("int")
        )
        page_text = array_join(transform(page_indices, lambda i: get(pages, i)), "")
        return substr(page_text, start % _PAGE_SIZE + 1, end - start)

    def replace_spans(merged: Column, pages: Column) -> Column:
        def build_fragment(index: Column) -> Column:
            previous = get(merged, index - 1)
            current = get(merged, index)
            end = coalesce(current["start"], size(pages) * _PAGE_SIZE)
            label = concat(lit("["), upper(current["kind"]), lit("]"))
            return concat_ws(
                "", slice_pages(pages, coalesce(previous["end"], lit(0)), end), label
            )

        return array_join(transform(sequence(lit(0), size(merged)), build_fragment), "")

    def redact_if_needed(merged: Column) -> Column:
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
        redacted = let(pages, lambda bound_pages: replace_spans(merged, bound_pages))
        return when(size(merged) > 0, redacted).otherwise(text)

    def reorder_fields(span: Column) -> Column:
        return struct(*(span[field].alias(field) for field in ("start", "end", "kind")))

    return let(merge_spans(transform(spans, reorder_fields)), redact_if_needed)


def redact_documents(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Redact the ``text`` column, preserving all rows and other columns. Null text stays null."""
    text = documents["text"]
    return documents.withColumn("text", redact(text, find_pii_spans(text, classifier)))
