"""Array column expressions that run in near-linear time in the size of a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once. Spark does not reuse subexpressions in lambdas."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array, such as a running sum or maximum, by recursive doubling.

    Appending to an accumulator instead would copy it for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        distance = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda value, index: when(index < distance, value).otherwise(
                combine(get(acc, index - distance), value)
            ),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Extra fields come from the first span in each group."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans, lambda s, i: (i == 0) | (s["start"] > get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            first_spans, merged_ends, lambda s, end: s.withField("end", end)
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )
