import itertools
import operator

from pyspark.sql.functions import col

from tests.support import sorted_rows
from viewmart.llm.columns import merge_spans, prefix_scan
from viewmart.llm.prefilter import prefilter_by_keys


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(table):
    arrays = [list(range(3, 3 + size)) for size in range(20)]
    df = table(enumerate(arrays), "id int, numbers array<long>")
    sums = dict(df.select("id", prefix_scan(col("numbers"), operator.add)).collect())
    assert sums == {
        size: list(itertools.accumulate(array)) for size, array in enumerate(arrays)
    }


def test_merges_overlapping_adjacent_and_nested_spans(table):
    spans = [
        {"start": a, "end": b}
        for a, b in [(9, 12), (0, 8), (2, 3), (5, 6), (12, 13), (0, 8)]
    ]
    df = table([(spans,)], "spans array<struct<start: int, end: int>>")
    assert df.select(merge_spans(col("spans"))).first()[0] == [(0, 8), (9, 13)]


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    filtered_rows = sorted_rows(
        prefilter_by_keys(spark.range(30_000), spark.range(0, 30_000, 3), "id")
    )
    assert {(key,) for key in range(0, 30_000, 3)} <= set(filtered_rows)
    assert len(filtered_rows) < 10_100
