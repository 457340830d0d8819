"""Order-dependent operations on groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lag,
    lead,
    log1p,
    signum,
    struct,
    to_date,
    when,
)

# Each range is 0.4% wider than the last, so fewer than 23,000 ranges cover all 64-bit integers.
_RANGES_PER_LOG_UNIT = 256


def with_rank_positions(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the per-group cumulative counts needed to compute exact ranks and quantiles.

    ``histogram`` has one row per group and non-null numeric value, counted in ``occurrences``.
    Adds ``below``, the total occurrences of smaller values in the group, and ``group_size``.

    Cumulative sums are computed within narrow value ranges, then offset by the totals of the lower
    ranges. The histogram is scanned twice.
    """
    signed_log = signum(value_col) * log1p(F.abs(col(value_col).cast("double")))
    range_index = floor(signed_log * _RANGES_PER_LOG_UNIT).alias("number")
    binned_df = histogram.withColumn(
        "range", struct(struct(*group_cols).alias("owner"), range_index)
    )

    group_window = Window.partitionBy("range.owner")
    offsets_df = (
        binned_df.groupBy("range")
        .agg(F.sum("occurrences").alias("size"))
        .select(
            "range",
            (
                F.sum("size").over(group_window.orderBy("range.number")) - col("size")
            ).alias("offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    running_count = F.sum("occurrences").over(
        Window.partitionBy("range").orderBy(value_col)
    )
    count_below = col("offset") + running_count - col("occurrences")
    return (
        binned_df.join(offsets_df, "range")
        .withColumn("below", count_below)
        .drop("range", "offset")
    )


def detect_state_changes(
    observations: DataFrame, key: str, timestamp_col: str, state_col: str
) -> DataFrame:
    """Return observations whose state differs from the key's prior one, added as ``previous``.

    Expects one observation per key and timestamp. Windows are partitioned by key and day, and only
    the first and last observations of each day are compared across days.
    """
    snapshot = struct(timestamp_col, state_col)
    day = to_date(timestamp_col)
    daily_window = Window.partitionBy(key, day).orderBy(timestamp_col)
    has_changed = col(state_col) != col("previous")[state_col]
    windowed_df = observations.withColumns(
        {
            "previous": lag(snapshot).over(daily_window),
            "following": lead(timestamp_col).over(daily_window),
        }
    )
    is_day_boundary = isnull("previous") | isnull("following")
    boundary_window = Window.partitionBy(key, when(~is_day_boundary, day)).orderBy(
        timestamp_col
    )
    return (
        windowed_df.filter(is_day_boundary | has_changed)
        .withColumn(
            "previous", coalesce("previous", lag(snapshot).over(boundary_window))
        )
        .filter(has_changed)
        .drop("following")
    )
