"""Top-N ranking and deduplication by key.

Each task keeps only its local top rows per group before the shuffle, so it shuffles at most
``limit`` rows per group regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from viewmart.operators.skew import salt

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit:d}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def top_overall(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the global top rows with a leading ``place`` column, computed after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def top_with_total(
    df: DataFrame, group_col: str, member_col: str, measure_col: str, limit: int
) -> DataFrame:
    """Return each group's top members by measure, with the whole group's sum in ``total``.

    Ties go to the smaller member. Partial sums and top rows are computed per salt bucket first.
    """
    order_by = [desc(measure_col), member_col]
    salted_window = Window.partitionBy(group_col, "slice")
    partial_top_df = (
        df.withColumn("slice", salt(member_col))
        .withColumn(
            "slice_place", F.row_number().over(salted_window.orderBy(*order_by))
        )
        .withColumn("slice_total", F.sum(measure_col).over(salted_window))
        .filter(f"slice_place <= {limit:d}")
    )
    total = expr("sum(if(slice_place = 1, slice_total, 0))").over(
        Window.partitionBy(group_col)
    )
    return top_per_group(
        partial_top_df.select(*df.columns, total.alias("total")),
        [group_col],
        order_by,
        limit,
    )
