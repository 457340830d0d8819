"""Utilities for handling data skew and controlling partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

NUM_SALTS = 1024

_TASKS_PER_CORE = 4
_GROUPS_PER_TASK = 1 << 19


def salt(*columns: str, count: int | Column = NUM_SALTS) -> Column:
    """Return a salt in ``[0, count)``, hashed from the row so task retries are deterministic."""
    return pmod(xxhash64(*columns), lit(count))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before a fan-out or expensive computation.

    Adaptive query execution (AQE) sizes tasks by input and would coalesce it into one partition.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return df.repartition(min(shuffle_partitions, max_partitions), *keys)


def repartition_for_aggregation(
    df: DataFrame, num_groups: int, *keys: str
) -> DataFrame:
    """Repartition rows that will fan out and then be aggregated into up to ``num_groups`` groups.

    AQE sizes tasks by their input before the fan-out. Scaling the partition count with the number
    of groups instead keeps each task's hash table bounded as the data grows.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_cores, math.ceil(num_groups / _GROUPS_PER_TASK)), *keys
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that it runs on the executors without a broadcast.

    Spark estimates a narrow projection of a large table as small enough to broadcast. A job that
    joins it for every delivery would collect it to the driver each time.
    """
    return df.hint("merge")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split the skewed partitions of ``df``.

    Spark splits a skewed partition only if both sides are shuffled specifically for the join and
    no downstream operator relies on its partitioning. That excludes the common cases of a lookup
    just aggregated by the join key, or a result grouped by it. Adding a hash of the key to the join
    keys gives the join its own partitioning. A lookup Spark measures as small is still broadcast.
    """
    left, right = (
        side.withColumn("key_hash", xxhash64(key)) for side in (df, lookup_df)
    )
    return left.join(right, [key, "key_hash"], how).drop("key_hash")
