"""Replay historical data through a streaming job to backfill its tables."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewmart.functions.snapshots import required_batch_date
from viewmart.schemas import SNAPSHOTS, Table
from viewmart.sources.filesystem import Folder, escape_glob
from viewmart.sources.scratch import scratch_path
from viewmart.sources.tables import Source, read_table
from viewmart.sources.warehouse import Release, Warehouse

NUM_REPLAY_RUNS = 3

StartJob = Callable[[DataFrame, Warehouse], StreamingQuery]

# By default, the file source ignores files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession, landing_path: str, table: Table
) -> DataFrame:
    """Read the Parquet files under a landing directory as a stream.

    A batch moved in with a single directory rename is processed entirely in one micro-batch.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    return reader.schema(table.ddl).parquet(escape_glob(landing_path))


def replay(
    start_query: StartJob, warehouse: Warehouse, df: DataFrame, chunk_col: Column
) -> Release:
    """Split ``df`` by ``chunk_col`` and replay the chunks in ascending order over several runs.

    Each run stops after processing all available data, and the next resumes from its checkpoint.
    """
    spark = warehouse.spark
    table = Table("replayed", dict(df.dtypes))
    landing_dir = Folder(spark, scratch_path(spark, "replay"))
    chunked_df = df.withColumn("portion", chunk_col)
    chunked_df.write.partitionBy("portion").parquet(landing_dir.path("waiting"))
    chunk_dirs = landing_dir.names("waiting/portion=*")
    chunks_per_run = math.ceil(len(chunk_dirs) / NUM_REPLAY_RUNS)

    landing_dir.make("arrived")
    for run in range(NUM_REPLAY_RUNS):
        for name in chunk_dirs[run * chunks_per_run : (run + 1) * chunks_per_run]:
            landing_dir.rename(f"waiting/{name}", f"arrived/{name}")
        start_query(
            read_landing_stream(spark, landing_dir.path("arrived"), table), warehouse
        ).awaitTermination()
    return warehouse.current()


def replay_deliveries(
    start_query: StartJob, warehouse: Warehouse, source: Source, columns: Iterable[str]
) -> Release:
    """Replay the source's daily snapshot batches, selecting only the columns the job needs."""
    snapshots = read_table(warehouse.spark, source, SNAPSHOTS).select(
        *columns, "batch_date"
    )
    return replay(start_query, warehouse, snapshots, required_batch_date())
