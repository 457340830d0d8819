"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skip the pre-write sort when a task writes to only a few delivery partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # One load compiles more plans than the default 100, and a backfill reuses them for each day.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column quadruples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default buffer sizes assume short rows. With large text values, each buffer uses tens of
# megabytes per task, and the executor and its Python workers retain off-heap buffers afterwards.
TEXT_BUFFER_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the library's default config, which does not affect results."""
    builder = SparkSession.builder.appName("viewmart").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_text_buffers(spark: SparkSession) -> None:
    """Configure the session to process large text values in small batches. Results are unaffected.

    User-set values are preserved. The applied settings are not reverted because evaluation is lazy.
    """
    for name, value in TEXT_BUFFER_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order.

    This overlaps one step's straggler tasks with work from the others. If a step fails, its
    exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def worked_ahead(
    spark: SparkSession, step: Callable, items: Iterable
) -> Iterator[Iterator]:
    """Yield an ordered iterator of ``step(item)`` results, prefetched on a background thread."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        with closing(
            pool.map(inheritable_thread_target(spark)(step), items)
        ) as results:
            yield results
