"""Materialize intermediate results on shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewmart.sources.filesystem import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to avoid recomputing it downstream.

    This also truncates the lineage and gives the optimizer accurate size statistics. The files are
    not deleted, since the caller may read the result at any later time.
    """
    return _write_and_read_parquet(rows, scratch_path(rows.sparkSession, prefix))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block.

    The files are deleted on exit, so long-running jobs do not fill up the scratch directory.
    """
    spark = rows.sparkSession
    with Folder(spark, _get_application_dir(spark)).temporary_subfolder() as path:
        yield _write_and_read_parquet(rows, f"{path}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _get_application_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/viewmart-{sc.applicationId}"


@functools.cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="viewmart-")
