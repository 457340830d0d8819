"""Helpers for reading the sample corpus without Spark."""

import hashlib

import pyarrow.parquet as pq

from tests.support import get_sample_dir

SCALE_FACTOR = "sf0.01"


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_sample_dir(SCALE_FACTOR)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table)))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
