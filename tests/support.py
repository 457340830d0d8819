"""Helpers for building small test tables and comparing results against reference SQL."""

import os
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from viewmart import schemas
from viewmart.schemas import Table

INPUT_TABLES = (
    *schemas.STAR,
    schemas.SNAPSHOTS,
    schemas.PENDING_STREAMS,
    schemas.SNAPSHOT_LINES,
    schemas.SEARCHES,
    schemas.CATALOG,
    schemas.TITLE_REVIEWS,
)

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(38,10)": pa.decimal128(38, 10),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from row dictionaries, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write all input tables as Parquet, empty unless rows are given, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        path = data_dir / f"{table.export_name or table.name}.parquet"
        pq.write_table(make_arrow_table(table, rows_by_table.get(table, [])), path)
    return str(data_dir)


def run_duckdb(data_dir: str, query: str):
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        name = table.export_name or table.name
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query)


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order, nulls first."""

    def sort_key(row: tuple) -> list:
        return [(value is not None, _to_comparable(value)) for value in row]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, within float tolerance."""
    expected = run_duckdb(data_dir, query)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = sorted_rows(actual_df)
    expected_rows = sorted_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row)), (
                actual_row,
                expected_row,
            )
    assert len(actual_rows) == len(expected_rows)


def run_concurrently(
    checks: Mapping[Hashable, Callable[[], object]],
) -> dict[Hashable, Future]:
    """Run small jobs in a thread pool, since each is dominated by single-threaded query planning."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check) for name, check in checks.items()}


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return repr(value) if isinstance(value, list | dict) else value


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
