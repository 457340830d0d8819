"""Create the warehouse and import existing tables and feeds."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators.constraints import ConstraintError
from viewmart.schemas import STAGING, STAR, STREAMS, Table
from viewmart.session import run_concurrently
from viewmart.sources.tables import Source, table_paths, get_target_warehouse
from viewmart.sources.warehouse import Draft, Release, Warehouse

CONSTRAINTS = "constraints"


def create_warehouse(
    spark: SparkSession,
    source: Source | None,
    target: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Create the five tables, import existing rows from ``source`` if given, and describe them."""
    warehouse = get_target_warehouse(spark, target)
    release = initialise(warehouse, reset)
    if source is not None:
        release = take_over(warehouse, source, *STAR)
    return describe_warehouse(release)


def initialise(warehouse: Warehouse, reset: bool = False) -> Release:
    """Publish empty tables with their constraints.

    Raises if the warehouse already exists, unless ``reset`` is set. A reset drops all tables and
    load progress from the new release but deletes no files, so earlier releases remain readable.
    """
    if warehouse.latest() and not reset:
        raise FileExistsError(
            f"{warehouse.folder.location} holds a warehouse; ask for a reset"
        )
    draft = warehouse.draft(empty=True)
    tables = (STAGING, *STAR)
    draft.notes[CONSTRAINTS] = {
        table.name: {
            "primary_key": table.key,
            "required": table.key + table.not_null,
            "foreign_keys": {parent.key[0]: parent.name for parent in table.parents},
        }
        for table in tables
    }
    return _write_and_publish(draft, tables)


def take_over(warehouse: Warehouse, source: Source, *tables: Table) -> Release:
    """Overwrite the given tables with exact copies from ``source``."""
    draft = warehouse.draft()
    for table in tables:
        draft.borrow(table, table_paths(source, table))
    return _write_and_publish(draft, tables)


def drop_table(warehouse: Warehouse, table_name: str) -> Release:
    """Publish a release without the table. The fact table must be dropped before any dimension."""
    draft = warehouse.draft()
    if STREAMS.name in draft.parts and any(
        table_name == parent.name for parent in STREAMS.parents
    ):
        raise ConstraintError(f"{STREAMS.name} depends on {table_name}")
    draft.drop(table_name)
    return draft.publish()


def import_feed(
    warehouse: Warehouse, table: Table, path: str, file_format: str = "parquet"
) -> Release:
    """Append Parquet or JSON Lines files to a feed table. Any type mismatch fails the import."""
    reader = (
        warehouse.spark.read.format(file_format)
        .schema(table.ddl)
        .option("mode", "FAILFAST")
    )
    draft = warehouse.draft()
    draft.append(table, reader.load(path))
    return draft.publish()


def describe_warehouse(release: Release) -> DataFrame:
    """Return the stored type, constraints and non-null count of each column in the five tables."""

    def describe_table(table_name: str, constraints: dict) -> DataFrame:
        df = release.read(table_name)
        structs_sql = ", ".join(
            f"struct('{table_name}' AS table_name, '{column}' AS column_name, {position} AS column_no,"
            f" '{dtype}' AS data_type, {column in constraints['primary_key']} AS is_primary_key,"
            f" {column in constraints['required']} AS is_required, count(`{column}`) AS filled_rows)"
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        )
        return df.selectExpr(f"array({structs_sql}) AS described").selectExpr(
            "inline(described)"
        )

    table_constraints = release.notes[CONSTRAINTS].items()
    return reduce(
        DataFrame.union,
        (describe_table(name, constraints) for name, constraints in table_constraints),
    )


def _write_and_publish(draft: Draft, tables: tuple[Table, ...]) -> Release:
    write_tasks = (partial(draft.replace, table, draft.read(table)) for table in tables)
    run_concurrently(draft.spark, *write_tasks)
    return draft.publish()
