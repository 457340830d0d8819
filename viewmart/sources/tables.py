"""Read a job's input tables from a directory of Parquet tables or a published release."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.schemas import Table
from viewmart.sources.filesystem import escape_glob
from viewmart.sources.scratch import scratch_path
from viewmart.sources.warehouse import Release, Warehouse

Source = str | Release


def is_release_of(source: Source, warehouse: Warehouse) -> bool:
    """Return whether the source is a release of the given warehouse."""
    location = warehouse.folder.location
    return isinstance(source, Release) and source.warehouse.folder.location == location


def table_paths(source: Source, table: Table) -> list[str]:
    """Return the file or directory paths of a table in the source."""
    if isinstance(source, Release):
        return source.paths(table)
    return [f"{source}/{table.export_name or table.name}.parquet"]


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    if isinstance(source, Release):
        return source.read(table)
    return spark.read.schema(table.ddl).parquet(
        *map(escape_glob, table_paths(source, table))
    )


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def read_pruned_table(
    spark: SparkSession, source: Source, table: Table, df: DataFrame
) -> DataFrame:
    """Read a table, pruning to the partitions that ``df`` maps to if the source is a release."""
    if isinstance(source, Release):
        return source.read(table, source.parts_holding(table, df))
    return read_table(spark, source, table)


def get_target_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Return the warehouse at ``target``, defaulting to a new one in the scratch directory."""
    return Warehouse(spark, target or scratch_path(spark, "warehouse"))


def create_working_copy(
    spark: SparkSession, source: Source, target: str | None, *tables: Table
) -> Warehouse:
    """Return the target warehouse, with any missing tables shallow-cloned from the source.

    No data is copied until a table is modified, and the source is never written to.
    """
    warehouse = get_target_warehouse(spark, target)
    draft = warehouse.draft()
    missing_tables = [table for table in tables if table.name not in draft.parts]
    for table in missing_tables:
        draft.borrow(table, table_paths(source, table))
    if missing_tables:
        draft.publish()
    return warehouse
