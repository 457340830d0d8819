"""Report constraint violations in the warehouse and in pending loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from viewmart.operators.constraints import audit_constraints, flag_missing_parents
from viewmart.schemas import PENDING_STREAMS, STAR
from viewmart.sources.tables import Source, read_table


def pk_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return null and duplicate stream ids per pending load; ``versions`` is 1 for exact copies."""
    return (
        read_table(spark, source, PENDING_STREAMS)
        .groupBy(*PENDING_STREAMS.columns)
        .count()
        .groupBy("load_date", "stream_id")
        .agg(
            expr("if(stream_id IS NULL, 'null_key', 'repeated_key') AS violation"),
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
        )
        .filter("stream_id IS NULL OR row_count > 1")
    )


def fk_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending rows that reference a broadcaster, game or time missing from its dimension."""
    dimensions = {
        table: read_table(spark, source, table) for table in PENDING_STREAMS.parents
    }
    foreign_keys = [table.key[0] for table in dimensions]
    flags = [f"missing_{key}" for key in foreign_keys]
    return (
        flag_missing_parents(read_table(spark, source, PENDING_STREAMS), dimensions)
        .filter(" OR ".join(flags))
        .select("load_date", "stream_id", *foreign_keys, *flags)
        .withColumnsRenamed({flag: flag.removesuffix("_id") for flag in flags})
    )


def warehouse_constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every primary key, not-null and foreign key constraint against the data."""
    return audit_constraints(
        {table: read_table(spark, source, table) for table in (*STAR, PENDING_STREAMS)}
    )
