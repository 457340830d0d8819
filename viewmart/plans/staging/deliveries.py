"""Stage daily deliveries of snapshots that already have a typed schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from viewmart.functions.snapshots import required_batch_date
from viewmart.schemas import SNAPSHOTS
from viewmart.sources.warehouse import Release, Warehouse


def stage_deliveries(warehouse: Warehouse, snapshots: DataFrame) -> Release:
    """Write one delivery per ``batch_date`` to the staging table.

    Each delivery has its own partition. A redelivery overwrites that partition, so retries are
    idempotent. Duplicate rows within the input are preserved.
    """
    draft = warehouse.draft()
    draft.put(SNAPSHOTS, snapshots, required_batch_date())
    return draft.publish()


def summarize_deliveries(snapshots: DataFrame) -> DataFrame:
    """Return row, stream, view and late-row totals per delivery for source reconciliation."""
    return snapshots.groupBy("batch_date").agg(
        count("*").alias("staged_rows"),
        count_distinct("stream_id").alias("streams"),
        F.sum("views").alias("views"),
        expr("count_if(date(captured_at) < batch_date) AS late_rows"),
    )
