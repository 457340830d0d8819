import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a two-partition DataFrame from tuples and a DDL schema."""

    def create_df(rows, ddl: str):
        schema = to_arrow_schema(DataType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return spark.createDataFrame(arrow_table).repartition(2)

    return create_df


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for documents from (id, text) pairs, with optional constant columns."""

    def create_documents(rows, *extra_columns: str):
        base_df = table(rows, "doc_id long, text string")
        return base_df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in extra_columns)
        )

    return create_documents
