import itertools

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import make_arrow_table, write_tables
from viewmart import Warehouse, build_session
from viewmart.schemas import Table

# Test inputs are too small to benefit from the optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a DST time zone to expose time-zone-dependent results."""
    settings = {
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.log.level": "OFF",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def frame(spark, tmp_path):
    """Return a DataFrame factory taking dicts and a table, or tuples and column type keywords."""
    file_counter = itertools.count()

    def create_df(rows, table: Table | None = None, **columns: str):
        if table is None:
            table, rows = Table("rows", columns), [
                dict(zip(columns, row)) for row in rows
            ]
        path = tmp_path / f"frame-{next(file_counter)}.parquet"
        pq.write_table(make_arrow_table(table, rows), path)
        return spark.read.schema(table.ddl).parquet(str(path))

    return create_df


@pytest.fixture
def store(warehouse, frame):
    """Return a function that publishes each table's dict rows to the test warehouse."""

    def publish(rows_by_table: dict[Table, list[dict]]):
        draft = warehouse.draft()
        for table, rows in rows_by_table.items():
            draft.borrow(table, frame(rows, table).inputFiles())
        return draft.publish()

    return publish


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
