"""Ad hoc SQL queries against a single published release."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from viewmart.schemas import STAR
from viewmart.sources.tables import Source, create_working_copy
from viewmart.sources.warehouse import Release

PARTNER_AUDIENCE_BY_GAME = """
SELECT game_id, game_title, count(*) AS streams, sum(views) AS views
FROM streams
JOIN games USING (game_id)
JOIN broadcasters USING (broadcaster_id)
JOIN time USING (time_id)
WHERE year = :year AND partner_status = :partners
GROUP BY game_id, game_title
"""


def run_sql(
    release: Release, query: str, parameters: Mapping | None = None
) -> DataFrame:
    """Run a query against the release's tables, binding ``:name`` markers to parameters.

    The tables are exposed as CTEs scoped to this statement, so later loads cannot change the
    result, analysts sharing a session stay isolated, and non-query statements fail to parse.
    """
    tables = {
        name: release.read(name) for name in release.schemas if name in query.lower()
    }
    tables |= {table.name: release.read(table) for table in STAR}
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return release.spark.sql(
        f"WITH {ctes} ({escaped_query}\n)", dict(parameters or {}), **tables
    )


def adhoc_warehouse_sql(
    spark: SparkSession, source: Source, query: str | None = None, **parameters
) -> DataFrame:
    """Run a query on the four warehouse tables. Defaults to partner audience by game in 2020."""
    if query is None:
        query = PARTNER_AUDIENCE_BY_GAME
        parameters = {"year": 2020, "partners": True, **parameters}
    if not isinstance(source, Release):
        source = create_working_copy(spark, source, None, *STAR).current()
    return run_sql(source, query, parameters)
