"""Cumulative daily loads that cover all rows delivered so far and retry unresolved title lookups.

A stream dropped during a search service outage therefore reaches the fact table on a later day
without being redelivered. Earlier deliveries are never reread. Instead, three state tables hold
the snapshot count per title and the top-ranked snapshot per broadcaster and per stream.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from viewmart.functions.dates import parse_date
from viewmart.operators.ordered import with_rank_positions
from viewmart.operators.skew import with_shuffle_hint, skew_join
from viewmart.plans.loading.batches import merge_and_validate_streams
from viewmart.plans.loading.broadcasters import (
    deduplicate_broadcaster_snapshots,
    build_broadcaster_rows,
    merge_broadcasters,
)
from viewmart.plans.loading.games import merge_games_from_search
from viewmart.plans.loading.star import backlog, commit_load
from viewmart.plans.loading.streams import (
    BEST_SNAPSHOTS,
    merge_best_snapshots,
    resolve_game_ids,
)
from viewmart.plans.loading.times import add_times, distinct_start_times
from viewmart.plans.staging.deliveries import stage_deliveries
from viewmart.plans.titles.searches import (
    parse_first_hits,
    aggregate_staged_titles,
    join_search_results,
)
from viewmart.schemas import (
    BROADCASTERS,
    GAMES,
    SEARCHES,
    SNAPSHOT_FIELDS,
    SNAPSHOTS,
    STAGED_SNAPSHOTS_WITH_SOURCE,
    STAR,
    STREAMS,
    VERSIONED_STREAMS,
    Table,
)
from viewmart.session import run_concurrently
from viewmart.sources.scratch import materialize, temporary_table
from viewmart.sources.tables import (
    Source,
    is_release_of,
    read_table,
    create_working_copy,
)
from viewmart.sources.warehouse import Draft, Warehouse

# Maps requests (``search_key, attempt``) to responses (``search_key, status_code, body``).
SearchService = Callable[[DataFrame], DataFrame]

REQUESTS = Table(
    "search_requests",
    {
        "search_key": "string",
        "attempt": "bigint",
        "delivery": "string",
        "outcome": "string",
    }
    | {name: dtype for name, dtype in GAMES.columns.items() if name != "game_title"},
)
_DELIVERED_TITLES = Table(
    "delivered_titles",
    {"game_title": "string", "search_key": "string", "snapshots": "bigint"},
)
_DELIVERED_BROADCASTERS = Table(
    "delivered_broadcasters",
    {name: SNAPSHOT_FIELDS[name] for name in BROADCASTERS.columns},
)
_DELIVERED_STREAMS = replace(BEST_SNAPSHOTS, name="delivered_streams")

# The ``skipped_titles`` partition that lists the titles not yet matched to a game.
CUMULATIVE_LOAD_ID = "all-deliveries"


def load_backlog_cumulatively(
    warehouse: Warehouse, search_service: SearchService, until: str | None = None
) -> list[str]:
    """Load the backlog through ``until``, with each run covering all deliveries so far.

    Each run sends one request per search key that has no usable hit yet and records it in
    ``search_requests``. Failed requests do not abort the load. Returns the loaded deliveries.
    """
    deliveries = [
        name
        for name in backlog(warehouse.current())
        if until is None or name <= str(until)
    ]
    for delivery in deliveries:
        draft = warehouse.draft()
        _load_delivery(draft, delivery, search_service)
        commit_load(draft, delivery)
    return deliveries


def make_replay_service(searches_df: DataFrame) -> SearchService:
    """Create a search service that replays recorded responses.

    The nth request for a key gets its nth response. Requests fail once the responses run out.
    """
    weighted_df = searches_df.withColumn("occurrences", lit(1))
    ranked_df = with_rank_positions(weighted_df, ["search_key"], "search_id")
    responses_df = materialize(
        ranked_df.withColumn("attempt", col("below") + 1), "responses"
    )
    return lambda requests_df: requests_df.join(
        with_shuffle_hint(responses_df), ["search_key", "attempt"]
    )


def load_with_lookup_retries(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the source's deliveries cumulatively, replaying its search responses in order.

    Returns the fact table with game titles and the ``inserted_on`` date of each new stream.
    """
    warehouse = create_working_copy(spark, source, target, *STAR)
    if not is_release_of(source, warehouse):
        stage_deliveries(warehouse, read_table(spark, source, SNAPSHOTS))
    load_backlog_cumulatively(
        warehouse, make_replay_service(read_table(spark, source, SEARCHES))
    )
    release = warehouse.current()
    enriched_df = release.read(VERSIONED_STREAMS).join(
        release.read(GAMES), "game_id", "left"
    )
    return enriched_df.select(*STREAMS.columns, "game_title", "inserted_on")


def _load_delivery(draft: Draft, delivery: str, search_service: SearchService) -> None:
    """Update the dimensions and cumulative state tables, then the fact table.

    Every poll of a stream repeats its IDs, start time and title. Steps that need only these
    columns share one small pre-aggregated table.
    """
    snapshots_df = draft.read(STAGED_SNAPSHOTS_WITH_SOURCE, [delivery])
    grouped = snapshots_df.groupBy(
        "stream_id", "broadcaster_id", "stream_time", "game_title"
    )
    with temporary_table(grouped.agg(count("*").alias("polls"))) as poll_counts_df:
        run_concurrently(
            draft.spark,
            lambda: _update_games(draft, poll_counts_df, delivery, search_service),
            lambda: _update_broadcasters(draft, snapshots_df, poll_counts_df),
            lambda: add_times(
                draft, snapshots_df, delivery, distinct_start_times(poll_counts_df)
            ),
            lambda: merge_best_snapshots(draft, snapshots_df, _DELIVERED_STREAMS),
        )
        _update_fact(draft, poll_counts_df, delivery)


def _update_fact(draft: Draft, poll_counts_df: DataFrame, delivery: str) -> None:
    """Merge this delivery's streams and any earlier streams whose title newly matches a game."""
    base_release = draft.base()
    stream_ids_df = with_shuffle_hint(poll_counts_df.select("stream_id").distinct())
    changed_parts_df = draft.read(
        _DELIVERED_STREAMS, draft.parts_changed_since(base_release, _DELIVERED_STREAMS)
    )
    title_diff_df = draft.read(GAMES).join(
        with_shuffle_hint(base_release.read(GAMES)), "game_title", "left_anti"
    )
    with temporary_table(title_diff_df) as new_titles_df:
        newly_matched_df = skew_join(
            draft.read(_DELIVERED_STREAMS), new_titles_df, "game_title", "left_semi"
        )
        updates_df = changed_parts_df.join(
            stream_ids_df, "stream_id", "left_semi"
        ).unionByName(newly_matched_df.join(stream_ids_df, "stream_id", "left_anti"))
        incoming_df = updates_df.withColumn("inserted_on", parse_date(lit(delivery)))
        related_dfs = (
            new_titles_df,
            poll_counts_df,
            distinct_start_times(poll_counts_df),
        )
        merge_and_validate_streams(
            draft, resolve_game_ids(incoming_df, draft.read(GAMES)), *related_dfs
        )


def _update_games(
    draft: Draft,
    poll_counts_df: DataFrame,
    delivery: str,
    search_service: SearchService,
) -> None:
    titles_df = aggregate_staged_titles(poll_counts_df, F.sum("polls").alias("polls"))
    incoming_df = titles_df.selectExpr("game_title", "search_key", "polls AS snapshots")
    counts_df = draft.read(_DELIVERED_TITLES).unionByName(incoming_df)
    totals_df = counts_df.groupBy("game_title", "search_key").agg(
        F.sum("snapshots").alias("snapshots")
    )
    draft.replace(_DELIVERED_TITLES, totals_df)

    history_df = draft.read(REQUESTS).selectExpr(
        "search_key", "attempt", "outcome = 'hit' AS is_hit"
    )
    # search_key is never null, but an explicit filter lets both joins reuse one scan and shuffle.
    requests_df = (
        history_df.union(
            draft.read(_DELIVERED_TITLES).selectExpr("search_key", "0L", "false")
        )
        .filter("search_key IS NOT NULL")
        .groupBy("search_key")
        .agg(expr("max(attempt) + 1 AS attempt"), bool_or("is_hit").alias("is_hit"))
        .filter("NOT is_hit")
        .drop("is_hit")
    )
    responses_df = with_shuffle_hint(
        search_service(requests_df).select("search_key", "status_code", "body")
    )
    searches_df = requests_df.join(
        responses_df, "search_key", "left"
    ).withColumnRenamed("attempt", "search_id")
    outcomes_df = parse_first_hits(searches_df).withColumnRenamed(
        "search_id", "attempt"
    )
    draft.append(REQUESTS, outcomes_df.withColumn("delivery", lit(delivery)))

    latest_df = draft.read(REQUESTS).filter(
        expr("outcome = 'hit'") | (col("delivery") == delivery)
    )
    with temporary_table(
        join_search_results(draft.read(_DELIVERED_TITLES), latest_df)
    ) as search_results_df:
        merge_games_from_search(draft, search_results_df, CUMULATIVE_LOAD_ID)


def _update_broadcasters(
    draft: Draft, snapshots_df: DataFrame, poll_counts_df: DataFrame
) -> None:
    incoming_df = snapshots_df.select(*_DELIVERED_BROADCASTERS.columns)
    combined_df = draft.read(_DELIVERED_BROADCASTERS).union(incoming_df)
    draft.replace(
        _DELIVERED_BROADCASTERS, deduplicate_broadcaster_snapshots(combined_df)
    )
    broadcaster_ids_df = with_shuffle_hint(
        poll_counts_df.select("broadcaster_id").distinct()
    )
    updates_df = draft.read(_DELIVERED_BROADCASTERS).join(
        broadcaster_ids_df, "broadcaster_id", "left_semi"
    )
    merge_broadcasters(draft, build_broadcaster_rows(updates_df))
