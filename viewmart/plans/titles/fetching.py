"""Backfill missing search responses from the search service."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from viewmart.operators.skew import salt, skew_join
from viewmart.plans.titles.searches import (
    parse_first_hits,
    get_latest_responses,
    aggregate_staged_titles,
)
from viewmart.schemas import SEARCHES
from viewmart.sources.scratch import materialize
from viewmart.sources.search_service import SearchFn, ask_service
from viewmart.sources.warehouse import Release, Warehouse


def fetch_missing_responses(
    warehouse: Warehouse,
    snapshots: DataFrame,
    search: SearchFn,
    connections: int = 4,
    retry_failed: bool = False,
    requests_per_task: int = 5000,
) -> DataFrame:
    """Fetch and store search responses for staged titles that have none.

    Requests are deduplicated by search key. A failed request is stored like any other response and
    only skips its title; set ``retry_failed`` to retry those keys. Responses are published in
    batches of about ``requests_per_task`` per connection, so an executor failure or restart repeats
    at most one batch. Returns the requested titles with their outcome and matched game.
    """
    initial_release = warehouse.release(warehouse.latest())
    completed = initial_release.read(SEARCHES)
    if retry_failed:
        completed = get_latest_responses(completed).filter(
            "outcome IN ('hit', 'no_hit')"
        )
    completed_keys = completed.select("search_key").distinct()
    pending = skew_join(
        aggregate_staged_titles(snapshots), completed_keys, "search_key", "left_anti"
    )
    pending = materialize(pending, "unanswered-titles")

    num_batches = math.ceil(pending.count() / (connections * requests_per_task))
    for batch_index in range(num_batches):
        batch = pending.filter(salt("search_key", count=num_batches) == batch_index)
        _save_responses(
            warehouse,
            ask_service(batch.select("search_key").distinct(), search, connections),
        )

    all_responses = warehouse.release(warehouse.latest()).read(SEARCHES)
    new_responses = all_responses.filter(
        col("search_id") > _get_max_search_id(initial_release)
    )
    results = skew_join(pending, parse_first_hits(new_responses), "search_key")
    return results.select("game_title", "search_key", "outcome", "game_id", "game_slug")


def _save_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    draft = warehouse.draft()
    search_id = monotonically_increasing_id() + _get_max_search_id(draft) + 1
    draft.append(SEARCHES, responses.withColumn("search_id", search_id))
    draft.publish()


def _get_max_search_id(release: Release) -> int:
    return release.read(SEARCHES).agg(F.max("search_id")).first()[0] or 0
