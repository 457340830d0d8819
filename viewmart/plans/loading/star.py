"""Star schema load: merge the dimensions, merge and validate the fact, then publish atomically."""

import logging
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from viewmart.plans.loading.batches import Batch, merge_and_validate_streams
from viewmart.plans.loading.broadcasters import merge_broadcasters
from viewmart.plans.loading.games import (
    SKIPPED_TITLES_BY_LOAD,
    record_skipped_titles,
    merge_games_from_search,
    merge_games,
)
from viewmart.plans.loading.streams import with_aliases, resolve_game_ids
from viewmart.plans.loading.times import add_times
from viewmart.plans.marts.monthly import refresh_monthly_marts
from viewmart.plans.staging.files import folder_runs, stage_files
from viewmart.plans.staging.screening import FULL_STAGING_LOAD_ID
from viewmart.plans.titles.fetching import fetch_missing_responses
from viewmart.plans.titles.searches import get_latest_responses, select_canonical_titles
from viewmart.schemas import (
    BROADCASTERS,
    GAMES,
    SEARCHES,
    SNAPSHOTS,
    STAGED_SNAPSHOTS_WITH_SOURCE,
    STAR,
    STREAMS,
    TIME,
)
from viewmart.session import run_concurrently, worked_ahead
from viewmart.sources.scratch import temporary_table
from viewmart.sources.search_service import SearchFn
from viewmart.sources.tables import Source, read_tables, create_working_copy
from viewmart.sources.warehouse import Draft, Release, Warehouse

FINISHED_LOADS = "finished_loads"

log = logging.getLogger(__name__)


def load_batch(
    warehouse: Warehouse,
    snapshots: DataFrame,
    responses: DataFrame,
    load: str,
    keep_aliases: bool = False,
    before_fact: Callable[[Draft], None] | None = None,
    before_publishing: Callable[[Draft], None] | None = None,
) -> Release:
    """Merge one batch into all four tables, using ``responses`` from ``get_latest_responses``.

    A stream is loaded only if its title matches its game's stored title. With ``keep_aliases``,
    any title whose search response resolves to a game is accepted.

    The merged dimensions are checkpointed under a fingerprint of their input rows. A retried load
    resumes at the fact merge if those rows are unchanged, and otherwise starts over. The two hooks
    may inspect the draft, add to it, or raise to abort the load.
    """
    with ExitStack() as exit_stack:
        batch = Batch.of(snapshots, responses, exit_stack)
        draft = _draft_with_dimensions(warehouse, batch, load)
        if before_fact:
            before_fact(draft)
        _merge_fact(draft, batch, keep_aliases)
    if before_publishing:
        before_publishing(draft)
    return commit_load(draft, load)


def load_files(
    warehouse: Warehouse,
    folder: str,
    delimiter: str = "\t",
    header: bool = False,
    delivery: str | None = None,
    search: SearchFn | None = None,
    keep_aliases: bool = False,
    marts: bool = False,
) -> Release:
    """Stage and load a folder's new files, first loading any left staged by a failed run on it.

    If ``search`` is given, titles with no stored response are looked up first, and requests that
    failed in this or any earlier load are retried. Streams dropped because of a missing response
    are backfilled once it is available. With ``marts``, both monthly marts are refreshed in the
    same release. Rejected input is recorded in the tables ``file_report``, ``bad_lines``,
    ``invalid_times`` and ``skipped_titles``.
    """
    stage_files(warehouse, folder, delimiter, header, delivery)
    staged = warehouse.current()
    pending = (
        [delivery]
        if delivery
        else sorted({*folder_runs(staged, folder)} & {*backlog(staged)})
    )
    if search:
        new_snapshots = staged.read(STAGED_SNAPSHOTS_WITH_SOURCE, pending)
        skipped_titles = staged.read(SKIPPED_TITLES_BY_LOAD)
        titles = new_snapshots.select("game_title").union(
            skipped_titles.select("game_title")
        )
        fetch_missing_responses(warehouse, titles, search, retry_failed=True)

    with temporary_table(
        get_latest_responses(warehouse.current().read(SEARCHES))
    ) as responses:

        def finalize_draft(draft: Draft) -> None:
            _backfill_dropped_streams(draft, responses, keep_aliases)
            if marts:
                refresh_monthly_marts(draft)

        for name in pending:
            snapshots = staged.read(STAGED_SNAPSHOTS_WITH_SOURCE, [name])
            load_batch(
                warehouse,
                snapshots,
                responses,
                name,
                keep_aliases,
                before_publishing=finalize_draft,
            )
    return warehouse.current()


def backlog(release: Release) -> list[str]:
    """Return the staged deliveries that have not been loaded, sorted by name or date."""
    return sorted(
        release.parts_of(SNAPSHOTS).keys() - set(release.notes.get(FINISHED_LOADS, []))
    )


def load_backlog(
    warehouse: Warehouse, until: str | None = None, keep_aliases: bool = False
) -> list[str]:
    """Load pending deliveries in order through ``until`` (e.g. ``2021-01-03``); return their names.

    A delivery is marked as finished in the same release as its rows, so it is loaded exactly once
    even if the job is stopped or crashes. Restaging a finished delivery does not reload it.
    """
    staged = warehouse.current()
    pending = [name for name in backlog(staged) if until is None or name <= str(until)]
    if not pending:
        return []
    with ExitStack() as exit_stack:
        responses = exit_stack.enter_context(
            temporary_table(get_latest_responses(staged.read(SEARCHES)))
        )

        def prepare_batch(delivery: str) -> Batch:
            return Batch.of(
                staged.read(STAGED_SNAPSHOTS_WITH_SOURCE, [delivery]),
                responses,
                exit_stack,
            )

        with worked_ahead(warehouse.spark, prepare_batch, pending) as batches:
            for delivery, batch in zip(pending, batches):
                draft = _draft_with_dimensions(warehouse, batch, delivery)
                _merge_fact(draft, batch, keep_aliases)
                commit_load(draft, delivery)
    return pending


def commit_load(draft: Draft, load: str) -> Release:
    """Publish a load's tables and mark the load as finished in the same release."""
    draft.notes[FINISHED_LOADS] = sorted({*draft.notes.get(FINISHED_LOADS, []), load})
    release = draft.publish()
    log.info("load %s published as release %d", load, release.number)
    return release


def denormalize_streams(release: Release) -> DataFrame:
    """Join each fact row to its broadcaster and game attributes, week and weekday."""
    return (
        release.read(STREAMS)
        .join(release.read(TIME), "time_id", "left")
        .join(release.read(BROADCASTERS), "broadcaster_id", "left")
        .join(release.read(GAMES), "game_id", "left")
        .select(
            *(STREAMS.columns | BROADCASTERS.columns | GAMES.columns), "week", "weekday"
        )
    )


def load_warehouse_increment(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load all staged snapshots as one batch and return the denormalized fact table."""
    snapshots, searches = read_tables(spark, source, SNAPSHOTS, SEARCHES)
    warehouse = create_working_copy(spark, source, target, *STAR)
    return denormalize_streams(
        load_batch(
            warehouse, snapshots, get_latest_responses(searches), FULL_STAGING_LOAD_ID
        )
    )


def _draft_with_dimensions(warehouse: Warehouse, batch: Batch, load: str) -> Draft:
    checkpoint_name = f"{load} {batch.fingerprint}"
    if saved_draft := warehouse.saved_draft(checkpoint_name):
        return saved_draft
    draft = warehouse.draft()
    run_concurrently(
        warehouse.spark,
        lambda: merge_games_from_search(draft, batch.answered, load),
        lambda: merge_broadcasters(draft, batch.broadcasters),
        lambda: add_times(draft, batch.invalid_times, load, batch.times),
    )
    draft.save(checkpoint_name)
    log.info("load %s has its dimensions prepared", load)
    return draft


def _merge_fact(draft: Draft, batch: Batch, keep_aliases: bool) -> None:
    games = (
        with_aliases(draft.read(GAMES), batch.answered)
        if keep_aliases
        else draft.read(GAMES)
    )
    incoming = resolve_game_ids(batch.best, games)
    merge_and_validate_streams(
        draft, incoming, batch.answered, batch.broadcasters, batch.times
    )


def _backfill_dropped_streams(
    draft: Draft, responses: DataFrame, keep_aliases: bool
) -> None:
    """Reprocess earlier deliveries that skipped a title which now resolves to a game.

    Games and streams are only inserted, so an old delivery never overwrites a later one.
    """
    finished_loads = draft.parts_of(
        STAGED_SNAPSHOTS_WITH_SOURCE
    ).keys() & draft.notes.get(FINISHED_LOADS, [])
    if not finished_loads:
        return
    hits = responses.filter("outcome = 'hit'")
    newly_resolved = draft.read(SKIPPED_TITLES_BY_LOAD, finished_loads).join(
        hits, "search_key", "left_semi"
    )
    for (load,) in sorted(
        newly_resolved.select("load").distinct().collect(), reverse=True
    ):
        with ExitStack() as exit_stack:
            batch = Batch.of(
                draft.read(STAGED_SNAPSHOTS_WITH_SOURCE, [load]), responses, exit_stack
            )
            matched_games = select_canonical_titles(batch.answered)
            merge_games(
                draft, matched_games.join(draft.read(GAMES), "game_id", "left_anti")
            )
            record_skipped_titles(draft, batch.answered, load)
            dropped_streams = batch.best.join(
                draft.read(STREAMS), "stream_id", "left_anti"
            )
            _merge_fact(draft, batch._replace(best=dropped_streams), keep_aliases)
