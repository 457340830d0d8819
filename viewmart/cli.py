"""Command-line interface for creating, loading and querying a warehouse."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from viewmart import plans, streaming
from viewmart.operators.constraints import ConstraintError, get_failed_constraints
from viewmart.plans.loading.cumulative import load_backlog_cumulatively
from viewmart.plans.loading.setup import create_warehouse, drop_table, import_feed
from viewmart.plans.loading.star import backlog, load_backlog, load_files
from viewmart.plans.marts.refresh import refresh_game_totals
from viewmart.plans.reports.adhoc import run_sql
from viewmart.plans.staging.deliveries import stage_deliveries
from viewmart.plans.staging.files import FILE_REPORT, folder_runs
from viewmart.schemas import (
    CATALOG,
    SNAPSHOT_LINES,
    PENDING_STREAMS,
    SEARCHES,
    SNAPSHOTS,
    STAR,
    TITLE_REVIEWS,
)
from viewmart.session import build_session
from viewmart.sources.search_service import ask_service, http_search
from viewmart.sources.warehouse import Warehouse
from viewmart.streaming.catalog import start_catalog_refresh
from viewmart.streaming.dimensions import start_broadcaster_upserts, start_time_appends
from viewmart.streaming.files import ingest_new_files, watch_folder
from viewmart.streaming.hourly_mart import start_game_hour_mart
from viewmart.streaming.replay import read_landing_stream
from viewmart.streaming.streams import start_best_snapshots, start_stream_upserts

SOURCE_TABLES = {
    table.name: table
    for table in (SEARCHES, CATALOG, TITLE_REVIEWS, PENDING_STREAMS, SNAPSHOT_LINES)
}

# Maps each streaming job to its source table and the function that starts its query.
STREAMING_JOBS = {
    "broadcasters": (SNAPSHOTS, start_broadcaster_upserts),
    "time": (SNAPSHOTS, start_time_appends),
    "streams": (SNAPSHOTS, start_stream_upserts),
    "best_snapshots": (SNAPSHOTS, start_best_snapshots),
    "game_hours": (SNAPSHOTS, start_game_hour_mart),
    "current_catalog": (CATALOG, start_catalog_refresh),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("viewmart").setLevel(logging.INFO)
    options.command(Warehouse(build_session(), options.warehouse), options)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``plans`` and ``streaming`` that take ``(spark, source, ...)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the staging table, the three dimension tables and the fact table."""
    create_warehouse(
        warehouse.spark, options.take_over, options.warehouse, options.reset
    )


def _import(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append files to one of the source tables used by loads and reports."""
    import_feed(warehouse, SOURCE_TABLES[options.feed], options.path, options.format)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stage and load a folder's new snapshot files, then list the rejected files."""
    search_fn = http_search(options.search_url) if options.search_url else None
    file_args = (options.folder, options.delimiter, options.header, options.delivery)
    release = load_files(
        warehouse, *file_args, search_fn, options.keep_aliases, options.marts
    )
    delivery = options.delivery or folder_runs(release, options.folder)[-1]
    _write_or_show(
        release.read(FILE_REPORT, [delivery]).filter("status = 'rejected'"), options
    )


def _stage(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stage Parquet snapshots, one delivery per batch_date."""
    stage_deliveries(
        warehouse, warehouse.spark.read.schema(SNAPSHOTS.ddl).parquet(options.path)
    )


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Incrementally stage the files in a folder that have not been processed yet."""
    ingest_args = (warehouse, options.folder, options.delimiter, options.header)
    if options.every:
        watch_folder(*ingest_args, options.every).awaitTermination()
    else:
        ingest_new_files(*ingest_args)


def _catch_up(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the staged deliveries that have not been loaded."""
    load_backlog(warehouse, options.until, options.keep_aliases)


def _accumulate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load each pending delivery with all earlier ones, retrying searches for unmatched titles."""
    fetch_responses = partial(
        ask_service, search=http_search(options.search_url), connections=4
    )
    load_backlog_cumulatively(warehouse, fetch_responses, options.until)


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update a table from a stream of Parquet files arriving in a landing folder."""
    source_table, start_query = STREAMING_JOBS[options.table]
    stream_df = read_landing_stream(warehouse.spark, options.folder, source_table)
    start_query(stream_df, warehouse, options.every).awaitTermination()


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update the monthly game totals with the loads published since the last refresh."""
    refresh_game_totals(warehouse, options.rebuild)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a report, check, mart or single load step on the current release."""
    job = discover_jobs()[options.job]
    job_kwargs = dict(options.parameters)
    if "target" in inspect.signature(job).parameters:
        job_kwargs.setdefault("target", options.warehouse)
    _write_or_show(job(warehouse.spark, warehouse.current(), **job_kwargs), options)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a query on the current release, or on an earlier one."""
    release = (
        warehouse.release(options.release) if options.release else warehouse.current()
    )
    _write_or_show(run_sql(release, options.query, dict(options.parameters)), options)


def _status(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Print the current release, its tables and the pending deliveries as JSON."""
    release = warehouse.current()
    status = {"release": release.number, "tables": sorted(release.parts)}
    print(json.dumps(status | {"backlog": backlog(release)}, indent=2))


def _check(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Fail if any key or not-null constraint on the star schema tables is violated."""
    release = warehouse.current()
    if violations := get_failed_constraints(
        {table: release.read(table) for table in STAR}
    ):
        raise ConstraintError.about(violations)


def _drop(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop a table by publishing a release without it."""
    drop_table(warehouse, options.table)


def _expired(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the folders referenced only by expired releases. Nothing is deleted."""
    for folder in warehouse.expired_folders(options.keep):
        print(folder)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewmart",
        description=__doc__,
        epilog="@FILE stands for the arguments listed in FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument("--warehouse", required=True, help="location of the warehouse")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument("folder")
    file_args.add_argument("--delimiter", default="\t")
    file_args.add_argument(
        "--header", action="store_true", help="skip each file's first line"
    )
    load_args = argparse.ArgumentParser(add_help=False)
    load_args.add_argument(
        "--keep-aliases", action="store_true", help="accept any known spelling"
    )
    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    init_parser = add_command("init", _init)
    init_parser.add_argument(
        "--reset", action="store_true", help="start an existing warehouse afresh"
    )
    init_parser.add_argument(
        "--take-over", metavar="FOLDER", help="Parquet tables to start from"
    )

    import_parser = add_command("import", _import)
    import_parser.add_argument("feed", choices=SOURCE_TABLES)
    import_parser.add_argument("path")
    import_parser.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )

    load_parser = add_command("load", _load, file_args, load_args, output_args)
    load_parser.add_argument(
        "--delivery", help="name under which the folder replaces an earlier run"
    )
    load_parser.add_argument(
        "--marts", action="store_true", help="publish the monthly marts with it"
    )
    load_parser.add_argument(
        "--search-url", help="search service to ask, with {key} for the title"
    )

    add_command("stage", _stage).add_argument("path")
    add_command("ingest", _ingest, file_args, trigger_args)
    add_command("catch-up", _catch_up, load_args).add_argument(
        "--until", metavar="DATE"
    )

    accumulate_parser = add_command("accumulate", _accumulate)
    accumulate_parser.add_argument(
        "search_url", help="search service to ask, with {key} for the title"
    )
    accumulate_parser.add_argument("--until", metavar="DATE")

    stream_parser = add_command("stream", _stream, trigger_args)
    stream_parser.add_argument("table", choices=STREAMING_JOBS)
    stream_parser.add_argument("folder")

    add_command("refresh", _refresh).add_argument("--rebuild", action="store_true")

    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="%(choices)s"
    )
    run_parser.add_argument(
        "parameters", nargs="*", type=_parameter, metavar="name=value"
    )

    sql_parser = add_command("sql", _sql, output_args)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "parameters", nargs="*", type=_parameter, metavar="name=value"
    )
    sql_parser.add_argument("--release", type=int, metavar="NUMBER")

    add_command("status", _status)
    add_command("check", _check)
    add_command("drop", _drop).add_argument("table")
    expired_parser = add_command("expired", _expired)
    expired_parser.add_argument(
        "--keep", type=int, required=True, help="releases that stay readable"
    )
    return parser
