"""Command-line interface. Every command exits with status 1 on failure."""

import argparse
import importlib
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

import quotemill
from quotemill.ingest import delivery, extracts, loads, validation
from quotemill.ingest.child_tables import ChildTables
from quotemill.ingest.flat_history import FLAT_FOLDER, FlatHistory, flatten_nested
from quotemill.ingest.refresh import refresh
from quotemill.ingest.warehouse import Warehouse
from quotemill.plans import catalog, checks, reports
from quotemill.runtime import build_session
from quotemill.schemas import API_RESPONSES, RAW_SCHEMA
from quotemill.sinks.database import Database
from quotemill.sinks.tables import AppendTable
from quotemill.sources import replay
from quotemill.sources.responses import RESPONSE_KEY
from quotemill.sources.rest import MarketService, Retries, poll_once
from quotemill.sources.tables import read_stored_tables, stream_files, stream_table
from quotemill.streaming import market, trending
from quotemill.streaming.jobs import REFRESH_INTERVAL, StreamJob
from quotemill.streaming.refresh import WarehouseRefresh, start_polling

logger = logging.getLogger(__name__)

# Subpackages whose ``run_`` functions are exposed through the ``run`` command.
JOB_PACKAGES = ("ingest", "models", "plans", "sources", "streaming")
# Number of rows to show when ``--output`` is not set.
PREVIEW_ROWS = 40

# Maps each streaming job name to its class and input tables.
STREAMS = {
    "market_state": (market.MarketState, ["market_polls"]),
    "quote_archive": (market.QuoteArchive, ["market_polls"]),
    "price_candles": (market.PriceCandles, ["market_polls"]),
    "market_breadth": (market.MarketBreadth, ["market_polls"]),
    "movement_alerts": (market.MovementAlerts, ["market_polls"]),
    "trending_enrichment": (
        trending.TrendingEnrichment,
        ["trending_polls", "market_polls"],
    ),
    "trending_spells": (trending.TrendingSpells, ["trending_polls"]),
}


def discover_batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the library's ``run_`` functions, keyed by name without the prefix."""
    packages = [
        importlib.import_module(f"{quotemill.__name__}.{name}") for name in JOB_PACKAGES
    ]
    modules = [
        importlib.import_module(module.name)
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name.removeprefix("run_"): job
        for module in modules
        for name, job in vars(module).items()
        if name.startswith("run_")
    }


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=False)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.option("header", True).save(args.output, args.format)
    else:
        _show_preview(df)


def _read_raw_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(API_RESPONSES).parquet(args.landing)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.start_from, args.flatten)


def _get_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise RuntimeError("Set DATA_DB_HOST or DATA_DB_URL to name the database")
    return database


def _deliver_folder(
    spark: SparkSession,
    folder: str,
    database: Database,
    views: str | None,
    from_load: int | None = None,
) -> None:
    tables = read_stored_tables(spark, folder)
    child_tables = ChildTables(spark, folder)
    delivery.deliver(spark, tables, database, from_load)
    delivery.deliver_children(child_tables, tables["market_data"], database, from_load)
    delivery.deliver_flat(
        FlatHistory(spark, f"{folder}/{FLAT_FOLDER}"), database, from_load
    )
    if views and from_load is None:
        delivery.deliver_views(spark, database, views)


def _run_streaming_job(
    job: StreamJob, streams: list[DataFrame], args: argparse.Namespace
) -> None:
    if args.once:
        _write_or_show(job.catch_up(*streams), args)
    else:
        job.start(*streams, interval=args.every).awaitTermination()


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the API once or on a schedule, and write the responses to the landing zone."""
    retries = Retries(args.retries, args.pause)
    service = MarketService(args.service, args.currency, args.listing_size, retries)
    if not args.once:
        start_polling(spark, service, args.landing, args.every).awaitTermination()
    elif failed := poll_once(spark, service, args.landing):
        raise ConnectionError(f"The poll was landed, but {', '.join(failed)} failed")


def _record(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the raw responses as a new recording."""
    replay.record_responses(_read_raw_responses(spark, args), args.recording)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay recorded responses into the landing zone instead of calling the live API."""
    landing_table = AppendTable(spark, args.landing, API_RESPONSES)
    landing_table.append_new(
        replay.replay_responses(spark, args.recording), RESPONSE_KEY
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the landed polls and quarantine the rejected ones, without loading any."""
    quarantine = Warehouse(spark, args.warehouse).quarantine
    validation_df = validation.validate_polls(
        _read_raw_responses(spark, args), quarantine
    )
    _write_or_show(validation_df.filter("NOT accepted"), args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new polls into the warehouse and report on each."""
    warehouse = _open_warehouse(spark, args)
    extracted = loads.load_polls(_read_raw_responses(spark, args), warehouse)
    _write_or_show(loads.build_load_report(extracted, warehouse), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new polls, publish the views and show the market overview."""
    refresh(_read_raw_responses(spark, args), _open_warehouse(spark, args)).show(
        truncate=False, vertical=True
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the warehouse and its views as new responses arrive."""
    export_callback = None
    if args.deliver:
        export_callback = partial(
            _deliver_folder, spark, args.warehouse, _get_database(), args.views_schema
        )
    job = WarehouseRefresh(_open_warehouse(spark, args), on_change=export_callback)
    _run_streaming_job(job, [stream_files(spark, args.landing, API_RESPONSES)], args)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the landed records and entries to the history tables used for analytics."""
    extracts.extract_history(
        _read_raw_responses(spark, args), Warehouse(spark, args.warehouse)
    )


def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten all fields and arrays of the landed records into tables with schema evolution."""
    history = FlatHistory(spark, f"{args.warehouse}/{FLAT_FOLDER}")
    values_df = flatten_nested(_read_raw_responses(spark, args), history)
    _write_or_show(values_df.groupBy("table_name", "column_name").count(), args)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the stored tables to the database configured in the environment."""
    _deliver_folder(spark, args.tables, _get_database(), args.views_schema)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show view status, top gainers, headline metrics and price freshness checks."""
    status_df = checks.run_check_view_status(spark, args.tables)
    _show_preview(status_df)
    available_views = {
        view.view_name for view in status_df.filter("status != 'error'").collect()
    }

    def check_freshness(summary_df: DataFrame) -> DataFrame:
        return checks.check_price_freshness(
            spark.table(f"{RAW_SCHEMA}.market_data"), summary_df
        )

    section_builders = {
        catalog.TOP_PERFORMERS_VIEW: reports.top_gainers,
        catalog.OVERVIEW_VIEW: reports.overview_headline,
        catalog.MARKET_SUMMARY_VIEW: check_freshness,
    }
    for view, build_section in section_builders.items():
        if view in available_views:
            _show_preview(build_section(spark.table(view)))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the tables and views, and run a SQL statement on them."""
    catalog.publish_folder(spark, args.tables)
    _write_or_show(spark.sql(args.statement), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch job on a directory of tables, and show or write its result."""
    _write_or_show(discover_batch_jobs()[args.job](spark, args.tables), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a derived table as files are added to the history tables."""
    job_class, input_tables = STREAMS[args.stream]
    streams = [stream_table(spark, args.tables, name) for name in input_tables]
    _run_streaming_job(job_class(spark, args.state), streams, args)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the warehouse's old table versions, which a retention job may remove."""
    warehouse = Warehouse(spark, args.warehouse)
    child_tables = warehouse.children.tables().values()
    for table in (warehouse.market_data, warehouse.trending_coins, *child_tables):
        for folder in table.superseded():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--service": {"required": True, "help": "base URL of the market service"},
        "--currency": {"default": MarketService.currency},
        "--listing-size": {"type": int, "default": MarketService.listing_size},
        "--retries": {
            "type": int,
            "default": Retries.count,
            "help": "of a request that fails",
        },
        "--pause": {
            "type": float,
            "default": Retries.first_pause,
            "help": "seconds, then doubled",
        },
        "--landing": {"required": True, "help": "Parquet folder of raw answers"},
        "--recording": {"required": True, "help": "folder of recorded answers"},
        "--warehouse": {"required": True, "help": "folder of the loaded tables"},
        "--start-from": {
            "help": "folder of existing tables to continue from; it is only read"
        },
        "--tables": {
            "required": True,
            "help": "a warehouse, or any other folder of tables",
        },
        "--state": {
            "required": True,
            "help": "folder for the job's tables and checkpoint",
        },
        "--output": {"help": "new folder for the whole result, in place of a preview"},
        "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
        "--flatten": {
            "action": "store_true",
            "help": "also write a child table for every list",
        },
        "--every": {
            "default": REFRESH_INTERVAL,
            "help": "interval (default: %(default)s)",
        },
        "--once": {"action": "store_true", "help": "do what is due now, then stop"},
        "--deliver": {
            "action": "store_true",
            "help": "deliver to the database after each refresh",
        },
        "--views-schema": {
            "help": "also define the views in this schema of the database"
        },
        "statement": {},
        "job": {
            "choices": sorted(discover_batch_jobs()),
            "metavar": "job",
            "help": "one of: %(choices)s",
        },
        "stream": {
            "choices": STREAMS,
            "metavar": "stream",
            "help": "one of: %(choices)s",
        },
    }
    load_flags = "--landing --warehouse --start-from --flatten"
    output_flags = "--output --format"
    commands = {
        _poll: "--service --landing --currency --listing-size --retries --pause --every --once",
        _record: "--landing --recording",
        _replay: "--recording --landing",
        _validate: f"--landing --warehouse {output_flags}",
        _load: f"{load_flags} {output_flags}",
        _refresh: load_flags,
        _watch: f"{load_flags} --every --once --deliver --views-schema {output_flags}",
        _extract: "--landing --warehouse",
        _flatten: f"--landing --warehouse {output_flags}",
        _deliver: "--tables --views-schema",
        _report: "--tables",
        _sql: f"--tables statement {output_flags}",
        _run: f"job --tables {output_flags}",
        _stream: f"stream --tables --state --every --once {output_flags}",
        _superseded: "--warehouse",
    }
    parser = argparse.ArgumentParser(prog="quotemill", description=quotemill.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, option_names in commands.items():
        subparser = subparsers.add_parser(
            action.__name__.removeprefix("_"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in option_names.split():
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except Exception:
        logger.exception("The command failed")
        return 1
    return 0
