"""Command-line interface. Locations come from arguments or from the environment variables listed in `--help`."""

import argparse
import importlib
import logging
import os
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from carbonmix.functions.clock import add_hours
from carbonmix.jobs import forecasting, ingest, reporting, store_views, upkeep
from carbonmix.jobs.bucketed_history import BucketedHistory
from carbonmix.models.baselines import SeasonalNaive
from carbonmix.models.contexts import HORIZON_HOURS, get_holdout_origin
from carbonmix.models.daily_pattern import create_daily_pattern_forecaster
from carbonmix.models.forecaster import Forecaster
from carbonmix.models.global_model import GlobalForecaster
from carbonmix.models.pretrained import (
    load_latest_forecaster,
    load_pretrained_forecaster,
)
from carbonmix.schemas import INTENSITY, METRICS
from carbonmix.session import build_session
from carbonmix.sources import inputs, landing
from carbonmix.sources.database_table import Database
from carbonmix.sources.http import FeedClient
from carbonmix.sources.rate_limit import HostRateLimit
from carbonmix.sources.store import (
    DAILY_SUMMARY,
    FEED_ATTEMPTS,
    LATEST_PREDICTIONS,
    QUARANTINE,
    REMOVED_TELEMETRY,
    ParquetStore,
    open_store,
)
from carbonmix.streaming.backlog import MAX_POLLS_PER_LOAD, load_backlog
from carbonmix.streaming.forecast import (
    ForecastErrorStream,
    ForecastStream,
    union_actuals_and_forecasts,
)
from carbonmix.streaming.ingest import IngestStream
from carbonmix.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob
from carbonmix.streaming.monitors import IncidentStream, TileStream
from carbonmix.streaming.service import ForecastService

log = logging.getLogger(__name__)

_LOCATION_OPTIONS = {
    "store": (
        "CARBONMIX_STORE",
        "folder of Parquet tables; loads and backfills also take a jdbc: address",
    ),
    "landing": ("CARBONMIX_LANDING", "folder of landed poll files"),
    "database": (
        "CARBONMIX_DATABASE",
        "jdbc: address of the database for exported reports",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, 1 if a write to the store failed and 2 if a location is missing."""
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("carbonmix").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    for name, (env_var, _) in _LOCATION_OPTIONS.items():
        if name in args and not getattr(args, name):
            log.error(
                "No %s location: pass --%s or set %s. Nothing was written.",
                name,
                name,
                env_var,
            )
            return 2
    try:
        args.run(spark or build_session(), args)
    except ingest.StoreWriteError:
        log.exception(
            "The store refused a write; run the command again once it is available"
        )
        return 1
    return 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the poll files that have landed since the last run."""
    store = open_store(spark, args.store, args.name)
    pipeline_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{args.landing} {args.store}").hex
    # A JDBC store has no checkpoint directory, so use the landing directory, with a name that readers ignore.
    is_parquet = isinstance(store, ParquetStore)
    checkpoint = (
        store.checkpoint(f"landing_{pipeline_id}")
        if is_parquet
        else f"{args.landing}/_progress_{pipeline_id}"
    )
    load_backlog(
        _read_landing_stream(spark, args),
        store,
        checkpoint,
        _options(spark, args),
        args.max_polls,
    )


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch both feeds of every watched area, then land and load the polls."""
    rate_limit = (
        HostRateLimit(args.requests_per_second) if args.requests_per_second else None
    )
    client = FeedClient(tasks=args.tasks, budget=rate_limit)
    _load_live_polls(
        spark, inputs.areas(spark, args.data).filter("is_watched"), client, args
    )


def _poll_one(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like poll, but for a single feed URL and without an areas table."""
    area_df = spark.createDataFrame(
        [(args.area_id, args.feed_url)], "area_id bigint, feed_url string"
    )
    _load_live_polls(spark, area_df, FeedClient(tasks=1), args)


def _stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously load poll files as they land."""
    job = IngestStream(
        open_store(spark, args.store, args.name), args.checkpoint, _options(spark, args)
    )
    _run_streaming_job(job, _read_landing_stream(spark, args), args)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the views, continuously load poll files as they land, and forecast from every new hour."""
    store = _parquet_store(spark, args)
    store_views.publish_store_views(store)
    service = ForecastService(
        store, _forecaster(spark, args.model), _options(spark, args)
    )
    if args.once:
        service.forecasts.wait_for(service.catch_up(_read_landing_stream(spark, args)))
        return
    queries = service.start(_read_landing_stream(spark, args), args.every)
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the store's missing hours from staged readings."""
    table = open_store(spark, args.store, args.name).telemetry
    log.info(
        "Appended %d rows",
        upkeep.append_telemetry(inputs.staged_readings(spark, args.data), table).n_rows,
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the SQL statement that replaces invalid stored values with values from valid staged readings."""
    store = _parquet_store(spark, args)
    staged_df = inputs.staged_readings(spark, args.data)
    repair = upkeep.plan_repair(
        staged_df, store.telemetry, f"{store.root}/repairs/{uuid.uuid4().hex}"
    )
    log.info(
        "%d rows on %d days can be repaired; nothing has been changed yet",
        repair.n_rows,
        len(repair.days),
    )
    print(repair.statement)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the telemetry to another store, deduplicated by area and hour."""
    source = _parquet_store(spark, args)
    target = ParquetStore(spark, args.target_store)
    result = upkeep.compact_telemetry(
        source.telemetry, target.telemetry, target.table(REMOVED_TELEMETRY), args.days
    )
    log.info("Wrote %d rows", result.n_rows)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the store's reporting views for other sessions."""
    store_views.publish_store_views(_parquet_store(spark, args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement on the store's tables and published views."""
    session = spark.newSession()
    store = _parquet_store(session, args)
    for table in (store.telemetry, store.run_log, store.predictions):
        table.create_if_absent()
    session.catalog.setCurrentDatabase(store.database)
    with suppress(FileNotFoundError):
        store_views.attach_store_views(session, store.root)
    _output_result(session.sql(args.query), args)


def _errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the store's bucketed history up to date and report the forecast errors from it."""
    history = BucketedHistory(_parquet_store(spark, args), args.buckets)
    history.catch_up()
    _output_result(history.forecast_errors(args.days), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the hourly report of intensity and load health to a relational database."""
    store = open_store(spark, args.store, args.name)
    telemetry_df = store.telemetry.read(args.days)
    runs_df = store.run_log.read(args.days)
    reporting.export_hourly_report(telemetry_df, runs_df, Database(args.database))


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the daily summary and latest predictions tables."""
    store = _parquet_store(spark, args)
    summary_table = store.serving_table(DAILY_SUMMARY)
    latest_table = store.serving_table(LATEST_PREDICTIONS)
    upkeep.refresh_daily_summary(
        store.telemetry, summary_table, args.days or store.telemetry.days()
    )
    upkeep.upsert_latest_predictions(store.predictions.read(args.days), latest_table)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train one forecaster on the history of all areas and save it."""
    telemetry_df = _parquet_store(spark, args).telemetry.read(args.days)
    last_hour = add_hours(get_holdout_origin(telemetry_df), HORIZON_HOURS)
    GlobalForecaster.train(telemetry_df, last_hour).save(args.model_folder)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast the next 24 hours for every area and write them to the predictions table."""
    store = _parquet_store(spark, args)
    forecaster = _forecaster(spark, args.model)
    telemetry_df = store.telemetry.read(args.days)
    result = forecasting.forecast_next_day(
        telemetry_df, forecaster, store.predictions, args.metrics
    )
    log.info("Stored %d predictions", result.n_rows)


def _catch_up_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill forecasts for every stored hour that did not trigger one."""
    store = _parquet_store(spark, args)
    forecaster = _forecaster(spark, args.model)
    result = forecasting.backfill_missed_forecasts(
        store.telemetry.read(), forecaster, store.predictions
    )
    log.info("Stored %d predictions", result.n_rows)


def _stream_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously forecast from each new reading in the store."""
    store = _parquet_store(spark, args)
    _run_streaming_job(
        ForecastStream(store, _forecaster(spark, args.model), store.telemetry),
        store.telemetry.stream(),
        args,
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously update the store's area tiles, failure incidents or forecast errors."""
    store = _parquet_store(spark, args)
    if args.table == "tiles":
        _run_streaming_job(TileStream(store), store.telemetry.stream(), args)
    elif args.table == "incidents":
        _run_streaming_job(IncidentStream(store), store.run_log.stream(), args)
    else:
        _run_streaming_job(
            ForecastErrorStream(store),
            union_actuals_and_forecasts(
                store.telemetry.stream(), store.predictions.stream()
            ),
            args,
        )


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of carbonmix.plans on a folder of input tables."""
    module_name, _, function_name = args.plan.rpartition(".")
    _output_result(
        getattr(
            importlib.import_module(f"carbonmix.plans.{module_name}"), function_name
        )(spark, args.data),
        args,
    )


def _parquet_store(spark: SparkSession, args: argparse.Namespace) -> ParquetStore:
    return ParquetStore(spark, args.store, args.name)


def _read_landing_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return landing.stream_lines(spark, args.landing, args.max_bytes)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _options(spark: SparkSession, args: argparse.Namespace) -> ingest.LoadOptions:
    quarantine_table = (
        ParquetStore(spark, args.quarantine).table(QUARANTINE)
        if args.quarantine
        else None
    )
    return ingest.LoadOptions(quarantine_table, args.convert_offset)


def _load_live_polls(
    spark: SparkSession,
    areas_df: DataFrame,
    client: FeedClient,
    args: argparse.Namespace,
) -> None:
    """Fetch and load each area's feeds, using the start time in epoch milliseconds as the `poll_id`."""
    store = open_store(spark, args.store, args.name)
    responses_df = client.request_feeds(areas_df, time.time_ns() // 1_000_000)
    attempts_table = (
        store.table(FEED_ATTEMPTS) if isinstance(store, ParquetStore) else None
    )
    ingest.load_live_feeds(
        responses_df,
        args.landing,
        store,
        attempts_table,
        client.policy,
        _options(spark, args),
    ).require_log()


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, args: argparse.Namespace
) -> None:
    job.wait_for(
        job.catch_up(stream_df) if args.once else job.start(stream_df, args.every)
    )


def _forecaster(spark: SparkSession, model: str) -> Forecaster:
    builtin_models = {
        forecaster.name: forecaster
        for forecaster in (SeasonalNaive(), create_daily_pattern_forecaster())
    }
    if model in builtin_models:
        return builtin_models[model]
    if model.endswith(".parquet"):
        if latest_forecaster := load_latest_forecaster(spark.read.parquet(model)):
            return latest_forecaster
        raise ValueError(f"{model} holds no release")
    return (
        load_pretrained_forecaster(spark, model)
        if model.endswith(".onnx")
        else GlobalForecaster.load(model)
    )


def _build_parser() -> argparse.ArgumentParser:
    options = {
        f"--{name}": {
            "default": os.environ.get(env_var),
            "help": f"{help_text} (default: ${env_var})",
        }
        for name, (env_var, help_text) in _LOCATION_OPTIONS.items()
    } | {
        "--data": {"required": True, "help": "folder of input tables"},
        "--quarantine": {
            "metavar": "FOLDER",
            "help": "load strictly and set bad polls aside under this folder",
        },
        "--convert-offset": {
            "action": "store_true",
            "help": "store times with an offset under their UTC hour",
        },
        "--tasks": {
            "type": int,
            "help": "how many tasks fetch at once (default: one per core)",
        },
        "--requests-per-second": {
            "type": float,
            "help": "the most that one host gets (default: no limit)",
        },
        "--max-bytes": {
            "type": int,
            "default": landing.MAX_BYTES_PER_BATCH,
            "help": "of landed files per batch",
        },
        "--max-polls": {
            "type": int,
            "default": MAX_POLLS_PER_LOAD,
            "help": "of a backlog per load",
        },
        "--buckets": {
            "type": int,
            "default": 64,
            "help": "of each day of the history (default: %(default)s)",
        },
        "--name": {
            "default": os.environ.get("CARBONMIX_NAME"),
            "help": "of the store in SQL (or $CARBONMIX_NAME)",
        },
        "feed_url": {"help": "address under which /intensity and /generation answer"},
        "--area-id": {
            "type": int,
            "default": 1,
            "help": "the area to store it under (default: %(default)s)",
        },
        "--checkpoint": {
            "required": True,
            "help": "shared folder for the stream's progress",
        },
        "--every": {
            "default": DEFAULT_TRIGGER_INTERVAL,
            "help": "cadence (default: %(default)s)",
        },
        "--once": {"action": "store_true", "help": "catch up and end"},
        "--days": {
            "nargs": "+",
            "metavar": "YYYY-MM-DD",
            "help": "only these days (default: all)",
        },
        "--model": {
            "default": "daily_pattern",
            "help": "seasonal_naive, daily_pattern, an .onnx file, a .parquet table of releases or a saved global "
            "model (default: %(default)s)",
        },
        "--metrics": {
            "nargs": "+",
            "choices": METRICS,
            "default": [INTENSITY],
            "help": "default: the intensity",
        },
        "model_folder": {"help": "new folder for the trained model"},
        "target_store": {"help": "folder of the compacted store"},
        "query": {"help": "a Spark SQL statement"},
        "table": {"choices": ("tiles", "incidents", "errors")},
        "plan": {"help": "module and function, such as dashboard.complete_mix"},
        "--output": {
            "help": "new folder for the result (default: print the first rows)"
        },
    }
    load_options = ("--landing", "--store", "--quarantine", "--convert-offset")
    commands: dict[str, tuple[Callable, Sequence[str]]] = {
        "ingest": (_ingest, (*load_options, "--max-bytes", "--max-polls")),
        "poll": (_poll, ("--data", *load_options, "--tasks", "--requests-per-second")),
        "poll-one": (_poll_one, ("feed_url", "--area-id", *load_options)),
        "stream-ingest": (
            _stream_ingest,
            (*load_options, "--max-bytes", "--checkpoint", "--every", "--once"),
        ),
        "serve": (
            _serve,
            (*load_options, "--max-bytes", "--model", "--every", "--once"),
        ),
        "backfill": (_backfill, ("--data", "--store")),
        "repair": (_repair, ("--data", "--store")),
        "compact": (_compact, ("target_store", "--store", "--days")),
        "publish": (_publish, ("--store",)),
        "sql": (_sql, ("query", "--store", "--output")),
        "errors": (_errors, ("--store", "--buckets", "--days", "--output")),
        "export": (_export, ("--store", "--database", "--days")),
        "summarize": (_summarize, ("--store", "--days")),
        "train": (_train, ("model_folder", "--store", "--days")),
        "forecast": (_forecast, ("--store", "--model", "--metrics", "--days")),
        "catch-up-forecasts": (_catch_up_forecasts, ("--store", "--model")),
        "stream-forecast": (
            _stream_forecast,
            ("--store", "--model", "--every", "--once"),
        ),
        "watch": (_watch, ("table", "--store", "--every", "--once")),
        "run": (_run_plan, ("plan", "--data", "--output")),
    }
    parser = argparse.ArgumentParser(prog="carbonmix", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (
            [*option_names, "--name"] if "--store" in option_names else option_names
        ):
            subparser.add_argument(option, **options[option])
    return parser
