"""Plans that replay archived tables through the streaming jobs in batches, restarting the query after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carbonmix.jobs.store_views import publish_store_views
from carbonmix.models.pretrained import load_latest_forecaster
from carbonmix.plans.loads import loaded_hours
from carbonmix.sources import inputs
from carbonmix.sources.replay import split_into_batches, replay
from carbonmix.sources.store import create_temp_store
from carbonmix.streaming.forecast import (
    ForecastErrorStream,
    ForecastStream,
    union_actuals_and_forecasts,
)
from carbonmix.streaming.ingest import IngestStream
from carbonmix.streaming.monitors import IncidentStream, QualityMonitor, TileStream
from carbonmix.streaming.pairing import PairFeedsStream
from carbonmix.streaming.service import ForecastService, build_service_report


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls into a copy of the telemetry table and return the inserted hours."""
    store = create_temp_store(spark, inputs.telemetry(spark, data_dir))
    job = IngestStream(store, store.checkpoint("ingest"))
    replay(
        job.catch_up, split_into_batches(inputs.polls(spark, data_dir), "fetched_at")
    )
    return loaded_hours(store)


def stream_pair_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair feed responses as they arrive and return the runs in which both feeds succeeded."""
    job = PairFeedsStream(create_temp_store(spark))
    replay(
        job.catch_up,
        split_into_batches(inputs.feed_responses(spark, data_dir), "requested_at"),
    )
    return job.polls.read().drop("shard")


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour forecasts triggered by readings as they are stored."""
    job = ForecastStream(create_temp_store(spark))
    replay(job.catch_up, split_into_batches(inputs.telemetry(spark, data_dir), "id"))
    return job.predictions.read().drop("prediction_id", "utc_day")


def live_forecast_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polls as they arrive and run the latest released model for each new hour.

    On the second batch, the service stops after ingestion and before forecasting to simulate an interruption.
    Returns the result of `build_service_report`.
    """
    store = create_temp_store(spark, inputs.telemetry(spark, data_dir))
    publish_store_views(store)
    forecaster = load_latest_forecaster(inputs.forecast_models(spark, data_dir))
    ingest_only_flags = iter([False, True, False])

    def start_query(polls_df: DataFrame) -> StreamingQuery:
        service = ForecastService(store, forecaster)
        return (
            service.loads.catch_up(polls_df)
            if next(ingest_only_flags)
            else service.catch_up(polls_df)
        )

    replay(
        start_query,
        split_into_batches(inputs.polls(spark, data_dir), "fetched_at", n_batches=3),
    )
    return build_service_report(store)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intensity forecast errors per area and model, updated incrementally as readings and forecasts arrive."""
    job = ForecastErrorStream(create_temp_store(spark))
    replay(
        lambda telemetry_df, predictions_df: job.catch_up(
            union_actuals_and_forecasts(telemetry_df, predictions_df)
        ),
        split_into_batches(inputs.telemetry(spark, data_dir), "id"),
        split_into_batches(inputs.predictions(spark, data_dir), "prediction_id"),
    )
    return job.errors()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of invalid and stale records, updated incrementally as records arrive."""
    job = QualityMonitor(create_temp_store(spark))
    replay(
        job.catch_up,
        split_into_batches(inputs.staged_readings(spark, data_dir), "record_id"),
    )
    return job.counts.read().drop("utc_day")


def stream_last_24_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's 24-hour dashboard tile, updated incrementally as readings arrive."""
    job = TileStream(create_temp_store(spark))
    replay(job.catch_up, split_into_batches(inputs.telemetry(spark, data_dir), "id"))
    return job.tiles()


def stream_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed runs into incidents as run log entries arrive."""
    job = IncidentStream(create_temp_store(spark))
    replay(job.catch_up, split_into_batches(inputs.etl_runs(spark, data_dir), "id"))
    return job.incidents.read().drop("utc_day", "batch_id")
