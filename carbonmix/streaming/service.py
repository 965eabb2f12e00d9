"""End-to-end streaming service on a single store: polls are ingested as hourly readings, which trigger forecasts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from carbonmix.functions.checks import is_valid_intensity
from carbonmix.jobs.ingest import LoadOptions
from carbonmix.models.contexts import CONTEXT_HOURS, build_point_in_time_contexts
from carbonmix.models.forecaster import Forecaster
from carbonmix.operators.accuracy import align_forecasts, filter_valid_forecasts
from carbonmix.operators.readings import get_valid_readings
from carbonmix.schemas import HOUR_KEY, INTENSITY
from carbonmix.sources.store import ParquetStore
from carbonmix.streaming.forecast import ForecastStream
from carbonmix.streaming.ingest import IngestStream
from carbonmix.streaming.job import DEFAULT_TRIGGER_INTERVAL

# How often the forecast stream checks for new rows. A trigger with no new data does not launch a Spark job.
SERVICE_TRIGGER_INTERVAL = "30 seconds"


class ForecastService:
    """Runs the ingest and forecast streams, which share only the telemetry table and checkpoint independently.

    The service can therefore stop at any point, even between ingestion and forecasting, without data loss. Every
    valid reading ingested from a poll triggers a forecast; rows from other sources are used as history only. Once the
    store's views are published, `recent_actual_vs_predicted` automatically reflects updates to both tables.
    """

    def __init__(
        self,
        store: ParquetStore,
        forecaster: Forecaster | None,
        options: LoadOptions = LoadOptions(),
    ):
        """Without a forecaster (e.g. before the first release), only ingest polls. Forecasts are backfilled later."""
        self._store = store
        self.loads = IngestStream(store, store.checkpoint("service_ingest"), options)
        is_trigger = isnotnull("poll_id") & is_valid_intensity(INTENSITY)
        self.forecasts = forecaster and ForecastStream(
            store, forecaster, store.telemetry, is_trigger
        )

    def start(
        self,
        polls: DataFrame,
        every: str = DEFAULT_TRIGGER_INTERVAL,
        forecast_every: str = SERVICE_TRIGGER_INTERVAL,
    ) -> list[StreamingQuery]:
        """Start the queries on a stream of polls or raw landing-file lines. They run until stopped."""
        queries = [self.loads.start(polls, every)]
        return (
            [
                *queries,
                self.forecasts.start(self._store.telemetry.stream(), forecast_every),
            ]
            if self.forecasts
            else queries
        )

    def catch_up(self, polls: DataFrame) -> StreamingQuery:
        """Ingest all available polls, then return the query that forecasts from the backlog of unprocessed rows."""
        self.loads.wait_for(ingest_query := self.loads.catch_up(polls))
        return (
            self.forecasts.catch_up(self._store.telemetry.stream())
            if self.forecasts
            else ingest_query
        )


def build_service_report(
    store: ParquetStore, context_hours: int = CONTEXT_HOURS
) -> DataFrame:
    """Report on each hour ingested from a poll: the number of valid history hours available to its forecast, the mean
    of that forecast, and the hour's actual value alongside the latest prior forecast for it.
    """
    telemetry = store.telemetry.read()
    predictions = store.predictions.read().where(col("metric") == INTENSITY)
    polled = telemetry.where(isnotnull("poll_id")).withColumnRenamed("ts", "hour_ts")
    triggers = polled.where(is_valid_intensity(INTENSITY)).select(
        "area_id", col("hour_ts").alias("origin_ts"), "id"
    )
    histories = build_point_in_time_contexts(
        triggers, get_valid_readings(telemetry), context_hours
    )
    means = predictions.groupBy("area_id", "origin_ts").agg(
        avg("predicted").alias("mean_forecast")
    )
    trigger_stats = histories.join(
        means, ["area_id", "origin_ts"], "left"
    ).withColumnRenamed("origin_ts", "hour_ts")
    actuals = polled.withColumns(
        {"metric": lit(INTENSITY), "actual": col(INTENSITY).cast("double")}
    )
    return (
        align_forecasts(actuals, prune_superseded_forecasts(predictions))
        .join(trigger_stats, HOUR_KEY, "left")
        .withColumn("n_history", zeroifnull("n_present"))
        .select(
            *HOUR_KEY, "n_history", "mean_forecast", "actual", "origin_ts", "predicted"
        )
    )


def prune_superseded_forecasts(predictions: DataFrame) -> DataFrame:
    """Return intensity forecasts, dropping those superseded by a later origin within the same Arrow batch.

    The latest forecasts for each target are always kept. A target has up to 24 forecasts, stored close together, so
    this map-side filter removes most of them and avoids sorting them all.
    """
    key_columns = ["area_id", "model", "target_ts"]

    def keep_latest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = {
                name: batch[name].dictionary_encode("encode").indices
                for name in key_columns
            }
            pdf = pa.table(
                codes | {"origin": batch["origin_ts"].cast(pa.int64())}
            ).to_pandas(use_threads=False)
            yield batch.filter(
                pa.array(
                    pdf["origin"]
                    == pdf.groupby(key_columns, sort=False)["origin"].transform("max")
                )
            )

    forecasts = filter_valid_forecasts(predictions).where(col("metric") == INTENSITY)
    projected = forecasts.select(
        *key_columns, "origin_ts", "prediction_id", "horizon", "predicted"
    )
    return projected.mapInArrow(keep_latest_per_batch, projected.schema).withColumn(
        "metric", lit(INTENSITY)
    )
