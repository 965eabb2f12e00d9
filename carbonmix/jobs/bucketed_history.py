"""Co-bucketed tables of readings and forecasts that can be joined without a shuffle.

Error analysis repeatedly joins the two largest tables. Bucketing both by area, hour and metric pays for the shuffle
once, at write time. Bucketing by area alone would skew a heavily polled area into one bucket, and so into one task.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from carbonmix.functions.clock import floor_hour
from carbonmix.functions.sizing import estimate_num_tasks
from carbonmix.operators import accuracy
from carbonmix.operators.readings import unpivot_metrics, with_revision
from carbonmix.schemas import HOUR_KEY, METRICS, PREDICTIONS
from carbonmix.sources.parquet_table import BucketedTable
from carbonmix.sources.store import ParquetStore
from carbonmix.sources.tables import Days, TableSpec, WriteResult
from carbonmix.streaming.job import process_available_batches

ROWS_PER_BUCKET = 1_500_000

_ACTUAL_KEY = (*HOUR_KEY, "metric")
_ACTUALS = TableSpec(
    "bucketed_actuals",
    "area_id bigint, hour_ts timestamp, metric string, id bigint, age bigint, actual double",
    "hour_ts",
    bucket_by=_ACTUAL_KEY,
)
_FORECASTS = TableSpec(
    "bucketed_forecasts",
    PREDICTIONS,
    "target_ts",
    bucket_by=("area_id", "target_ts", "metric"),
)


def estimate_num_buckets(telemetry: DataFrame, predictions: DataFrame) -> int:
    """Estimate the bucket count from the row counts. A bucket cannot be split across tasks, so more rows need more."""
    n_rows = len(METRICS) * telemetry.count() + predictions.count()
    return estimate_num_tasks(telemetry.sparkSession, n_rows, ROWS_PER_BUCKET)


class BucketedHistory:
    """Actuals and forecasts tables with `n_buckets` buckets each, which also sets the number of tasks per query.

    Both are append-only and deduplicated within each bucket on read. Late, duplicate and repaired rows are therefore
    handled correctly, and a failed update is safe to retry.
    """

    def __init__(self, store: ParquetStore, n_buckets: int):
        self._store = store
        specs = (
            replace(spec, name=f"{spec.name}_{n_buckets}", n_buckets=n_buckets)
            for spec in (_ACTUALS, _FORECASTS)
        )
        self.actuals, self.forecasts = (
            BucketedTable(store.spark, store.root, store.database, spec)
            for spec in specs
        )

    def add_readings(self, telemetry: DataFrame) -> WriteResult:
        timestamped = with_revision(telemetry).filter(isnotnull("ts"))
        keyed = timestamped.withColumns(
            {"hour_ts": floor_hour("ts"), "age": -col("revision")}
        )
        actuals = unpivot_metrics(keyed, [*HOUR_KEY, "id", "age"], "actual")
        return self.actuals.append(
            _deduplicate_actuals(_repartition_by_bucket(actuals, self.actuals.spec))
        )

    def add_forecasts(self, predictions: DataFrame) -> WriteResult:
        return self.forecasts.append(
            accuracy.deduplicate_forecasts(
                _repartition_by_bucket(predictions, self.forecasts.spec)
            )
        )

    def catch_up(self) -> None:
        """Incrementally load the telemetry and predictions added to the store since the last call."""
        store = self._store
        process_available_batches(
            store.telemetry.stream(),
            self.add_readings,
            store.checkpoint(self.actuals.spec.name),
        )
        process_available_batches(
            store.predictions.stream(),
            self.add_forecasts,
            store.checkpoint(self.forecasts.spec.name),
        )

    def actual_vs_predicted(
        self, days: Days | None = None, latest: bool = True
    ) -> DataFrame:
        """The result of `accuracy.actual_vs_predicted` for the given days, by default all."""
        return accuracy.align_forecasts(
            _deduplicate_actuals(self.actuals.read(days)),
            self.forecasts.read(days),
            latest,
        )

    def forecast_errors(self, days: Days | None = None) -> DataFrame:
        """Compute count, bias, MAE, RMSE and MAPE by model, metric and horizon, shuffling only partial aggregates."""
        pairs = self.actual_vs_predicted(days, latest=False).withColumnRenamed(
            "forecast_error", "error"
        )
        return accuracy.forecast_errors(pairs.filter(isnotnull("error")))


def _repartition_by_bucket(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition by the bucket columns, so a later aggregation needs no second shuffle and a task holds one bucket."""
    return rows.repartition(spec.n_buckets, *spec.bucket_by)


def _deduplicate_actuals(actuals: DataFrame) -> DataFrame:
    """Keep the latest revision of the row with the lowest id for each area, hour and metric."""
    first = F.min(struct("id", "age", "actual")).alias("first")
    return actuals.groupBy(*_ACTUAL_KEY).agg(first).select(*_ACTUAL_KEY, "first.*")
