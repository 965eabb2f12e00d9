"""Streaming jobs for event-driven forecasting and incremental forecast error metrics."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from carbonmix.functions.checks import is_valid_intensity
from carbonmix.functions.clock import hour_start, utc_day
from carbonmix.jobs.forecasting import store_forecasts
from carbonmix.models.baselines import SeasonalNaive
from carbonmix.models.contexts import build_point_in_time_contexts
from carbonmix.models.forecaster import Forecaster
from carbonmix.operators.accuracy import forecast_pairs, filter_valid_forecasts
from carbonmix.operators.readings import get_latest_intensity_revisions, with_revision
from carbonmix.schemas import HOUR_KEY, INTENSITY, PREDICTIONS
from carbonmix.sources.files import scratch_space
from carbonmix.sources.store import ParquetStore
from carbonmix.sources.tables import Table, TableSpec, get_distinct_days, shift_days
from carbonmix.streaming.area_state import (
    NO_EVICTION_HOUR,
    READING_SCHEMA,
    AreaState,
    deserialize_readings,
    is_usable,
)
from carbonmix.streaming.job import StreamJob

# Allowed lateness: a reading up to this late still has its full history in the area's state.
GRACE_HOURS = 48

_READINGS_PER_BUNDLE = 256
_INTENSITY_SCHEMA = (
    "id bigint, revision bigint, area_id bigint, ts timestamp, overall_intensity int"
)
_FORECAST_HISTORY = TableSpec("forecast_history", _INTENSITY_SCHEMA, "ts")
_SCORED_ARRIVALS = TableSpec(
    "scored_arrivals",
    f"{PREDICTIONS}, id bigint, revision bigint, overall_intensity int",
    "target_ts",
)
_DAILY_ERRORS = TableSpec(
    "daily_forecast_errors",
    "area_id bigint, model string, utc_day date, n_pairs bigint, error double, absolute_error double",
    "utc_day",
)


class _ForecastHistoryState(AreaState):
    """Emits new readings in serialized bundles, each with the known readings needed to build their histories.

    Consecutive history windows overlap in all but one hour, so they are only expanded just before inference.
    """

    columns = "known binary, new binary, forgotten bigint"

    def __init__(self, context_hours: int, valid_only: bool):
        self._hours = context_hours
        self._only_usable = valid_only

    def emit(
        self, known: np.ndarray, new: np.ndarray, evicted_up_to: int
    ) -> Iterator[pd.DataFrame]:
        bundles = []
        for origins in np.split(
            new, range(_READINGS_PER_BUNDLE, len(new), _READINGS_PER_BUNDLE)
        ):
            first, last = np.searchsorted(
                known["hour"],
                [origins["hour"][0] + 1 - self._hours, origins["hour"][-1]],
            )
            bundles.append(
                (known[first : last + 1].tobytes(), origins.tobytes(), evicted_up_to)
            )
        yield pd.DataFrame(bundles, columns=["known", "new", "forgotten"])

    def readings(self, bundles: DataFrame) -> DataFrame:
        """Return all new readings, with `is_late` set if part of their history has been evicted from state."""

        def unpack_readings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for area_id, _, new, is_late in self._opened(batches):
                fields = {
                    name: pa.array(new[name].copy(), from_pandas=True)
                    for name in new.dtype.names
                }
                yield pa.record_batch(
                    {
                        "area_id": np.full(len(new), area_id),
                        **fields,
                        "is_late": is_late,
                    }
                )

        rows = bundles.mapInArrow(
            unpack_readings, f"area_id bigint, {READING_SCHEMA}, is_late boolean"
        )
        return rows.withColumn("hour_ts", hour_start(col("hour")))

    def contexts(self, bundles: DataFrame) -> DataFrame:
        """Return the context windows for trigger readings (`is_marked`) that are not late."""

        def expand_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for area_id, known, new, is_late in self._opened(batches):
                if len(origins := new[new["is_marked"] & ~is_late]):
                    key = {
                        "area_id": np.full(len(origins), area_id),
                        "hour": origins["hour"].copy(),
                    }
                    yield pa.record_batch(key | self._histories(known, origins))

        rows = bundles.mapInArrow(
            expand_contexts,
            "area_id bigint, hour bigint, history array<double>, n_present int",
        )
        return rows.withColumn("origin_ts", hour_start(col("hour"))).drop("hour")

    def forget_up_to(self, known: np.ndarray) -> int:
        """Return the eviction cutoff hour.

        Retention is by count rather than age, so a single far-future reading cannot evict all the others.
        """
        return known["hour"][: -self._hours - GRACE_HOURS].max(initial=NO_EVICTION_HOUR)

    def _opened(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Deserialize each bundle into its area id, known readings, new readings and a mask of the late new ones."""
        for batch in batches:
            for bundle in batch.to_pylist():
                new = deserialize_readings(bundle["new"])
                is_late = new["hour"] + 1 - self._hours <= bundle["forgotten"]
                yield bundle["area_id"], deserialize_readings(
                    bundle["known"]
                ), new, is_late

    def _histories(self, known: np.ndarray, origins: np.ndarray) -> dict[str, pa.Array]:
        has_value = (
            is_usable(known) if self._only_usable else ~np.isnan(known["intensity"])
        )
        hours = origins["hour"][:, None] + np.arange(1 - self._hours, 1)
        indices = np.searchsorted(known["hour"], hours)
        was_stored = (known["hour"][indices] == hours) & (
            known["id"][indices] <= origins["id"][:, None]
        )
        is_present = was_stored & has_value[indices]
        values = pa.array(known["intensity"][indices].ravel(), mask=~is_present.ravel())
        histories = pa.ListArray.from_arrays(
            np.arange(len(origins) + 1, dtype=np.int32) * self._hours, values
        )
        return {
            "history": histories,
            "n_present": pa.array(is_present.sum(axis=1), pa.int32()),
        }


class ForecastStream(StreamJob):
    """Generates a 24-hour forecast for each new reading in a telemetry stream that arrives in id order.

    Forecasts are point-in-time correct: each uses only readings stored before its trigger. Results therefore do not
    depend on micro-batch boundaries, and a late reading never changes a forecast that was already issued.

    Histories come from per-area state. Readings more than `GRACE_HOURS` late fall back to a table lookup, limited to
    the day partitions in their lookback window. That table is `history`, which must contain the stream's rows, or by
    default a copy maintained by the job. If `is_trigger`, a condition on the stream's columns, is given, readings
    that do not match it are used as history only.
    """

    def __init__(
        self,
        store: ParquetStore,
        forecaster: Forecaster = SeasonalNaive(),
        history: Table | None = None,
        is_trigger: Column | None = None,
    ):
        super().__init__(store.checkpoint(f"forecast_{forecaster.name}"))
        self._forecaster = forecaster
        self._is_trigger = is_trigger
        self._keeps_copy = history is None
        self.history = history or store.table(_FORECAST_HISTORY)
        self.predictions = store.predictions
        self._state = _ForecastHistoryState(
            forecaster.context_hours, forecaster.keeps_to_range
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._state.follow(stream, self._is_trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(self.predictions.spark) as materialize:
            bundles = materialize(batch)
            new_readings = self._state.readings(bundles)
            if self._keeps_copy:
                history_exprs = {
                    "ts": "hour_ts",
                    "revision": "-age",
                    INTENSITY: "int(intensity)",
                }
                self.history.append(
                    new_readings.withColumns(
                        {name: expr(sql) for name, sql in history_exprs.items()}
                    )
                )
            contexts, late_readings = self._state.contexts(bundles), materialize(
                new_readings.where("is_marked AND is_late")
            )
            if late_days := get_distinct_days(late_readings, "hour_ts"):
                contexts = contexts.unionByName(
                    self._looked_up(late_readings, late_days)
                )
            store_forecasts(
                self._forecaster.forecast(contexts, packed=True), self.predictions
            )

    def _looked_up(self, late_readings: DataFrame, days: list[str]) -> DataFrame:
        """Build contexts from the history table for the late readings that survive deduplication by area and hour."""
        hours = self._forecaster.context_hours
        stored = self.history.read(shift_days(days, range(-math.ceil(hours / 24), 1)))
        readings = get_latest_intensity_revisions(stored).join(
            late_readings.select("area_id").distinct(), "area_id", "left_semi"
        )
        triggers = readings.join(
            late_readings, [*HOUR_KEY, "id"], "left_semi"
        ).selectExpr("area_id", "hour_ts AS origin_ts", "id")
        usable = (
            readings.where(is_valid_intensity(INTENSITY))
            if self._forecaster.keeps_to_range
            else readings
        )
        return build_point_in_time_contexts(triggers, usable, hours)


def union_actuals_and_forecasts(
    telemetry: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Union actual and forecast intensities into one stream, with `target_ts` as the shared time column."""
    timestamped = with_revision(telemetry).where(isnotnull("ts"))
    actuals = timestamped.select(
        "id", "revision", "area_id", col("ts").alias("target_ts"), INTENSITY
    )
    forecasts = filter_valid_forecasts(predictions).where(col("metric") == INTENSITY)
    return actuals.unionByName(forecasts, allowMissingColumns=True)


class ForecastErrorStream(StreamJob):
    """Scores intensity forecasts from a `union_actuals_and_forecasts` stream. Either side of a pair may arrive first.

    A reissued forecast replaces the earlier one, so errors cannot simply be accumulated. Sums are stored by area and
    day, and only the keys affected by a batch are recomputed.
    """

    def __init__(self, store: ParquetStore):
        super().__init__(store.checkpoint("forecast_errors"))
        self._arrivals = store.table(_SCORED_ARRIVALS)
        self._daily_errors = store.serving_table(_DAILY_ERRORS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = self._arrivals.append(batch).days
        affected_keys = batch.select(
            "area_id", utc_day("target_ts").alias("utc_day")
        ).distinct()
        affected_rows = self._arrivals.read(days).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        actuals = get_latest_intensity_revisions(
            affected_rows.where(isnotnull("id")).withColumnRenamed("target_ts", "ts")
        )
        error_sums = (
            forecast_pairs(
                actuals.withColumnRenamed("hour_ts", "ts"), affected_rows, [INTENSITY]
            )
            .groupBy("area_id", "model", utc_day("target_ts").alias("utc_day"))
            .agg(
                count("*").alias("n_pairs"),
                F.sum("error").alias("error"),
                F.sum(F.abs("error")).alias("absolute_error"),
            )
        )
        self._daily_errors.replace_keys(affected_keys, error_sums, days)

    def errors(self) -> DataFrame:
        """Return the current pair count, bias and MAE per area and model."""
        n_pairs = F.sum("n_pairs")
        return (
            self._daily_errors.read()
            .groupBy("area_id", "model")
            .agg(
                n_pairs.alias("n_pairs"),
                (F.sum("error") / n_pairs).alias("bias"),
                (F.sum("absolute_error") / n_pairs).alias("mae"),
            )
        )
