"""Exponential smoothing with a level and daily seasonality, tuned on each area's full history."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, lit, pmod, sequence

from carbonmix.functions.clock import hour_number, hour_start
from carbonmix.models.contexts import HORIZON_HOURS
from carbonmix.operators.readings import get_valid_readings
from carbonmix.schemas import INTENSITY

LEVEL_ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)
SEASONAL_GAMMA = 0.1

_FIT_SCHEMA = "area_id bigint, n_readings bigint, last_hour bigint, alpha double, level double, offsets array<double>"


def tune_exponential_smoothing(
    telemetry: DataFrame, min_readings: int = 48
) -> DataFrame:
    """Forecast each area's next 24 hours using the smoothing factor `alpha` with the lowest one-step-ahead error.

    Each step depends on the previous one, so one task processes all of an area's readings in time order. After
    deduplication an area has at most 8,784 readings a year, and they are streamed: a task holds about 1 KB per area.
    """
    fitted_df = (
        get_valid_readings(telemetry)
        .select(
            "area_id",
            hour_number("hour_ts").alias("hour"),
            col(INTENSITY).cast("double"),
        )
        .repartition("area_id")
        .sortWithinPartitions("hour")
        .mapInArrow(_fit_areas, _FIT_SCHEMA)
    )
    target_hour = col("last_hour") + col("horizon")
    return (
        fitted_df.where(col("n_readings") >= min_readings)
        .withColumn("horizon", explode(sequence(lit(1), lit(HORIZON_HOURS))))
        .select(
            "area_id",
            "horizon",
            hour_start(target_hour).alias("target_ts"),
            "alpha",
            (col("level") + get("offsets", pmod(target_hour, 24))).alias("predicted"),
        )
    )


class _SmoothingState:
    """Smoothing state for every area in a task and every candidate alpha, in arrays indexed by area and alpha."""

    def __init__(self):
        self._areas = pd.Index([], dtype="int64")
        self._n_readings, self._last_hour = np.zeros((2, 0), np.int64)
        self._level, self._squared_error = np.zeros((2, 0, len(LEVEL_ALPHAS)))
        self._offsets = np.zeros((0, 24, len(LEVEL_ALPHAS)))

    def update(self, batch: pa.RecordBatch) -> None:
        """Apply one smoothing step per hour of a time-ordered batch, vectorised over areas and alphas."""
        area_ids, hours, values = (
            batch[name].to_numpy() for name in ("area_id", "hour", INTENSITY)
        )
        self._admit(area_ids, values)
        area_idx_by_row = self._areas.get_indexer(area_ids)
        alphas = np.array(LEVEL_ALPHAS)
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(hours)) + 1):
            area_idx = area_idx_by_row[rows]
            hour = hours[rows[0]]
            error = (
                values[rows, None]
                - self._level[area_idx]
                - self._offsets[area_idx, hour % 24]
            )
            self._level[area_idx] += alphas * error
            self._offsets[area_idx, hour % 24] += SEASONAL_GAMMA * error
            self._squared_error[area_idx] += error * error
            self._n_readings[area_idx] += 1
            self._last_hour[area_idx] = hour

    def best(self) -> pa.RecordBatch:
        area_idx = np.arange(len(self._areas))
        best_alpha_idx = self._squared_error.argmin(axis=1)
        return pa.record_batch(
            {
                "area_id": self._areas.to_numpy(),
                "n_readings": self._n_readings,
                "last_hour": self._last_hour,
                "alpha": np.array(LEVEL_ALPHAS)[best_alpha_idx],
                "level": self._level[area_idx, best_alpha_idx],
                "offsets": pa.array(
                    list(self._offsets[area_idx, :, best_alpha_idx]),
                    pa.list_(pa.float64()),
                ),
            }
        )

    def _admit(self, area_ids: np.ndarray, values: np.ndarray) -> None:
        """Initialise the state of each new area, using its first value as the level."""
        unique_ids, first_rows = np.unique(area_ids, return_index=True)
        first_rows = first_rows[self._areas.get_indexer(unique_ids) < 0]
        if len(first_rows):
            self._areas = self._areas.append(pd.Index(area_ids[first_rows]))
            self._level = np.vstack(
                [self._level, np.tile(values[first_rows, None], len(LEVEL_ALPHAS))]
            )
            self._n_readings, self._last_hour, self._squared_error, self._offsets = (
                np.concatenate(
                    [state, np.zeros((len(first_rows), *state.shape[1:]), state.dtype)]
                )
                for state in (
                    self._n_readings,
                    self._last_hour,
                    self._squared_error,
                    self._offsets,
                )
            )


def _fit_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state = _SmoothingState()
    for batch in filter(len, batches):
        state.update(batch)
    yield state.best()
