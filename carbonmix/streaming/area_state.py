"""Keeps each area's recent readings in Spark's state store to avoid a table lookup in every micro-batch.

No watermark is used, so late rows are never dropped. Each area evicts old hours as newer ones arrive and tracks its
eviction cutoff, so the state size stays bounded however long the stream runs.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carbonmix.functions.checks import INTENSITY_RANGE
from carbonmix.functions.clock import hour_number
from carbonmix.operators.readings import with_revision
from carbonmix.schemas import INTENSITY

NO_EVICTION_HOUR = -(2**63)

# `age` is the negated revision, so deduplication keeps the smallest (id, age) per hour. A null intensity is NaN.
_READING_DTYPE = np.dtype(
    [
        ("hour", "<i8"),
        ("id", "<i8"),
        ("age", "<i8"),
        ("intensity", "<f8"),
        ("is_marked", "?"),
    ]
)
READING_SCHEMA = (
    "hour bigint, id bigint, age bigint, intensity double, is_marked boolean"
)


class AreaState(ABC):
    """Base class for stateful per-area processing. Readings are NumPy records of `READING_SCHEMA`, sorted by hour."""

    columns: str

    @abstractmethod
    def emit(
        self, readings: np.ndarray, new_readings: np.ndarray, eviction_hour: int
    ) -> Iterator[pd.DataFrame]:
        """Yield a batch's rows with schema `columns`. `new_readings` are the `readings` that it added or updated.

        Up to `eviction_hour`, `readings` has only the current batch's rows, which may not be the first for their hours.
        """

    @abstractmethod
    def forget_up_to(self, readings: np.ndarray) -> int:
        """Return the latest hour that can be evicted from state."""

    def follow(
        self, telemetry: DataFrame, is_marked: Column | None = None
    ) -> DataFrame:
        """Apply the stateful operator to a telemetry stream and return the emitted rows with their `area_id`."""
        valid_df = with_revision(telemetry).dropna(subset=["area_id", "id", "ts"])
        readings_df = valid_df.select(
            "area_id",
            hour_number("ts").alias("hour"),
            "id",
            (-col("revision")).alias("age"),
            col(INTENSITY).cast("double").alias("intensity"),
            equal_null(lit(True) if is_marked is None else is_marked, lit(True)).alias(
                "is_marked"
            ),
        )
        # Deduplicate by area and hour before the shuffle to reduce skew from frequently polled areas.
        by_area = readings_df.mapInPandas(
            _deduplicate_area_hours, readings_df.schema
        ).groupBy("area_id")
        output_schema = f"area_id bigint, {self.columns}"
        state_schema = "readings binary, forgotten bigint"
        return by_area.applyInPandasWithState(
            self._advance,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def _advance(
        self, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_bytes, eviction_hour = (
            state.get if state.exists else (b"", NO_EVICTION_HOUR)
        )
        incoming = np.empty(0, _READING_DTYPE)
        for pdf in frames:
            rows = np.append(
                incoming,
                np.rec.fromarrays(
                    [pdf[name] for name in _READING_DTYPE.names], _READING_DTYPE
                ),
            )
            incoming = rows[_first_index_per_hour(rows)]
        rows = np.append(deserialize_readings(state_bytes), incoming)
        first_indices = _first_index_per_hour(rows)
        readings = rows[first_indices]
        new_readings = rows[first_indices[first_indices >= len(rows) - len(incoming)]]
        if len(new_readings):
            new_eviction_hour = max(eviction_hour, int(self.forget_up_to(readings)))
            state.update(
                (
                    bytearray(readings[readings["hour"] > new_eviction_hour].tobytes()),
                    new_eviction_hour,
                )
            )
            yield from (
                pdf.assign(area_id=key[0])
                for pdf in self.emit(readings, new_readings, eviction_hour)
            )


def deserialize_readings(data: bytes) -> np.ndarray:
    """Deserialize readings that were serialized with `tobytes`."""
    return np.frombuffer(data, _READING_DTYPE)


def is_usable(readings: np.ndarray) -> np.ndarray:
    return (readings["intensity"] >= INTENSITY_RANGE[0]) & (
        readings["intensity"] <= INTENSITY_RANGE[1]
    )


def _first_index_per_hour(rows: np.ndarray) -> np.ndarray:
    """Return the index of each hour's smallest (id, age). Ties keep the earliest row, so duplicates are never new."""
    sort_indices = np.lexsort((rows["age"], rows["id"], rows["hour"]))
    return sort_indices[np.unique(rows["hour"][sort_indices], return_index=True)[1]]


def _deduplicate_area_hours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        yield pdf.sort_values(["id", "age"]).drop_duplicates(["area_id", "hour"])
