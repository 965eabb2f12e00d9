"""Streaming jobs that maintain serving tables for dashboards and alerts."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from carbonmix.functions.clock import hour_start, utc_day
from carbonmix.operators.quality import flag_staged_readings
from carbonmix.operators.run_log import failed_hours, merge_incidents
from carbonmix.sources.files import scratch_space
from carbonmix.sources.store import ParquetStore
from carbonmix.sources.tables import (
    TableSpec,
    get_distinct_days,
    is_in_days,
    shift_days,
)
from carbonmix.streaming.area_state import NO_EVICTION_HOUR, AreaState, is_usable
from carbonmix.streaming.job import StreamJob

_SEEN_RECORDS = TableSpec(
    "seen_records",
    "record_id bigint, hour_ts timestamp, is_invalid boolean, is_stale boolean",
    "hour_ts",
)
_HOURLY_QUALITY = TableSpec(
    "hourly_quality",
    "hour_ts timestamp, n_records bigint, n_invalid bigint, n_stale bigint",
    "hour_ts",
)
_TILE_METRICS_SCHEMA = (
    "latest_intensity int, n_hours bigint, mean_24h double, min_24h int, max_24h int"
)
_TILES = TableSpec(
    "area_tiles",
    f"area_id bigint, latest_hour timestamp, {_TILE_METRICS_SCHEMA}",
    "latest_hour",
    shard="pmod(hash(area_id), 32)",
)
_INCIDENTS = TableSpec(
    "failure_incidents",
    "area_id bigint, started_at timestamp, ended_at timestamp, batch_id bigint, n_failures bigint",
    "ended_at",
)


class QualityMonitor(StreamJob):
    """Maintains `counts` of invalid and stale records per arrival hour from a stream of staged readings."""

    def __init__(self, store: ParquetStore):
        super().__init__(store.checkpoint("quality_monitor"))
        self._seen = store.table(_SEEN_RECORDS)
        self.counts = store.serving_table(_HOURLY_QUALITY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Duplicates of a record have the same arrival time, so they land in the same day partition.
        days = get_distinct_days(batch, "received_at")
        self._seen.append_new(flag_staged_readings(batch), ["record_id"], days)
        counts = (
            self._seen.read(days)
            .groupBy("hour_ts")
            .agg(
                count("*").alias("n_records"),
                count_if("is_invalid").alias("n_invalid"),
                count_if("is_stale").alias("n_stale"),
            )
        )
        self.counts.replace_days(counts, days)


class _TileWindowState(AreaState):
    """Emits an area's tile whenever a batch affects its 24-hour window.

    Invalid readings also stay in state, because they still count when deduplicating by hour.
    """

    columns = f"hour bigint, {_TILE_METRICS_SCHEMA}"

    def emit(
        self, known: np.ndarray, new: np.ndarray, evicted_up_to: int
    ) -> Iterator[pd.DataFrame]:
        cutoff = self.forget_up_to(known)
        window = known[is_usable(known) & (known["hour"] > cutoff)]
        if len(window) and np.any(
            (new["hour"] > cutoff) & (new["hour"] <= window["hour"][-1])
        ):
            values = window["intensity"].astype(int)
            latest = {
                "hour": window["hour"][-1],
                "latest_intensity": values[-1],
                "n_hours": len(values),
            }
            yield pd.DataFrame(
                [
                    latest
                    | {
                        "mean_24h": values.mean(),
                        "min_24h": values.min(),
                        "max_24h": values.max(),
                    }
                ]
            )

    def forget_up_to(self, known: np.ndarray) -> int:
        return (known["hour"][is_usable(known)] - 24).max(initial=NO_EVICTION_HOUR)


class TileStream(StreamJob):
    """Maintains dashboard `tiles`, each area's latest intensity and 24-hour statistics, from a telemetry stream.

    The readings in each window are kept in per-area state. A batch emits only the tiles it changes and rewrites
    only their shards.
    """

    def __init__(self, store: ParquetStore):
        super().__init__(store.checkpoint("tiles"))
        self.table = store.serving_table(_TILES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            _TileWindowState()
            .follow(stream)
            .withColumn("latest_hour", hour_start(col("hour")))
            .drop("hour")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(self.table.spark) as materialize:
            updates = materialize(batch)
            self.table.replace_keys(
                updates.select("area_id"), updates, self.table.folders_of(updates)
            )

    def tiles(self) -> DataFrame:
        """Return the current tile for every area that has had a valid reading."""
        return self.table.read().drop("shard")


class IncidentStream(StreamJob):
    """Sessionizes failed runs from a run log stream into `incidents`. A late row can merge two incidents."""

    def __init__(self, store: ParquetStore):
        super().__init__(store.checkpoint("incidents"))
        self.incidents = store.serving_table(_INCIDENTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        failures = failed_hours(batch)
        lookback_days = shift_days(get_distinct_days(failures, "started_at"), [-1])
        if not lookback_days:
            return
        # Incidents are partitioned by end date, and those ending before the earliest new failure cannot change.
        candidates = self.incidents.read(
            [day for day in self.incidents.days() if day >= lookback_days[0]]
        )
        # Failure counts are additive, so skip a batch that was already applied to avoid double counting.
        if not candidates.where(col("batch_id") == batch_id).isEmpty():
            return
        areas = failures.select("area_id").distinct()
        existing = candidates.drop("utc_day", "batch_id").join(
            areas, "area_id", "left_semi"
        )
        with scratch_space(batch.sparkSession) as materialize:
            merged = materialize(merge_incidents(existing.unionByName(failures)))
            changed = (
                merged.unionByName(existing)
                .groupBy(*existing.columns)
                .count()
                .where("count = 1")
            )
            days = get_distinct_days(changed, "ended_at")
            updates = merged.where(is_in_days(utc_day("ended_at"), days))
            self.incidents.replace_keys(
                areas, updates.withColumn("batch_id", lit(batch_id)), days
            )
