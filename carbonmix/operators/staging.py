"""Reconcile half-hourly staged records, which may be late or duplicated, with the hourly telemetry table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, struct

from carbonmix.functions.checks import is_valid_intensity, is_valid_mix
from carbonmix.functions.clock import floor_hour
from carbonmix.functions.numbers import round_to_int
from carbonmix.functions.salting import salted_join, collect_salt_bitmask
from carbonmix.operators.readings import count_rows_per_hour
from carbonmix.schemas import (
    FUELS,
    HOUR_KEY,
    INTENSITY,
    SHARE_COLUMN_BY_FUEL,
    SHARE_COLUMNS,
)


def filter_new_hours(candidates: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return candidates whose hour has no stored row, valid or not. Expects one candidate per area and `hour_ts`."""
    return candidates.join(
        count_rows_per_hour(telemetry), HOUR_KEY, "left_anti"
    ).select(*candidates.columns)


def get_records_for_new_hours(staged: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return the deduplicated staged records whose hour is not stored yet."""
    records = _with_hour(staged)
    new_hours = filter_new_hours(
        records.groupBy(*HOUR_KEY).agg(collect_salt_bitmask("record_id")), telemetry
    )
    deduplicated = records.select("record_id", *HOUR_KEY).dropDuplicates(["record_id"])
    return salted_join(deduplicated, "record_id", new_hours, HOUR_KEY, "inner").select(
        *deduplicated.columns
    )


def get_first_record_per_hour(staged: DataFrame) -> DataFrame:
    """Return the first storable record received per area and hour, using telemetry column names, without averaging."""
    is_storable = isnull("intensity") | isnotnull(round_to_int("intensity"))
    return (
        _with_hour(staged)
        .filter(is_storable)
        .dropDuplicates(["record_id"])
        .groupBy(*HOUR_KEY)
        .agg(
            F.min(_build_telemetry_struct()).alias("first"),
            (count("*") - 1).alias("n_discarded"),
        )
        .select(*HOUR_KEY, "first.*", "n_discarded")
        .drop("received_at")
    )


def find_repairs(telemetry: DataFrame, staged: DataFrame) -> DataFrame:
    """Return invalid stored rows whose hour has a valid staged record, with the latest such record as `repair`."""
    corrections = (
        _with_hour(staged)
        .filter(_is_valid_reading("intensity", FUELS))
        .groupBy(*HOUR_KEY)
        .agg(F.max(_build_telemetry_struct()).alias("repair"))
    )
    invalid_rows = _with_hour(telemetry).filter(
        ~_is_valid_reading(INTENSITY, SHARE_COLUMNS)
    )
    hourly_repairs = (
        invalid_rows.groupBy(*HOUR_KEY)
        .agg(collect_salt_bitmask("id"))
        .join(corrections, HOUR_KEY)
    )
    return salted_join(invalid_rows, "id", hourly_repairs, HOUR_KEY, "inner").select(
        *telemetry.columns, "repair"
    )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("ts")).withColumn("hour_ts", floor_hour("ts"))


def _build_telemetry_struct() -> Column:
    """Build a struct of a staged record's values under telemetry column names that sorts by arrival time."""
    shares = (
        col(fuel).alias(share_col) for fuel, share_col in SHARE_COLUMN_BY_FUEL.items()
    )
    return struct(
        "received_at", "record_id", round_to_int("intensity").alias(INTENSITY), *shares
    )


def _is_valid_reading(intensity_col: str, share_cols: Sequence[str]) -> Column:
    return coalesce(
        is_valid_intensity(intensity_col) & is_valid_mix(share_cols), lit(False)
    )
