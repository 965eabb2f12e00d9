"""The six data quality checks, applied to polls, staged records and stored telemetry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)

from carbonmix.functions.checks import (
    check_fuel_share,
    check_intensity,
    check_timestamp,
    is_stale,
)
from carbonmix.functions.clock import floor_hour
from carbonmix.functions.expressions import any_of
from carbonmix.schemas import FUELS, INTENSITY, SHARE_COLUMNS

CHECKS = ("intensity", "ts", *FUELS)


def build_failure_reasons(
    intensity_col: str, ts_col: str, share_cols: Sequence[str]
) -> dict[str, Column]:
    """Map each check in `CHECKS` to an expression for its failure reason, which is null if the check passes."""
    reasons = [
        check_intensity(intensity_col),
        check_timestamp(ts_col),
        *map(check_fuel_share, share_cols),
    ]
    return dict(zip(CHECKS, reasons, strict=True))


def with_validation_results(decoded_polls: DataFrame) -> DataFrame:
    """Add `violations` (e.g. `intensity:type,gas:range`), `is_valid` and `is_stale` to decoded polls.

    All three are null for a poll that could not be decoded.
    """
    reasons = build_failure_reasons("value_number", "hour_ts", SHARE_COLUMNS)
    type_violation = when(col("value_type").isin("string", "container"), "type")
    reasons["intensity"] = coalesce(type_violation, reasons["intensity"])
    violations = concat_ws(
        ",", *(concat(lit(f"{check}:"), reason) for check, reason in reasons.items())
    )
    is_decoded = isnull("extract_error")
    return (
        decoded_polls.withColumn("violations", when(is_decoded, violations))
        .withColumn("is_valid", col("violations") == "")
        .withColumn("is_stale", when(is_decoded, is_stale("hour_ts", "fetched_at")))
    )


def validate_staged_readings(staged: DataFrame) -> DataFrame:
    """Return each distinct staged record with a failure reason per check and an overall `is_valid` flag."""
    reasons = build_failure_reasons("intensity", "ts", FUELS)
    return staged.dropDuplicates(["record_id"]).select(
        "record_id",
        "area_id",
        *(reason.alias(f"{check}_reason") for check, reason in reasons.items()),
        isnull(coalesce(*reasons.values())).alias("is_valid"),
    )


def flag_staged_readings(staged: DataFrame) -> DataFrame:
    """Return each staged record's arrival hour and whether it was invalid or stale on arrival."""
    reasons = build_failure_reasons("intensity", "ts", FUELS)
    return staged.select(
        "record_id",
        floor_hour("received_at").alias("hour_ts"),
        isnotnull(coalesce(*reasons.values())).alias("is_invalid"),
        coalesce(is_stale(floor_hour("ts"), "received_at"), lit(False)).alias(
            "is_stale"
        ),
    ).distinct()


def audit_stored_quality(telemetry: DataFrame) -> DataFrame:
    """Count the stored rows that fail each check, per area. Failed checks do not prevent a row from being stored."""
    reasons = build_failure_reasons(INTENSITY, "ts", SHARE_COLUMNS)
    failure_conditions = {
        "n_missing_ts": reasons["ts"] == "missing",
        "n_missing_intensity": reasons["intensity"] == "missing",
        "n_intensity_range": reasons["intensity"] == "range",
        "n_missing_share": any_of(reasons[fuel] == "type" for fuel in FUELS),
        "n_share_range": any_of(reasons[fuel] == "range" for fuel in FUELS),
        "n_invalid": isnotnull(coalesce(*reasons.values())),
        "n_nan_share": any_of(map(isnan, SHARE_COLUMNS)),
    }
    failure_counts = (
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    )
    return telemetry.groupBy("area_id").agg(count("*").alias("n_rows"), *failure_counts)
