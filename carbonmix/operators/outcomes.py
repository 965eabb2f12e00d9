"""Select the poll to store for each hour and compute the run log outcome of every poll.

The result is equivalent to processing polls sequentially, ordered by `fetched_at` and then `poll_id`. No sort per
area or hour is needed: one aggregation finds each hour's first poll, and every poll is compared against it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from carbonmix.functions.numbers import round_to_int, text_to_int
from carbonmix.functions.salting import salted_join, collect_salt_bitmask
from carbonmix.operators.polls import decode_feeds
from carbonmix.operators.quality import with_validation_results
from carbonmix.operators.readings import readings
from carbonmix.schemas import FEEDS, HOUR_KEY, INTENSITY, METRICS, RUN_KEY

# Processing order of the polls within an area. These columns also uniquely identify a poll in that area.
_POLL_ORDER = ("fetched_at", "poll_id")

# Error message prefix for each pipeline step.
MESSAGE_PREFIXES = {
    "extract": "Pipeline failed: ",
    "validate": "Data quality validation failed: ",
    "write": "Database write failed: ",
}


def evaluate_distinct_polls(
    polls: DataFrame, strict: bool = False, convert_offset: bool = False
) -> DataFrame:
    """Run `evaluate_polls` and deduplicate the result by `RUN_KEY`."""
    return evaluate_polls(polls, strict, convert_offset).dropDuplicates(RUN_KEY)


def evaluate_polls(
    polls: DataFrame, strict: bool = False, convert_offset: bool = False
) -> DataFrame:
    """Decode and validate raw polls, and convert their intensity to the stored integer type.

    `is_candidate` is true if the poll was decoded and, in `strict` mode, also passed validation. `is_storable`
    is true if the value is null, or a number or integer string that fits in 32 bits. In `strict` mode, polls
    that may be quarantined keep their bodies and fetch errors in `raw`.
    """
    value_type = col("value_type")
    int_intensity = when(
        value_type == "number", round_to_int("value_number")
    ).otherwise(text_to_int(col("value_text")))
    validated_polls = (
        with_validation_results(decode_feeds(polls, convert_offset))
        .withColumn(INTENSITY, int_intensity)
        .withColumn("is_storable", isnotnull(INTENSITY) | (value_type == "null"))
    )
    columns = [
        "hour_ts",
        *METRICS,
        "extract_error",
        "violations",
        "is_valid",
        "is_stale",
        "is_storable",
    ]
    columns.append(
        "fetch_ms"
        if "fetch_ms" in polls.columns
        else lit(0).cast("bigint").alias("fetch_ms")
    )
    is_candidate = isnull("extract_error")
    if strict:
        is_candidate &= col("is_valid")
        raw = struct(
            *(f"{feed}_{suffix}" for suffix in ("body", "error") for feed in FEEDS)
        )
        columns.append(when(~(is_candidate & col("is_storable")), raw).alias("raw"))
    return validated_polls.select(
        *RUN_KEY, *columns, is_candidate.alias("is_candidate")
    )


def select_hourly_candidates(
    evaluated_polls: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Return one row per area and hour with candidates: its `first` storable poll, `is_stored` and `stored_by`."""
    storable_poll = when(col("is_storable"), struct(*_POLL_ORDER, *METRICS))
    by_hour = evaluated_polls.filter("is_candidate").groupBy(*HOUR_KEY)
    first_polls = by_hour.agg(
        F.min(storable_poll).alias("first"), collect_salt_bitmask("poll_id")
    )
    if "poll_id" not in telemetry.columns:
        null_lineage_columns = {
            "fetched_at": lit(None).cast("timestamp"),
            "poll_id": lit(None).cast("bigint"),
        }
        telemetry = telemetry.withColumns(null_lineage_columns)
    return first_polls.join(readings(telemetry, _POLL_ORDER), HOUR_KEY, "left").select(
        *HOUR_KEY,
        "first",
        isnotnull("id").alias("is_stored"),
        _build_poll_order_key("").alias("stored_by"),
        "salts",
    )


def to_telemetry(hourly_candidates: DataFrame) -> DataFrame:
    """Return the rows to append: the first storable poll of each hour that is not yet stored."""
    return hourly_candidates.filter(isnotnull("first") & ~col("is_stored")).select(
        "area_id",
        col("hour_ts").alias("ts"),
        *(f"first.{column}" for column in (*METRICS, *_POLL_ORDER)),
    )


def compute_run_outcomes(
    evaluated_polls: DataFrame,
    hourly_candidates: DataFrame,
    write_error: str | None = None,
) -> DataFrame:
    """Add the run log columns. `write_error` is the store's error if it rejected the rows from `to_telemetry`.

    A poll whose row was already written by a load that stopped before logging counts as a success.
    """
    poll_key = _build_poll_order_key("")
    first_key = _build_poll_order_key("first.")
    stored_by = col("stored_by")
    is_stored = col("is_stored")
    if write_error is None:
        writer_key = when(is_stored, stored_by).otherwise(first_key)
        is_stored_by_other_poll = is_stored & (
            isnull("first") | (stored_by != first_key)
        )
        is_duplicate_hour = is_stored_by_other_poll | (
            isnotnull("first") & (poll_key > first_key)
        )
    else:
        writer_key = stored_by
        is_duplicate_hour = is_stored
    is_success = col("is_candidate") & equal_null(writer_key, poll_key)

    failed_step = (
        when(isnotnull("extract_error"), "extract")
        .when(~col("is_candidate"), "validate")
        .when(~is_success & ~is_duplicate_hour, "write")
    )
    step = col("failed_step")
    status = (
        when(is_success, "success")
        .when(isnull(step), "skipped")
        .when(~col("is_valid"), "partial")
        .otherwise("failure")
    )
    error_details = {
        "extract": col("extract_error"),
        "validate": col("violations"),
        "write": lit(write_error or "the intensity is not a 32-bit integer"),
    }
    error_messages = (
        when(step == name, concat(lit(prefix), error_details[name]))
        for name, prefix in MESSAGE_PREFIXES.items()
    )
    return (
        salted_join(evaluated_polls, "poll_id", hourly_candidates, HOUR_KEY, "left")
        .withColumn("failed_step", failed_step)
        .withColumns(
            {
                "run_timestamp": col("fetched_at"),
                "status": status,
                "rows_inserted": is_success.cast("int"),
                "error_message": coalesce(*error_messages),
                "is_final": lit(write_error is None) | ~equal_null(step, lit("write")),
            }
        )
        .drop("first", "is_stored", "stored_by")
    )


def _build_poll_order_key(prefix: str) -> Column:
    return struct(*(prefix + column for column in _POLL_ORDER))
