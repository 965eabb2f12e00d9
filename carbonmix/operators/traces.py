"""HTTP request traces for each run: attempt count, fetch duration and the cause of any feed failure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from carbonmix.operators.generation_feed import pivot_fuel_mix
from carbonmix.operators.intensity_feed import parse_intensity
from carbonmix.operators.responses import (
    RetryPolicy,
    pair_feeds_with_request_details,
    resolve_requests,
)
from carbonmix.schemas import FEEDS, POLL_KEY


def trace_run_fetches(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row per run, assuming the generation mix is requested only after a usable intensity response.

    `fetch_ms` is the total duration of the `n_attempts` attempts, including retry backoff. If a feed could not be
    fetched or decoded, `failed_feed` and `cause` identify the failure, and `http_status` and `transport_error`
    come from that feed's last attempt.
    """
    polls = pivot_fuel_mix(
        parse_intensity(
            pair_feeds_with_request_details(resolve_requests(responses, policy))
        )
    )

    def build_failure_struct(feed: str) -> Column:
        cause = coalesce(f"{feed}_error", f"{feed}_fault").alias("cause")
        details = struct(
            lit(feed).alias("failed_feed"),
            cause,
            f"{feed}.http_status",
            f"{feed}.transport_error",
        )
        return when(isnotnull(f"{feed}_fault"), details)

    def sum_feeds(field: str) -> Column:
        generation_value = when(isnull("intensity_fault"), col(f"generation.{field}"))
        return zeroifnull(f"intensity.{field}") + zeroifnull(generation_value)

    return polls.withColumn(
        "failure", coalesce(*map(build_failure_struct, FEEDS))
    ).select(
        *POLL_KEY,
        "fetched_at",
        sum_feeds("attempts").alias("n_attempts"),
        sum_feeds("fetch_ms").alias("fetch_ms"),
        "failure.*",
    )
