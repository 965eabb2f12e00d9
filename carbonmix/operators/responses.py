"""Build polls from recorded HTTP attempts by applying the retry policy and pairing each run's two feeds."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    element_at,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from carbonmix.functions.clock import floor_hour
from carbonmix.functions.json_values import is_json
from carbonmix.schemas import FEEDS, POLL_KEY

FIRST_ERROR_STATUS = 400
REQUEST_KEY = [*POLL_KEY, "feed"]
_ATTEMPT_ORDER = ["requested_at", "response_id"]
_ATTEMPT_KEY = [*REQUEST_KEY, *_ATTEMPT_ORDER]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts, initial backoff delay (doubled on each retry) and response timeout for a request."""

    attempts: int = 3
    first_wait_s: int = 2
    timeout_s: float = 10

    @property
    def waits_s(self) -> list[int]:
        """The backoff delay before each attempt, in seconds."""
        return [0, *(self.first_wait_s << retry for retry in range(self.attempts - 1))]


def is_success() -> Column:
    """Return whether an attempt has a status below 400 and a valid JSON body."""
    return (col("http_status") < FIRST_ERROR_STATUS) & is_json("body")


def limit_attempts(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Deduplicate and number each request's attempts, keeping the first `policy.attempts` of them."""
    attempt_number = row_number().over(
        Window.partitionBy(*REQUEST_KEY).orderBy(*_ATTEMPT_ORDER)
    )
    numbered_attempts = responses.dropDuplicates(_ATTEMPT_KEY).withColumn(
        "number", attempt_number
    )
    return numbered_attempts.filter(col("number") <= policy.attempts)


def resolve_responses(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row per request with its attempt count and final body or error.

    An attempt succeeds with a status below 400 and a JSON body. Anything else is retried, and the last
    attempt's error is reported as `transport`, `http` or `not_json`.
    """
    return resolve_requests(responses, policy).drop(
        "fetch_ms", "http_status", "transport_error"
    )


def resolve_requests(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Like `resolve_responses`, plus `fetch_ms` and the last attempt's `http_status` and `transport_error`.

    `fetch_ms` includes backoff. Attempts are ranked without their bodies, so each task shuffles one body per request.
    """
    first_success = (
        responses.filter(is_success())
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min(struct(struct(*_ATTEMPT_ORDER).alias("turn"), "body")).alias(
                "success"
            )
        )
    )
    attempt_details = struct("number", "elapsed_ms", "http_status", "transport_error")
    attempt_history = (
        limit_attempts(responses, policy)
        .groupBy(*REQUEST_KEY)
        .agg(
            sort_array(collect_list(struct(*_ATTEMPT_ORDER))).alias("turns"),
            max_by("http_status", "number").alias("last_status"),
            sort_array(collect_list(attempt_details)).alias("answers"),
        )
    )
    success_position = array_position("turns", col("success.turn")).cast("int")
    succeeded = success_position > 0
    attempt_count = when(succeeded, success_position).otherwise(size("turns"))
    error = (
        when(succeeded, None)
        .when(isnull("last_status"), "transport")
        .when(col("last_status") >= FIRST_ERROR_STATUS, "http")
        .otherwise("not_json")
    )
    total_backoff_s = element_at(lit(list(accumulate(policy.waits_s))), attempt_count)
    latencies_ms = F.slice("answers.elapsed_ms", 1, attempt_count)
    return attempt_history.join(first_success, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        attempt_count.alias("attempts"),
        total_backoff_s.alias("waited_s"),
        element_at("turns.requested_at", attempt_count).alias("fetched_at"),
        when(succeeded, col("success.body")).alias("body"),
        error.alias("error"),
        aggregate(
            latencies_ms,
            total_backoff_s.cast("bigint") * 1000,
            lambda acc, x: acc + zeroifnull(x),
        ).alias("fetch_ms"),
        *(
            element_at(f"answers.{name}", attempt_count).alias(name)
            for name in ("http_status", "transport_error")
        ),
    )


def pair_feeds(requests: DataFrame) -> DataFrame:
    """Pivot `resolve_responses` output into one poll per run. A feed with no request gets the error `missing`."""
    return pair_feeds_with_request_details(requests).drop(*FEEDS)


def build_polls_from_responses(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Build polls from HTTP attempts, with total `fetch_ms` and errors that include the status or exception."""
    polls = pair_feeds_with_request_details(resolve_requests(responses, policy))
    for feed in FEEDS:
        error_message = concat_ws(
            ": ", f"{feed}_error", f"{feed}.http_status", f"{feed}.transport_error"
        )
        polls = polls.withColumn(
            f"{feed}_error", when(isnotnull(f"{feed}_error"), error_message)
        )
    return polls.withColumn(
        "fetch_ms", sum(zeroifnull(f"{feed}.fetch_ms") for feed in FEEDS)
    ).drop(*FEEDS)


def pair_feeds_with_request_details(requests: DataFrame) -> DataFrame:
    """Like `pair_feeds`, but keep each request's details in a struct column named after its feed."""
    return _sides(requests).select(
        *POLL_KEY,
        *FEEDS,
        coalesce("intensity.fetched_at", "generation.fetched_at").alias("fetched_at"),
        *(col(f"{feed}.body").alias(f"{feed}_body") for feed in FEEDS),
        *(
            when(isnull(feed), "missing")
            .otherwise(col(f"{feed}.error"))
            .alias(f"{feed}_error")
            for feed in FEEDS
        ),
    )


def complete_polls(requests: DataFrame) -> DataFrame:
    """Return the runs in which both requests succeeded, with the fetch time of each."""
    return (
        _sides(requests)
        .filter(isnotnull("intensity.body") & isnotnull("generation.body"))
        .select(
            *POLL_KEY,
            col("intensity.fetched_at").alias("fetched_at"),
            col("generation.fetched_at").alias("generation_fetched_at"),
            *(col(f"{feed}.body").alias(f"{feed}_body") for feed in FEEDS),
        )
    )


def compute_hourly_feed_reliability(responses: DataFrame) -> DataFrame:
    """Aggregate attempts, retries, timeouts, rate limits, other errors and latency per feed and hour."""
    attempts = responses.dropDuplicates(_ATTEMPT_KEY)
    hour = floor_hour("requested_at").alias("hour_ts")
    first_attempt_counts = (
        responses.groupBy(*REQUEST_KEY)
        .agg(F.min("requested_at").alias("requested_at"))
        .groupBy("feed", hour)
        .agg(count("*").alias("n_first_attempts"))
    )
    status = col("http_status")
    metrics = {
        "n_no_answer": count_if(isnull(status)),
        "n_rate_limited": count_if(status == 429),
        "n_client_error": count_if(status.between(400, 499) & (status != 429)),
        "n_server_error": count_if(status >= 500),
        "mean_ms": avg("elapsed_ms"),
    }
    return (
        attempts.groupBy("feed", hour)
        .agg(
            count("*").alias("n_attempts"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .join(first_attempt_counts, ["feed", "hour_ts"], "left")
        .withColumn("n_repeats", col("n_attempts") - zeroifnull("n_first_attempts"))
        .select("feed", "hour_ts", "n_attempts", "n_repeats", *metrics)
    )


def compute_retry_effectiveness(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Count the requests that succeeded on retry and sum the backoff time, by feed and first status.

    `first_status` is null if there was no response, and below 400 if the response was not JSON.
    """
    first_status = min_by("http_status", struct(*_ATTEMPT_ORDER)).alias("first_status")
    succeeded = isnull("error")
    return (
        resolve_responses(responses, policy)
        .filter((col("attempts") > 1) | ~succeeded)
        .join(responses.groupBy(*REQUEST_KEY).agg(first_status), REQUEST_KEY)
        .groupBy("feed", "first_status")
        .agg(
            count("*").alias("n_requests"),
            count_if(succeeded).alias("n_rescued"),
            F.sum(col("attempts") - 1).alias("n_retries"),
            F.sum("waited_s").alias("waited_s"),
        )
    )


def _sides(requests: DataFrame) -> DataFrame:
    """Pivot to one row per run with a struct per feed. Feeds are paired by poll key, never by payload timestamps."""
    request_details = struct(
        *(column for column in requests.columns if column not in REQUEST_KEY)
    )
    feed_structs = (
        any_value(when(col("feed") == feed, request_details), True).alias(feed)
        for feed in FEEDS
    )
    return (
        requests.filter(col("feed").isin(*FEEDS)).groupBy(*POLL_KEY).agg(*feed_structs)
    )
