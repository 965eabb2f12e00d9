"""Individual load stages, each exposed as its own DataFrame, and feed audit reports."""

from pyspark.sql import DataFrame, SparkSession

from carbonmix.operators import feed_audit, polls, responses
from carbonmix.sources import inputs


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each feed request under the retry policy."""
    return responses.resolve_responses(inputs.feed_responses(spark, data_dir))


def pair_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the recorded feed requests into polls, including runs where one feed is missing."""
    return responses.pair_feeds(fetch_responses(spark, data_dir))


def scan_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first raw intensity record from each poll."""
    return polls.intensity_records(inputs.polls(spark, data_dir)).drop("area_id")


def resolve_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's actual intensity, falling back to the forecast if it is missing or zero."""
    return polls.intensity_values(inputs.polls(spark, data_dir)).drop("area_id")


def parse_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's time window, the hour it is stored under and its true UTC hour."""
    return polls.time_windows(inputs.polls(spark, data_dir)).drop("area_id")


def scan_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each poll into one row per fuel entry."""
    return polls.explode_fuel_entries(inputs.polls(spark, data_dir)).drop("area_id")


def pivot_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each poll's fuel entries into gas, nuclear, wind and solar share columns."""
    return polls.fuel_mixes(inputs.polls(spark, data_dir)).drop("area_id")


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each decodable poll and list its failed data quality checks."""
    return polls.validate_polls(inputs.polls(spark, data_dir)).drop("area_id")


def flag_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each poll's data at fetch time and flag stale polls."""
    return polls.flag_stale(inputs.polls(spark, data_dir))


def other_fuel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each area's "Other" share by fuel."""
    return feed_audit.compute_other_fuel_breakdown(inputs.polls(spark, data_dir))


def feed_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the feed's own forecast, which the load stores when the actual value is missing."""
    return feed_audit.compute_feed_forecast_accuracy(inputs.polls(spark, data_dir))


def discarded_poll_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the intensity variation lost by keeping only the first poll of each hour."""
    return feed_audit.compute_discarded_poll_drift(inputs.polls(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON paths and types observed in each feed's payloads."""
    return feed_audit.detect_payload_schema_drift(inputs.polls(spark, data_dir))


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payloads among the fetched responses."""
    return feed_audit.count_distinct_payloads(inputs.polls(spark, data_dir))


def feed_reliability_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rate-limited responses, errors, timeouts and retries per feed and hour."""
    return responses.compute_hourly_feed_reliability(
        inputs.feed_responses(spark, data_dir)
    )


def retry_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that succeeded on retry, grouped by the status of the first attempt."""
    return responses.compute_retry_effectiveness(inputs.feed_responses(spark, data_dir))
