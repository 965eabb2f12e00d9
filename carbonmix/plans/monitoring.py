"""Monitoring reports on ETL run health and stored data quality."""

from pyspark.sql import DataFrame, SparkSession

from carbonmix.operators import anomalies, quality, run_log, traces
from carbonmix.schemas import POLL_KEY
from carbonmix.sources import inputs
from carbonmix.sources.store import RUN_TRACES, create_temp_store


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts by status, failure rate and execution time per area and day."""
    return run_log.run_health_daily(inputs.etl_runs(spark, data_dir))


def approx_run_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail execution times per day and status."""
    return run_log.run_time_percentiles(inputs.etl_runs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failed runs with its recovery time."""
    return run_log.failure_streaks(inputs.etl_runs(spark, data_dir))


def zone_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute slots in which the load failed for most areas of a zone."""
    return run_log.zone_outages(
        inputs.etl_runs(spark, data_dir), inputs.areas(spark, data_dir)
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by normalized error message to identify recurring causes."""
    return run_log.error_signatures(inputs.etl_runs(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 30-minute slots with no run log entry, per area and day."""
    return run_log.missed_runs(inputs.etl_runs(spark, data_dir))


def reconcile_runs_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the inserted row counts in the run log with the stored row counts."""
    return run_log.reconcile_runs_with_store(
        inputs.etl_runs(spark, data_dir), inputs.telemetry(spark, data_dir)
    )


def stored_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that fail each data quality check, per area."""
    return quality.audit_stored_quality(inputs.telemetry(spark, data_dir))


def intensity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-range intensities that are outliers against their area's trailing 7-day baseline."""
    return anomalies.detect_intensity_spikes(inputs.telemetry(spark, data_dir))


def frozen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a feed's timestamps advance but its values stay constant."""
    return anomalies.detect_frozen_readings(inputs.telemetry(spark, data_dir))


def explain_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the missing hours in each telemetry gap by cause, such as no run, a failed fetch or a failed write."""
    return run_log.explain_missing_hours(
        inputs.telemetry(spark, data_dir), inputs.etl_runs(spark, data_dir)
    )


def trace_run_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each run's attempt count, fetch duration and exact failure cause."""
    table = create_temp_store(spark).table(RUN_TRACES)
    table.append_new(
        traces.trace_run_fetches(inputs.feed_responses(spark, data_dir)), POLL_KEY
    )
    return table.read().drop("fetched_at", "utc_day")
