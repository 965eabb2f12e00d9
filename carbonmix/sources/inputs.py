"""Readers for the input tables, stored as `<name>.parquet` in a data directory and read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from carbonmix import schemas


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the grid areas, each of which identifies one time series."""
    return spark.read.schema(schemas.AREAS_SCHEMA).parquet(f"{data_dir}/areas.parquet")


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polls, which contain both raw feed responses for each run."""
    return spark.read.schema(schemas.POLLS_SCHEMA).parquet(f"{data_dir}/polls.parquet")


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded feed responses, one row per HTTP attempt."""
    return spark.read.schema(schemas.FEED_RESPONSES_SCHEMA).parquet(
        f"{data_dir}/feed_responses.parquet"
    )


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read extracted but unvalidated records from other collectors and backfills."""
    return spark.read.schema(schemas.STAGED_READINGS_SCHEMA).parquet(
        f"{data_dir}/staged_readings.parquet"
    )


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly telemetry written by previous runs."""
    return spark.read.schema(schemas.TELEMETRY_SCHEMA).parquet(
        f"{data_dir}/telemetry.parquet"
    )


def etl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of previous ETL runs."""
    return spark.read.schema(schemas.ETL_RUNS_SCHEMA).parquet(
        f"{data_dir}/etl_runs.parquet"
    )


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts written by external models."""
    return spark.read.schema(schemas.PREDICTIONS).parquet(
        f"{data_dir}/predictions.parquet"
    )


def feed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-attempt responses recorded during a single poll of all feed URLs."""
    return spark.read.schema(schemas.FEED_ANSWERS).parquet(
        f"{data_dir}/feed_answers.parquet"
    )


def forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the released versions of the pretrained intensity forecasting model, in ONNX format."""
    return spark.read.schema(schemas.FORECAST_MODELS).parquet(
        f"{data_dir}/forecast_models.parquet"
    )
