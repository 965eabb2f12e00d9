"""SparkSession factory with recommended settings. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type gets min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value of a duplicate JSON key; otherwise the body is treated as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # JSON bodies compress well, so even a few megabytes are expensive to parse. Split small files across tasks too.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default codegen cache holds, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings overridden by `settings`."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    builder = SparkSession.builder.appName("carbonmix")
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
