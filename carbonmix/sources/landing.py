"""Landing zone for raw polls, stored as JSON Lines and partitioned by UTC fetch date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from carbonmix import schemas
from carbonmix.functions.clock import utc_day
from carbonmix.functions.expressions import any_of
from carbonmix.sources.files import unsorted_writes

MAX_BYTES_PER_BATCH = 64 << 30
UNLIMITED_FILE_AGE = "36500d"

# Gzip files are not splittable, so cap the file size to bound the work per read task.
POLLS_PER_FILE = 100_000

_LINE_SCHEMA = f"{schemas.POLLS_SCHEMA}, unreadable_line string"
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_READ_OPTIONS = {
    "timeZone": "UTC",
    "columnNameOfCorruptRecord": "unreadable_line",
    "recursiveFileLookup": "true",
}


def land_polls(polls: DataFrame, path: str, compress: bool = False) -> None:
    """Append raw polls to the landing zone, gzipped if `compress` is set. The readers support both formats."""
    polls_with_day = polls.withColumn("utc_day", utc_day("fetched_at"))
    options = (
        _WRITE_OPTIONS
        | {"maxRecordsPerFile": POLLS_PER_FILE}
        | (_GZIP_OPTIONS if compress else {})
    )
    with unsorted_writes(polls.sparkSession):
        polls_with_day.write.mode("append").partitionBy("utc_day").options(
            **options
        ).json(path)


def read_lines(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """Read one row per line, including corrupt records. `extra_columns` are DDL column definitions."""
    return (
        spark.read.schema(", ".join([_LINE_SCHEMA, *extra_columns]))
        .options(**_READ_OPTIONS)
        .json(path)
    )


def stream_lines(
    spark: SparkSession, path: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read the landing zone as a stream, like `read_lines`, picking up files regardless of their age.

    Each micro-batch reads up to `max_bytes` of files, or a single larger file. The rest are left for later batches.
    """
    source_options = {"maxFileAge": UNLIMITED_FILE_AGE, "maxBytesPerTrigger": max_bytes}
    return (
        spark.readStream.schema(_LINE_SCHEMA)
        .options(**_READ_OPTIONS, **source_options)
        .json(path)
    )


def is_corrupt_record() -> Column:
    """Return whether a line is malformed JSON, has a type mismatch, or has a null poll key or `fetched_at`."""
    return isnotnull("unreadable_line") | any_of(
        map(isnull, [*schemas.POLL_KEY, "fetched_at"])
    )
