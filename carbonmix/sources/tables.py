"""Common table interface and partition helpers for Parquet and database storage."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    when,
)
from pyspark.sql.types import StructType

from carbonmix.functions.clock import utc_day

# Days are represented by their partition value: `yyyy-MM-dd`, or this placeholder for rows with a null timestamp.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Days = Collection[str]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Rows are partitioned by the UTC day of `time_column` and sorted within each file by `sort_by`. Tables used for key
    lookups are partitioned by `shard` instead: a SQL expression that maps the key to a bounded set of integers.

    `id_column` uniquely identifies a row. Among rows with the same `id_spread` values, new ids are ordered by the SQL
    expressions in `id_order`, the first of which is a timestamp. `code_columns` hold short enumerated values; other
    string columns have no length limit. `compression` overrides the session's Parquet codec.
    """

    name: str
    schema: str
    time_column: str
    id_column: str | None = None
    id_order: tuple[str, ...] = ()
    id_spread: tuple[str, ...] = ("area_id",)
    sort_by: tuple[str, ...] = ()
    code_columns: tuple[str, ...] = ()
    shard: str | None = None
    bucket_by: tuple[str, ...] = ()
    n_buckets: int = 0
    compression: str | None = None


@dataclass(frozen=True)
class WriteResult:
    """Summary of a write. `new_ids` are the ids that a Parquet table generated for rows without one."""

    n_rows: int
    days: list[str]
    new_ids: range = range(0)


class Table(ABC):
    """An appendable table that can be read by day. Concurrent writers are not supported."""

    @abstractmethod
    def create_if_absent(self) -> None:
        """Create the table with its declared schema if it does not exist."""

    @abstractmethod
    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only the given days without scanning the others."""

    @abstractmethod
    def append(self, df: DataFrame) -> WriteResult:
        """Append rows. Missing columns are filled with null, except the id, which is auto-incremented."""


class ReadOnlyTable(Table):
    """A table wrapper that allows reads but rejects writes, like a store under maintenance."""

    def __init__(self, table: Table):
        self._table = table

    def create_if_absent(self) -> None:
        pass

    def read(self, days: Days | None = None) -> DataFrame:
        return self._table.read(days)

    def append(self, df: DataFrame) -> WriteResult:
        raise PermissionError("the table is read-only")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.range(0).select().to(StructType.fromDDL(schema)).filter(lit(False))


def collect_days(day: Column) -> Column:
    """Aggregate dates into distinct partition values. The result size depends on the date range, not the row count."""
    # Formatting dates is slow, so deduplicate before casting to string.
    values = collect_set(day).cast("array<string>")
    return when(
        count("*") > count(day), concat(values, array(lit(NULL_DAY_PARTITION)))
    ).otherwise(values)


def is_in_days(day: Column, days: Days) -> Column:
    """Return whether a date matches one of the partition values in `days`."""
    return coalesce(day.cast("string"), lit(NULL_DAY_PARTITION)).isin(list(days))


def day_sql(day: str) -> str:
    """Format a day partition value as a SQL literal."""
    return "NULL" if day == NULL_DAY_PARTITION else f"'{day}'"


def get_distinct_days(df: DataFrame, time_column: str) -> list[str]:
    """Return the distinct UTC days of `time_column` as sorted partition values."""
    dates_df = df.select(utc_day(time_column).alias("day")).distinct()
    return sorted(dates_df.agg(collect_days(col("day"))).first()[0])


def shift_days(days: Days, offsets: Iterable[int]) -> list[str]:
    """Shift each non-null day by each of the `offsets` and return the sorted, distinct results."""
    return sorted(
        {
            str(np.datetime64(day) + offset)
            for offset in offsets
            for day in days
            if day != NULL_DAY_PARTITION
        }
    )
