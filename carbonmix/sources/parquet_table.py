"""Append-only catalog tables that can be written by this library or by plain SQL."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros

from carbonmix.functions.clock import utc_day_sql
from carbonmix.schemas import LATEST_DAY
from carbonmix.sources.catalog_table import CatalogTable
from carbonmix.sources.files import scratch_space
from carbonmix.sources.row_ids import LARGEST_ID, assign_row_ids, find_unused_id_range
from carbonmix.sources.tables import (
    NULL_DAY_PARTITION,
    Days,
    Table,
    WriteResult,
    is_in_days,
)


class ParquetTable(CatalogTable, Table):
    """A partitioned Parquet table. SQL inserts should set `utc_day` to the UTC date of the time column.

    Rows inserted without it go to the null partition, along with rows that have no timestamp. They are still returned
    for the correct day, but every read has to scan them.
    """

    def read(self, days: Days | None = None) -> DataFrame:
        stored_days = set(self.days())
        read_days = sorted(
            (stored_days if days is None else stored_days.intersection(days))
            - {NULL_DAY_PARTITION}
        )
        df = self.read_folders(read_days)
        if NULL_DAY_PARTITION in stored_days:
            null_day_df = self.read_folders([NULL_DAY_PARTITION]).withColumn(
                self._part, self._part_of_row()
            )
            df = df.union(
                null_day_df
                if days is None
                else null_day_df.filter(is_in_days(col(self._part), days))
            )
        return (
            df.withMetadata(self._part, {LATEST_DAY: read_days[-1]})
            if read_days
            else df
        )

    def read_folders(self, days: Days) -> DataFrame:
        """Read the given partitions, which must exist, leaving `utc_day` as stored."""
        return self._scan([f"{self._part}={day}" for day in days])

    def newest_day(self) -> str | None:
        """Return the latest day whose partition contains data files."""
        for day in sorted(set(self.days()) - {NULL_DAY_PARTITION}, reverse=True):
            if any(
                not name.startswith(("_", "."))
                for name in self.folder.names(f"{self._part}={day}")
            ):
                return day
        return None

    def as_sql(self) -> str:
        """Return the SQL equivalent of `read`. A filter on `utc_day` prunes both sides of the union."""
        return (
            f"SELECT * FROM {self.name} WHERE utc_day IS NOT NULL UNION ALL\n"
            f"SELECT * EXCEPT (utc_day), {utc_day_sql(self.spec.time_column)} AS utc_day\n"
            f"FROM {self.name} WHERE utc_day IS NULL"
        )

    def stream(self) -> DataFrame:
        """Stream existing and newly written rows, with the file modification time as `revision`.

        If a partition is overwritten after being read, its rows are emitted again with a higher revision.
        """
        self.folder.create()
        reader = self.spark.readStream.schema(self.spec.schema)
        stream_df = reader.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        ).parquet(self.path)
        return stream_df.withColumn(
            "revision", unix_micros("_metadata.file_modification_time")
        )

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows. Assigning ids evaluates `df` twice (count, then write), so materialize expensive inputs."""
        self.create_if_absent()
        spec, conformed_df = self.spec, self._conform(df)
        if spec.id_column is None or spec.id_column in df.columns:
            return self._insert(self._deal(conformed_df))
        numbered_df, new_ids = assign_row_ids(conformed_df, spec, self._first_free_id)
        # Id assignment already repartitions by day, unless ids are ordered by something other than the time column.
        result = self._insert(
            numbered_df
            if spec.id_order[0] == spec.time_column
            else self._deal(numbered_df)
        )
        return replace(result, new_ids=new_ids)

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], days: Days | None = None
    ) -> WriteResult:
        """Append rows whose key is not already stored for their day. Pass `days` to avoid computing them from `df`."""
        if not self.days():
            return self.append(df)
        if days is not None:
            existing_keys = self.read(days).select(*key_columns).distinct()
            return self.append(df.join(existing_keys, list(key_columns), "left_anti"))
        with scratch_space(self.spark) as materialize:
            df = materialize(df)
            return self.append_new(df, key_columns, self.folders_of(df))

    def _deal(self, df: DataFrame) -> DataFrame:
        """Rebalance the rows to produce evenly sized files, even when partitions are skewed."""
        return df.hint("rebalance", self._part)

    def _first_free_id(self, n_rows: int) -> int:
        """Return the first of `n_rows` unused ids: after the maximum id, or in a gap below it if that would overflow.

        Other writers may have inserted ids, so the maximum is read from the table. The latest partition provides a
        lower bound, which lets Parquet footer statistics skip nearly all older files.
        """
        id_col, max_id = col(self.spec.id_column), 0
        if self.days():
            bound = (
                self.read([self.newest_day() or NULL_DAY_PARTITION])
                .agg(greatest(F.max(id_col), lit(0)))
                .scalar()
            )
            max_id = (
                self.read().filter(id_col >= bound).agg(F.max(id_col)).first()[0] or 0
            )
        return (
            max_id + 1
            if max_id < LARGEST_ID - n_rows
            else find_unused_id_range(self.read().select(id_col), n_rows)
        )


class BucketedTable(ParquetTable):
    """A table whose day partitions are hash-bucketed on `bucket_by` into `n_buckets` buckets.

    Grouping by these columns, or joining two such tables on them, avoids a shuffle.
    """

    def read(self, days: Days | None = None) -> DataFrame:
        """Read by table name, because the bucketing metadata is only available through the catalog."""
        self.create_if_absent()
        self.spark.catalog.recoverPartitions(self.name)
        df = self.spark.table(self.name)
        return df if days is None else df.filter(is_in_days(col(self._part), days))

    def _bucketing(self) -> str:
        bucket_columns = ", ".join(self.spec.bucket_by)
        return f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.spec.n_buckets} BUCKETS\n"

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.spec.n_buckets, *self.spec.bucket_by)
