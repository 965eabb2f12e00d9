"""Spark catalog tables stored as plain Parquet and partitioned by UTC day.

The tables are external, so the files are the only state. Any Parquet reader can read the directory, SQL can query the
table by name, and a catalog that is missing the table only needs to register it again.
"""

import secrets
from contextlib import nullcontext
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from carbonmix.functions.clock import utc_day
from carbonmix.functions.expressions import sql_string_literal
from carbonmix.sources.files import FileSystemDir, unsorted_writes
from carbonmix.sources.tables import (
    TableSpec,
    WriteResult,
    collect_days,
    create_empty_df,
)

_JOB_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class CatalogTable:
    """An external table defined by `spec`, registered as `<database>.<name>` and stored at `<root>/<name>`.

    Rows include the partition column: `utc_day`, or `shard` if the spec defines one. For sharded tables, methods
    accept and return shard values in place of days.
    """

    _below_day: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str, database: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.database = database
        self.name = f"{database}.{spec.name}"
        self.path = f"{root}/{spec.name}"
        self.folder = FileSystemDir(spark, self.path)
        self._is_checked = False
        self._part, partition_type = (
            ("shard", "long") if spec.shard else ("utc_day", "date")
        )
        self._schema = StructType.fromDDL(spec.schema)
        self._in_files = StructType(
            [field for field in self._schema if field.name != self._part]
        )
        if self._part not in self._schema.names:
            self._schema.add(self._part, partition_type)

    def declaration(self) -> list[str]:
        """Return the DDL statements that register the table and recover its partitions in any Spark session."""
        partition_columns = [self._part, *self._below_day]
        column_defs = [
            f"{field.name} {field.dataType.simpleString()}" for field in self._schema
        ]
        column_defs += [f"{name} bigint" for name in self._below_day]
        # Dropping a database deletes its directory, so the database location must not contain the tables.
        database_location = self.folder.uri.rpartition("/")[0] + "/_database"
        compression_option = (
            f", compression {sql_string_literal(self.spec.compression)}"
            if self.spec.compression
            else ""
        )
        return [
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_string_literal(database_location)}",
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(column_defs)})\n"
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic'{compression_option}) PARTITIONED BY ({', '.join(partition_columns)})\n"
            f"{self._bucketing()}LOCATION {sql_string_literal(self.folder.uri)}",
            f"ALTER TABLE {self.name} RECOVER PARTITIONS",
        ]

    def create_if_absent(self) -> None:
        """Declares the table, keeping any rows. Raises if its name or folder is taken by something else."""
        table_exists = self.spark.catalog.tableExists(self.name)
        if table_exists and self._is_checked:
            return
        if table_exists:
            self._check_name()
        else:
            self._check_files()
        self.folder.create()
        *create_statements, recover_statement = self.declaration()
        for statement in (
            [*create_statements, recover_statement]
            if self.days()
            else create_statements
        ):
            self.spark.sql(statement)
        self._is_checked = True

    def days(self) -> list[str]:
        """List the days that have a partition directory, including those created by external writers."""
        return self._values(self._part)

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the sorted partition values that `df` would be written to."""
        partitions_df = df.select(self._part_of_row().alias("part")).distinct()
        return sorted(partitions_df.agg(collect_days(col("part"))).first()[0])

    def _part_of_row(self) -> Column:
        if self.spec.shard:
            return expr(self.spec.shard).cast("long")
        return (
            col("utc_day")
            if self.spec.time_column == "utc_day"
            else utc_day(self.spec.time_column)
        )

    def _bucketing(self) -> str:
        return ""

    def _values(self, partition_column: str, subdir: str = "") -> list[str]:
        prefix = f"{partition_column}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names(subdir)
            if name.startswith(prefix)
        ]

    def _scan(self, subdirs: list[str]) -> DataFrame:
        """Read only the given subdirectories, bypassing the catalog's potentially stale file listing cache."""
        if not subdirs:
            return create_empty_df(self.spark, self._schema.simpleString())
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in subdirs)).select(
            *self._schema.names
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._part, self._part_of_row()).to(self._schema)

    def _insert(
        self, df: DataFrame, overwrite: bool = False, is_in_order: bool = False
    ) -> WriteResult:
        partition_columns = [self._part, *self._below_day]
        observation = Observation()
        df = (
            df
            if is_in_order
            else df.sortWithinPartitions(*partition_columns, *self.spec.sort_by)
        )
        output_df = df.select(*self._in_files.names, *partition_columns)
        observed_df = output_df.observe(
            observation,
            count("*").alias("n_rows"),
            collect_days(col(self._part)).alias("days"),
        )
        # Use a random attempt ID: Hadoop commits all task output with the same ID, even files left by a crashed job.
        df.sparkSession.conf.set(_JOB_ATTEMPT_ID_KEY, secrets.randbelow(2**31))
        try:
            with unsorted_writes(df.sparkSession) if is_in_order else nullcontext():
                observed_df.write.insertInto(self.name, overwrite)
        finally:
            df.sparkSession.conf.unset(_JOB_ATTEMPT_ID_KEY)
        self.spark.catalog.refreshTable(self.name)
        return WriteResult(observation.get["n_rows"], sorted(observation.get["days"]))

    def _check_name(self) -> None:
        details = {
            key: value
            for key, value, _ in self.spark.sql(
                f"DESCRIBE EXTENDED {self.name}"
            ).collect()
        }
        if unquote(details.get("Location", "")).replace(":///", ":/") != unquote(
            self.folder.uri
        ):
            raise ValueError(
                f"{self.name} lies in {details.get('Location')}, not in {self.folder.uri}"
            )
        self._check_columns(self.spark.table(self.name))

    def _check_files(self) -> None:
        if unexpected_entries := [
            name
            for name in self.folder.names()
            if not name.startswith(("_", ".", f"{self._part}="))
        ]:
            raise ValueError(
                f"{self.path} holds {unexpected_entries[0]}, so it is not partitioned by {self._part}"
            )
        if days := self.days():
            latest_partition_df = self.spark.read.schema(self._schema).parquet(
                f"{self.path}/{self._part}={days[-1]}"
            )
            for file in latest_partition_df.inputFiles()[:1]:
                self._check_columns(self.spark.read.parquet(unquote(file)))

    def _check_columns(self, df: DataFrame) -> None:
        actual_schema = df.drop(self._part, *self._below_day).schema
        expected_schema = self._in_files.simpleString()
        if actual_schema.simpleString() != expected_schema:
            raise ValueError(
                f"{self.path} holds {actual_schema.simpleString()}, not {expected_schema}"
            )
