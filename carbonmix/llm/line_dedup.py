"""Deduplicates lines shared by many documents, such as menus and disclaimers, using an LSM-style index of hashes.

Documents are processed in batches in descending id order. Each batch is sort-merge anti-joined against the existing
sorted runs, and the unseen hashes are written as a new run along with their owning document (`holder`). Occurrences in
other documents are duplicates, which are dropped once enough documents contain the line. The runs store hashes rather
than text, and each hash only once, however common its line is.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    nvl2,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
)

from carbonmix.functions.expressions import evaluate_once
from carbonmix.functions.salting import salted_join, collect_salt_bitmask
from carbonmix.llm.columns import text_hash, text_or_empty
from carbonmix.sources.files import FileSystemDir, materialize, scratch_space
from carbonmix.sources.replay import split_into_batches

_RUN_SCHEMA = "line_hash binary, holder long"
_ROW_KEY = ["holder", "text_hash"]
_HASH_BYTES = 16


class LineHashIndex:
    """An index of the line hashes seen so far and their first owners, stored as sorted runs in a shared `base_dir`.

    A run is a Parquet dataset bucketed and sorted by hash, so sort-merge joins do not shuffle it. A level-k run covers
    `fan_in ** k` batches, and `fan_in` runs of one level are compacted into one run of the next. The batch count
    therefore determines which runs are current, so another process can resume with the same arguments.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, n_buckets: int, fan_in: int = 4
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._n_buckets = n_buckets
        self._fan_in = fan_in
        self._folder = FileSystemDir(spark, f"{base_dir}/{n_buckets}-buckets")

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch with the zero-based `batch_id` and return its previously unseen hashes.

        `lines` has `line_hash` and `holder`; within a batch, the largest `holder` owns the hash. This is idempotent:
        retrying a batch, e.g. after a crash, writes only the missing runs and returns the same result.
        """
        new_hashes = self._once_each(lines)
        for run in self.current(batch_id):
            new_hashes = new_hashes.join(
                self.read(run).hint("merge"), "line_hash", "left_anti"
            )
        end, run_size = batch_id + 1, 1
        self._write(new_hashes, range(batch_id, end))
        while end % (run_size * self._fan_in) == 0:
            compacted_run = range(end - run_size * self._fan_in, end)
            input_runs = [
                range(start, start + run_size) for start in compacted_run[::run_size]
            ]
            self._write(self._once_each(self._read_together(input_runs)), compacted_run)
            run_size *= self._fan_in
        return self.read(range(batch_id, end))

    def current(self, n_batches: int) -> list[range]:
        """Return the O(log n_batches) runs that cover the first `n_batches`, oldest first."""
        runs, end, run_size = [], n_batches, 1
        while end:
            while end % (run_size * self._fan_in):
                runs.append(range(end - run_size, end))
                end -= run_size
            run_size *= self._fan_in
        return runs[::-1]

    def read(self, run: range) -> DataFrame:
        if not self._is_written(run):
            raise FileNotFoundError(
                f"Batches {run.start} to {run[-1]} have not been added to {self._folder.path}"
            )
        with self._declared(run) as table_name:
            return self._spark.table(table_name)

    def first_holders(self, n_batches: int) -> DataFrame:
        """Return each distinct hash in the first `n_batches` with its first owner."""
        return self._read_together(self.current(n_batches))

    def _read_together(self, runs: list[range]) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(f"{self._folder.path}/{_run_name(run)}" for run in runs)
        )

    def _once_each(self, hashes: DataFrame) -> DataFrame:
        deduplicated_df = hashes.groupBy("line_hash").agg(
            F.max("holder").alias("holder")
        )
        return deduplicated_df.repartition(self._n_buckets, "line_hash")

    def _write(self, hashes: DataFrame, run: range) -> None:
        if not self._is_written(run):
            with self._declared(run) as table_name:
                hashes.write.insertInto(table_name)

    def _is_written(self, run: range) -> bool:
        return self._folder.has(f"{_run_name(run)}/_SUCCESS")

    @contextmanager
    def _declared(self, run: range) -> Iterator[str]:
        """Register the run as an external table for the duration of the `with` block and yield the table name.

        Bucketing can only be declared through the catalog. The table is dropped on exit, but its files remain.
        """
        table_name = f"carbonmix_lines_{uuid.uuid4().hex}"
        run_dir = FileSystemDir(self._spark, f"{self._folder.path}/{_run_name(run)}")
        run_dir.create()
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self._n_buckets} BUCKETS LOCATION {{path}}",
            path=run_dir.path,
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    n_batches: int = 6,
    fan_in: int = 4,
) -> DataFrame:
    """Drop lines whose key occurs in at least `min_documents` documents, except from the one with the largest id.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; lines with
    keys shorter than `min_chars` code points are always kept. For every row, returns `doc_id`, the original `n_lines`,
    the zero-based numbers of the `dropped` lines, and the remaining `text`.

    A null or empty text is one empty line, and there is no limit on text or line length. Rows with the same id form one
    document, so they count once and keep or drop a line together; a null id sorts lowest. Keys are compared by the
    first 128 bits of their SHA-256 hash. `n_batches` and `fan_in` do not affect the result.
    """
    spark = docs.sparkSession
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    with scratch_space(spark) as scratch:
        lines = scratch(hash_lines(docs, min_chars))
        index = LineHashIndex(
            spark,
            scratch.new_path(),
            min(int(spark.conf.get(key)) for key in conf_keys),
            fan_in,
        )
        for batch_id, batch in enumerate(
            reversed(split_into_batches(lines, "holder", n_batches))
        ):
            index.add(batch, batch_id)
        # Including `holder` in the join key avoids skew from lines that occur in most documents.
        duplicates_df = scratch(
            lines.join(
                index.first_holders(n_batches), ["line_hash", "holder"], "left_anti"
            )
        )
        dropped_df = materialize(
            _collect_dropped_lines(duplicates_df, min_documents - 1)
        )

    keyed_df = docs.select(
        col("doc_id").cast("long"),
        _owner_id(),
        text_hash(),
        text_or_empty().alias("text"),
    )
    return keyed_df.join(dropped_df, _ROW_KEY, "left").select(
        "doc_id",
        size(split("text", "\n")).cast("long").alias("n_lines"),
        coalesce("dropped", array()).alias("dropped"),
        nvl2(
            "dropped", evaluate_once(split("text", "\n"), _remove_dropped_lines), "text"
        ).alias("text"),
    )


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return `holder`, `text_hash`, `line_number` and `line_hash` for each line whose key length is >= `min_chars`."""
    keyed_df = docs.select(_owner_id(), text_hash(), text_or_empty().alias("text"))
    lines = keyed_df.select(
        *_ROW_KEY, posexplode(split("text", "\n")).alias("line_number", "line")
    )
    stripped = btrim("line", lit(string.whitespace))
    key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    line_hash = substring(unhex(sha2(key, 256)), 1, _HASH_BYTES).alias("line_hash")
    return lines.filter(length(stripped) >= min_chars).select(
        *_ROW_KEY, "line_number", line_hash
    )


def _owner_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("holder")


def _run_name(run: range) -> str:
    return f"batches-{run.start}-{run[-1]}"


def _collect_dropped_lines(duplicates_df: DataFrame, min_duplicates: int) -> DataFrame:
    """Collect, per row, the numbers of the lines duplicated in at least `min_duplicates` non-owner documents."""
    by_line = (
        duplicates_df.select("line_hash", "holder").distinct().groupBy("line_hash")
    )
    common_df = by_line.agg(
        count("*").alias("n"), collect_salt_bitmask("holder")
    ).filter(col("n") >= min_duplicates)
    dropped_df = salted_join(
        duplicates_df, "holder", common_df, ["line_hash"], "left_semi"
    )
    return dropped_df.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set("line_number")).alias("dropped")
    )


def _remove_dropped_lines(lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    return concat_ws("\n", transform(retained_indices, lambda i: lines[i]))
