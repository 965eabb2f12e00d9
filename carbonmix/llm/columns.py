"""Column expressions and DataFrame helpers shared by the operators. All of them run in the JVM."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    get,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from carbonmix.functions.expressions import evaluate_once


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def one_based_range(count: Column) -> Column:
    """Return the integers from 1 to `count`, or an empty array if `count` is less than 1."""
    return when(count > 0, sequence(lit(1), count.cast("int"))).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, pass_number: Column) -> Column:
        offset = F.pow(2, pass_number - 1).cast("int")
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - offset)))
        )

    return evaluate_once(
        values,
        lambda arr: aggregate(
            one_based_range(ceil(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of `match`, `start` and `end`.

    Offsets are in code points, and `end` is exclusive.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(array())
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches,
            prefix_scan(end_deltas, add),
            lambda match, end: struct(
                match.alias("match"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def sample_texts(docs: DataFrame, n_docs: int) -> DataFrame:
    """Sample the `text` of at most `n_docs` documents by a hash of `doc_id`, for fitting a classifier."""
    sample_key = pmod(xxhash64("doc_id"), lit(max(docs.count(), 1)))
    sampled = docs.select(
        sample_key.alias("draw"), text_or_empty().alias("text")
    ).filter(col("draw") < 2 * n_docs)
    return sampled.orderBy("draw", "text").limit(n_docs).select("text")


def text_hash() -> Column:
    """Hash `text` to distinguish rows that share a `doc_id`."""
    return xxhash64("text").alias("text_hash")


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id` and `text_hash`, preserving all columns of `docs`."""
    excluded_keys = excluded.select(
        col("doc_id").alias("id"), col("text_hash").alias("hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(excluded_keys["id"]) & (
        xxhash64(docs["text"]) == excluded_keys["hash"]
    )
    return docs.join(excluded_keys, join_condition, "left_anti")
