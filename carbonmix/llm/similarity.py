"""Exact Jaccard similarity self-join on word-shingle sets, using the matrix from `token_groups`.

Identical texts are deduplicated, then shingles are counted across the corpus. A shingle unique to one text cannot
contribute to any overlap, so it is pruned from the matrix, as is any text with too many unique shingles to reach the
threshold. Texts with the same shingle count that differ only in unique shingles, such as pages generated from one
template, share a `twin_key` and are merged into a single entry.

Shingles are identified by their 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from carbonmix.functions.salting import salted_join, collect_salt_bitmask
from carbonmix.llm import arrays
from carbonmix.llm.blocks import BLOCK_BYTES, DocumentBlocks
from carbonmix.llm.components import connected_components
from carbonmix.llm.counting import (
    count_in_other_blocks,
    decode_other_block_counts,
    truncated_key_mask,
)
from carbonmix.llm.shingles import to_sorted_sets, shingle_hashes
from carbonmix.llm.token_groups import GROUP_SHINGLES, TokenGroupMatrix
from carbonmix.sources.files import materialize, scratch_space

_SHINGLE_SETS_SCHEMA = "text_id long, doc_id long, n_copies long, n_shingles long, shared array<long>, n_as_larger int, n_as_smaller int"


def link_similar(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    group_shingles: int = GROUP_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link rows whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the row's connected
    component) and `n_links` (the number of other rows it is directly linked to).

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text with fewer than `width` words
    produces a single shingle. Texts with no words and rows with a null id are never linked, and a null id gets a
    null component. Rows with the same id belong to the same component. `group_shingles` and `block_bytes` bound
    per-task memory and do not affect the result.

    Computing `n_links` compares all pairs in a cluster of distinct near-duplicates. `similar_components` avoids this.
    """
    return _self_join(
        docs, threshold, width, group_shingles, block_bytes, TokenGroupMatrix.every_link
    )


def similar_components(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    group_shingles: int = GROUP_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the same rows as `link_similar`, without the `n_links` column.

    Pairs already known to be connected are skipped, so the cost of a near-duplicate cluster is linear in its size.
    A text that falls just below the threshold for a cluster is still compared with every member.
    """
    find_links = TokenGroupMatrix.connecting_links
    return _self_join(
        docs, threshold, width, group_shingles, block_bytes, find_links
    ).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each of the `similar_components`, preserving all columns.

    If several rows share that id, one with the lexicographically smallest text is kept. All null-id rows are kept.
    """
    canonical_ids = similar_components(docs, threshold, width).filter(
        col("doc_id") == col("component_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    ranked = rows.withColumn(
        "turn", row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return (
        ranked.filter(col("turn") == 1)
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _self_join(
    docs: DataFrame,
    threshold: float,
    width: int,
    group_shingles: int,
    block_bytes: int,
    find_links: Callable[[TokenGroupMatrix], DataFrame],
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
    with scratch_space(docs.sparkSession) as materializer:
        blocks = DocumentBlocks(
            docs.select(col("doc_id").cast("long"), "text", digest),
            materializer.new_path(),
            block_bytes,
        )
        texts = materializer(_deduplicate_texts(blocks.rows))
        shingler = _Shingler(
            width, min_jaccard, truncated_key_mask(blocks.n_bytes // 8)
        )
        counts = count_in_other_blocks(blocks, shingler.tally, texts, materializer)
        shingle_sets = blocks.apply(
            shingler.rarest_first,
            _SHINGLE_SETS_SCHEMA,
            texts.unionByName(counts, allowMissingColumns=True),
        )
        shingle_sets = materializer(
            shingle_sets.withColumn(
                "twin_key", struct(xxhash64("shared"), xxhash64("n_shingles", "shared"))
            )
        )

        matrix = TokenGroupMatrix(
            _merge_near_duplicates(shingle_sets, min_jaccard),
            min_jaccard,
            group_shingles,
            materializer,
        )
        links = find_links(matrix)

        link_summary = _summarize_text_links(texts, shingle_sets, matrix.texts, links)
        rows = materializer(
            salted_join(
                blocks.rows.select("doc_id", "digest"),
                "doc_id",
                link_summary,
                ["digest"],
                "inner",
            )
        )
        parents = connected_components(
            links.select("doc_id", "reached").union(rows.select("doc_id", "copied")),
            materializer,
        )
        labelled = rows.join(
            parents.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        n_links = (
            when(col("doc_id").isNull(), 0).otherwise(col("n_links")).alias("n_links")
        )
        component_id = coalesce("parent", "doc_id").alias("component_id")
        return materialize(
            labelled.select("doc_id", "n_shingles", component_id, n_links)
        )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its smallest `doc_id` and the block assigned to process it."""
    texts = rows.groupBy("digest").agg(
        F.min("block").alias("block"),
        F.min("doc_id").alias("doc_id"),
        count("doc_id").alias("n_copies"),
        collect_salt_bitmask("doc_id"),
    )
    return texts.withColumn("text_id", monotonically_increasing_id())


class _Shingler(NamedTuple):
    """Builds shingle sets for the distinct texts listed in a block's side input."""

    width: int
    threshold: Fraction
    key_mask: np.uint64

    def tally(
        self, docs: pa.Table, side_input: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        _, shingles, _ = self._sets(docs, side_input)
        return np.unique(shingles & self.key_mask, return_counts=True)

    def rarest_first(self, docs: pa.Table, side_input: pa.Table) -> pa.Table:
        """Return each text's potentially shared shingles by ascending frequency, or none if too few for a link.

        `n_as_larger` and `n_as_smaller` are prefix filter lengths: for any linked pair, the first `n_as_larger`
        shingles of the larger set intersect the first `n_as_smaller` shingles of the smaller set.
        """
        texts, shingles, sizes = self._sets(docs, side_input)
        _, key_idx, local_counts = np.unique(
            shingles & self.key_mask, return_inverse=True, return_counts=True
        )
        frequency = (local_counts + decode_other_block_counts(side_input).total)[
            key_idx
        ]
        text_idx = arrays.segment_ids(sizes)
        n_shared = np.bincount(text_idx[frequency > 1], minlength=len(texts))
        n_as_larger = n_shared - _ceil_fraction(sizes, self.threshold) + 1
        n_as_smaller = (
            n_shared
            - _ceil_fraction(sizes, 2 * self.threshold / (1 + self.threshold))
            + 1
        )
        can_link = (n_as_larger > 0) & (texts["n_copies"].to_numpy() > 0)
        shared_idx = np.flatnonzero((frequency > 1) & can_link[text_idx])
        shared_idx = shared_idx[
            np.lexsort((frequency[shared_idx], text_idx[shared_idx]))
        ]
        return pa.table(
            {
                **{name: texts[name] for name in ("text_id", "doc_id", "n_copies")},
                "n_shingles": sizes,
                "shared": arrays.to_list_array(
                    shingles[shared_idx].view(np.int64), n_shared * can_link
                ),
                "n_as_larger": n_as_larger.clip(0).astype(np.int32),
                "n_as_smaller": n_as_smaller.clip(0).astype(np.int32),
            }
        )

    def _sets(
        self, docs: pa.Table, side_input: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        texts = side_input.filter(side_input["digest"].is_valid())
        text_values = docs["text"].take(
            pc.index_in(texts["digest"], docs["digest"].combine_chunks())
        )
        return texts, *to_sorted_sets(*shingle_hashes(text_values, self.width))


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return `ceil(sizes * fraction)` using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def _merge_near_duplicates(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Merge linkable texts into one row per `twin_key`; `are_linked` marks groups whose members link to each other."""
    overlap = size("shared").cast("long")
    grouped = shingle_sets.filter(overlap > 0).groupBy("twin_key")
    merged = grouped.agg(
        F.min("text_id").alias("text_id"),
        F.min("doc_id").alias("doc_id"),
        F.sum("n_copies").alias("n_copies"),
        *(
            any_value(name).alias(name)
            for name in ("n_shingles", "shared", "n_as_larger", "n_as_smaller")
        ),
        collect_salt_bitmask("text_id"),
    )
    union_size = 2 * col("n_shingles") - overlap
    return merged.withColumn(
        "are_linked",
        overlap * threshold.denominator >= union_size * threshold.numerator,
    )


def _summarize_text_links(
    texts: DataFrame, shingle_sets: DataFrame, merged_texts: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each text's shingle count, link count, and the canonical `doc_id` that its rows connect to.

    The canonical id (`copied`) is the smallest in the text's `twin_key` group if it links to other texts, and
    otherwise the smallest among its exact duplicates. It is null for texts with no words.
    """
    external_counts = links.groupBy("text_id").agg(F.sum("n_links").alias("n_outside"))
    group_stats = merged_texts.join(external_counts, "text_id", "left").selectExpr(
        "twin_key",
        "salts",
        "n_outside",
        "doc_id AS first_twin",
        "if(are_linked, n_copies, null) AS n_linked_twins",
    )
    text_keys = shingle_sets.select("text_id", "n_shingles", "twin_key")
    text_stats = texts.join(
        salted_join(text_keys, "text_id", group_stats, ["twin_key"], "left"), "text_id"
    )
    n_cross_text_links = zeroifnull("n_outside") + zeroifnull(
        col("n_linked_twins") - col("n_copies")
    )
    has_words = col("n_shingles") > 0
    n_links = n_cross_text_links + when(has_words, col("n_copies") - 1).otherwise(0)
    canonical_id = when(n_cross_text_links > 0, col("first_twin")).when(
        has_words, col("doc_id")
    )
    return text_stats.select(
        "digest",
        "salts",
        "n_shingles",
        n_links.alias("n_links"),
        canonical_id.alias("copied"),
    )
