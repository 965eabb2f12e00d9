"""Finds benchmark items inside documents by size-partitioned MinHash search (based on Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document that contains it.
Items are therefore partitioned by size, in powers of two, and for each partition a document is split into tiles of
that size. If a document contains a fraction t of an item's q shingles, at any positions, the item has the same
MinHash value as one of the tiles with probability at least t * q / (q + tile), which exceeds t / 3. Each hash
function is its own LSH band, and the number of bands is chosen to meet the requested miss rate. Candidates are
verified exactly.

Items often share a prompt, which would make every document that quotes it a candidate for all of them. Signatures
therefore cover only an item's rarest shingles, enough of them that a document containing the item must contain a
substantial fraction. A single-shingle set needs only one band, the shingle itself. Items with fewer words than a
shingle get one partition per length.

The index is a DataFrame joined by Spark, so the benchmark can be of any size. A Bloom filter of bounded size drops
bands that cannot match before the shuffle.
"""

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from carbonmix.llm import arrays
from carbonmix.llm.columns import text_hash, exclude_rows
from carbonmix.llm.shingles import (
    WHITE_SPACE_AND_PUNCTUATION,
    to_sorted_sets,
    shingles_from_word_hashes,
    word_hashes,
)
from carbonmix.sources.files import Materialize, materialize, scratch_space

_BYTES_AT_ONCE = 1 << 19
_LARGEST_FIRST_TILE = 16
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 14, 28)

# A document that contains an item has at least `_SIGNED_SHARE * min_containment` of the shingles in its signature.
_SIGNED_SHARE = 2 / 3

_ITEMS = "item_id long, item_hash long, width long, shingles array<long>"
_SIGNED = "item_hash long, width long, tile long, bands array<long>"
_SUSPECTS = "doc_id long, text_hash long, shingles array<long>, bands array<long>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.75,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find pairs in which a document contains at least `min_containment` of an item's distinct `width`-word shingles.

    `benchmark` must have `item_id` and `text`. Returns `doc_id`, the document's `text_hash`, `item_id` and
    `containment`. There are no false positives, and each true pair is missed with probability below `miss_rate`.

    Text is tokenized on ASCII whitespace and punctuation, with A-Z lowercased. An item with fewer than `width` words
    matches wherever they appear consecutively. Texts without words match nothing, and long texts are not truncated.
    Pairs from duplicate rows are deduplicated, and a null id is treated like any other id.
    """
    n_bands = math.ceil(
        math.log(miss_rate) / math.log(1 - _SIGNED_SHARE * min_containment / 3)
    )
    hasher = _MinHasher(
        width, arrays.mix64(np.arange(1, n_bands + 1, dtype=np.uint64)) | 1
    )
    with scratch_space(docs.sparkSession) as materialize_temp:
        item_texts = benchmark.select(
            col("item_id").cast("long"), text_hash().alias("item_hash"), "text"
        )
        items = materialize_temp(item_texts.mapInArrow(hasher.shingle_items, _ITEMS))
        signatures = materialize_temp(
            _select_rare_shingles(items, min_containment, materialize_temp).mapInArrow(
                hasher.sign, _SIGNED
            )
        )
        index = signatures.select("item_hash", explode("bands").alias("band"))
        partitions, n_indexed = signatures.agg(
            collect_set(array("width", "tile")), F.sum(size("bands"))
        ).first()
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(index, n_indexed or 0)
        )

        doc_texts = docs.select(col("doc_id").cast("long"), text_hash(), "text")
        suspects = materialize_temp(
            doc_texts.mapInArrow(
                lambda batches: hasher.probe(batches, partitions, bloom.value),
                _SUSPECTS,
            )
        )
        bloom.unpersist()
        # Include the bands, since a short item's band is its shingle.
        doc_shingles = concat("shingles", "bands").alias("shingles")
        suspects = suspects.select(
            struct("doc_id", "text_hash").alias("doc"), doc_shingles, "bands"
        )
        pairs = (
            _candidates(suspects, index)
            .join(
                items.select("item_hash", "item_id", col("shingles").alias("wanted")),
                "item_hash",
            )
            .join(suspects, "doc")
            .withColumn(
                "containment",
                size(array_intersect("shingles", "wanted")) / size("wanted"),
            )
            .select("doc.*", "item_id", "containment")
        )
        return materialize(
            pairs.distinct().filter(col("containment") >= min_containment)
        )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the maximum `containment` (0 if no leaks) for every row."""
    doc_key = struct("doc_id", "text_hash").alias("doc")
    leak_stats = leaks.groupBy(doc_key).agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    doc_keys = docs.select(col("doc_id").cast("long"), text_hash()).select(doc_key)
    flagged = doc_keys.join(leak_stats, "doc", "left").fillna(
        0, ["n_items", "containment"]
    )
    return flagged.select(
        "doc.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_containment: float = 0.75
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all columns."""
    return exclude_rows(docs, find_leaks(docs, benchmark, min_containment))


def _candidates(suspects: DataFrame, index: DataFrame) -> DataFrame:
    band_matches = suspects.select("doc", explode("bands").alias("band")).join(
        index, "band"
    )
    return band_matches.select("doc", "item_hash").distinct()


def _select_rare_shingles(
    items: DataFrame, min_containment: float, materialize_temp: Materialize
) -> DataFrame:
    """Select each distinct item's rarest `shingles`: one more than a matching document may lack, plus frequency ties.

    If too few of these are guaranteed to be present, as in an item that is mostly prompt, each becomes its own set.
    """
    item_shingles = items.select(
        "item_hash", "width", explode("shingles").alias("shingle")
    ).distinct()
    by_item = item_shingles.join(
        materialize_temp(item_shingles.groupBy("shingle").count()), "shingle"
    ).groupBy("item_hash", "width")
    ranked = by_item.agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("ranked")
    )
    rare = col("rare")
    max_missing = floor(size("ranked") * (1 - min_containment) + 1e-6).cast("int")
    rare_entries = F.filter(
        "ranked", lambda entry: entry["count"] <= col("ranked")[max_missing]["count"]
    )
    has_enough_overlap = (
        size(rare) - max_missing >= size(rare) * _SIGNED_SHARE * min_containment
    )
    singletons = transform(
        F.slice(rare, 1, max_missing + 1), lambda shingle: array(shingle)
    )
    shingle_sets = explode(
        when(has_enough_overlap, array(rare)).otherwise(singletons)
    ).alias("shingles")
    return ranked.withColumn("rare", rare_entries["shingle"]).select(
        "item_hash", "width", shingle_sets
    )


class _MinHasher(NamedTuple):
    """Computes MinHash bands: the minimum product of a shingle hash and an odd factor, plus the partition's tile size."""

    width: int
    factors: np.ndarray

    def shingle_items(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _BYTES_AT_ONCE):
            words, n_words = word_hashes(batch["text"], WHITE_SPACE_AND_PUNCTUATION)
            shingles, sizes = to_sorted_sets(
                *shingles_from_word_hashes(words, n_words, self.width)
            )
            items = batch.drop_columns("text").append_column(
                "width", pa.array(n_words.clip(max=self.width))
            )
            yield items.append_column(
                "shingles", arrays.to_list_array(shingles.view(np.int64), sizes)
            ).filter(sizes > 0)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes = (
                batch["shingles"].flatten().to_numpy(),
                batch["shingles"].value_lengths().to_numpy(),
            )
            starts, tile_sizes = (
                arrays.segment_starts(sizes),
                np.int64(1) << np.frexp(sizes - 1)[1],
            )
            minhashes = [
                np.minimum.reduceat(shingles.view(np.uint64) * factor, starts)
                for factor in self.factors
            ]
            bands = np.column_stack(minhashes).view(np.int64) + tile_sizes[:, None]
            bands[sizes == 1, 0] = shingles[starts[sizes == 1]]
            n_bands = np.where(sizes == 1, 1, len(minhashes))
            band_lists = arrays.to_list_array(
                bands[np.arange(len(minhashes)) < n_bands[:, None]], n_bands
            )
            yield batch.drop_columns("shingles").append_column(
                "tile", pa.array(tile_sizes)
            ).append_column("bands", band_lists)

    def probe(
        self, batches: Iterator[pa.RecordBatch], partitions: list, bloom: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the documents with bands that pass the Bloom filter, along with those bands and all their shingles."""
        tile_sizes = [tile_size for _, tile_size in partitions if tile_size > 1]
        for batch in (
            arrays.split_text_batches(batches, _BYTES_AT_ONCE) if partitions else ()
        ):
            words, n_words = word_hashes(batch["text"], WHITE_SPACE_AND_PUNCTUATION)
            shingles, sizes = shingles_from_word_hashes(words, n_words, self.width)
            singleton_shingles = (
                shingles_from_word_hashes(words, n_words, width, self.width - width)
                for width, tile_size in partitions
                if tile_size == 1
            )
            singleton_bands = (
                (arrays.segment_ids(counts), hashes.view(np.int64)[:, None])
                for hashes, counts in singleton_shingles
            )
            hits = []
            for doc_indices, bands in chain(
                singleton_bands,
                self._tile_bands(shingles, sizes, tile_sizes) if tile_sizes else (),
            ):
                hit_indices = _probe_bloom_filter(bands.ravel(), bloom)
                hits.append(
                    np.column_stack(
                        [
                            doc_indices[hit_indices // bands.shape[1]],
                            bands.ravel()[hit_indices],
                        ]
                    )
                )
            rows, bands = np.unique(np.concatenate(hits), axis=0).T
            rows, n_bands = np.unique(rows, return_counts=True)
            candidate_shingles = shingles[
                arrays.concat_ranges(arrays.segment_starts(sizes)[rows], sizes[rows])
            ].view(np.int64)
            yield (
                batch.drop_columns("text")
                .take(rows)
                .append_column(
                    "shingles", arrays.to_list_array(candidate_shingles, sizes[rows])
                )
                .append_column("bands", arrays.to_list_array(bands, n_bands))
            )

    def _tile_bands(
        self, shingles: np.ndarray, sizes: np.ndarray, tile_sizes: list[int]
    ) -> Iterator[tuple]:
        """Yield the document index and bands of every tile, one partition at a time.

        A larger tile's MinHash values are the element-wise minimum of those of its two halves.
        """
        tile_size = min(*tile_sizes, _LARGEST_FIRST_TILE)
        shingle_indices, sizes = _chunk_sequences(sizes, tile_size)
        tiled_shingles = shingles[shingle_indices]
        minhashes = np.column_stack(
            [(tiled_shingles * factor).min(axis=0) for factor in self.factors]
        )
        while True:
            if tile_size in tile_sizes:
                yield arrays.segment_ids(sizes), minhashes.view(np.int64) + tile_size
            if tile_size == max(tile_sizes):
                return
            (left, right), sizes = _chunk_sequences(sizes, 2)
            tile_size = 2 * tile_size
            minhashes = np.minimum(minhashes[left], minhashes[right])


def _chunk_sequences(
    sizes: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into chunks, returning one column of indices per chunk and the chunk count per sequence.

    A partial chunk is padded by repeating its last index.
    """
    n_chunks = -(-sizes // chunk_size)
    starts = arrays.segment_starts(sizes)
    sequence_ids = arrays.segment_ids(n_chunks)
    chunk_starts = starts[sequence_ids] + chunk_size * arrays.concat_ranges(
        np.zeros_like(sizes), n_chunks
    )
    return (
        np.minimum(
            chunk_starts + np.arange(chunk_size)[:, None],
            (starts + sizes - 1)[sequence_ids],
        ),
        n_chunks,
    )


def _build_bloom_filter(index: DataFrame, n_bands: int) -> np.ndarray:
    n_bits = min(1 << (256 * max(n_bands, 1)).bit_length(), _MAX_FILTER_BITS)
    probes = (
        shiftright("band", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS
    )
    bits = index.select(explode(array(*probes)).alias("bit"))
    words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _probe_bloom_filter(bands: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the bands that pass the Bloom filter."""

    def is_set(bits: np.ndarray) -> np.ndarray:
        return bloom[bits >> 6 & len(bloom) - 1] >> (bits & 63) & 1 == 1

    hit_indices = np.flatnonzero(is_set(bands))
    for shift in _PROBE_SHIFTS[1:]:
        hit_indices = hit_indices[is_set(bands[hit_indices] >> shift)]
    return hit_indices
