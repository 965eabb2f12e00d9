"""Token alignment between two tokenizers, for transferring labels, logits or embeddings from one model to another.

Token boundaries shared by both tokenizers split a text into *groups*, in which both sides cover the same bytes. A
*link* pairs the last token from each side of a group. Texts are encoded once, in the task that reads them, and links
are aggregated before any shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    try_validate_utf8,
    xxhash64,
    zeroifnull,
)

from carbonmix.llm import arrays
from carbonmix.llm.merge_path import STEPS_PER_SEGMENT, find_overlaps
from carbonmix.llm.tokenizer_pair import TokenizerFiles, TokenizerPair, TokenBatch

_MAX_BATCH_BYTES = 1 << 20
_ID_BITS = 32
_SEPARATORS = (",", "|", ";", "")

_ALIGNMENT_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>, overlap_a array<int>, overlap_b array<int>, "
    "links array<long>, groups string"
)


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerFiles, piece_steps: int = STEPS_PER_SEGMENT
) -> DataFrame:
    """Encode each `text`, prefixed with a space, using both tokenizers. Return each row's `doc_id` along with:

    - `a_ids` and `b_ids`: the token ids;
    - `overlap_a` and `overlap_b`: the positions of every token pair that shares a byte, as a sparse matrix;
    - `links`: one per group, with A's id in the upper 32 bits and B's in the lower 32;
    - `groups`: the token ids by group, formatted as `a1,a2|b1;a3|b2,b3`.

    All are empty if the text is null, empty or invalid UTF-8, or if either side's tokens do not reproduce it exactly.
    `doc_id` is passed through, so duplicate rows and null ids each produce an output row. Texts are never truncated,
    and memory use is proportional to text length. `piece_steps` does not affect the result.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = labels = None
        for batch in arrays.split_text_batches(batches, _MAX_BATCH_BYTES):
            if pair is None:
                pair = TokenizerPair(*(file.value for file in tokenizers))
                labels = pa.array(
                    [f"{sep}{n}" for n in range(pair.n_ids) for sep in _SEPARATORS],
                    pa.large_string(),
                )
            columns = _align_batch(*pair.encode(batch["text"]), labels, piece_steps)
            columns["groups"] = columns["groups"].cast(batch["text"].type)
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)
        # The Python worker is reused across tasks and would otherwise retain its peak memory through later stages.
        del pair, labels
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    input_df = docs.select(
        col("doc_id").cast("long"), try_validate_utf8("text").alias("text")
    )
    return input_df.mapInArrow(align_partition, _ALIGNMENT_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Build a token translation table with each `link`, its `a_id`, `b_id` and `count`, and an `is_best` flag.

    `is_best` marks the most frequent link for each B id, including ties.
    """
    counts = aligned.select(explode("links").alias("link")).groupBy("link").count()
    id_columns = {
        "a_id": shiftright("link", _ID_BITS).cast("int"),
        "b_id": (col("link") % (1 << _ID_BITS)).cast("int"),
    }
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumns(id_columns).withColumn(
        "is_best", col("count") == max_count
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each row's `links` with `n_best`, the number of best links, and `count_sum`, the sum of all link counts.

    Links missing from `counts` count as 0. `counts` is safe to broadcast: when two tokens end at the same byte, one is
    a suffix of the other, so the byte size of the two vocabularies bounds the number of distinct links for any corpus.
    `aligned` is read twice, so materialize it first.
    """
    passthrough = struct(
        *(aligned[f"`{name}`"] for name in aligned.drop("links").columns)
    ).alias("carried")
    # Salt the key with the document id so that duplicate texts do not skew a single task.
    doc_id = "doc_id" if "doc_id" in aligned.columns else lit(0)
    join_keys = {
        "hash": xxhash64("links"),
        "hash_with_id": xxhash64(doc_id, size("links"), "links"),
    }
    keyed = aligned.select(
        "links", passthrough, *(value.alias(name) for name, value in join_keys.items())
    )
    links = keyed.select(*join_keys, posexplode("links").alias("position", "link"))
    link_counts = links.join(
        broadcast(counts.select("link", "count", "is_best")), "link", "left"
    )
    # Rows that share a key have identical links, so dividing the totals by the row count gives exact per-row values.
    scores = link_counts.groupBy(*join_keys).agg(
        expr("count_if(is_best) div count_if(position = 0) AS n_best"),
        expr("sum(count) div count_if(position = 0) AS count_sum"),
    )
    scored = keyed.drop("links").join(scores, list(join_keys), "left")
    return scored.select(
        "carried.*", *(zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    )


def _align_batch(
    a: TokenBatch, b: TokenBatch, labels: pa.Array, piece_steps: int
) -> dict[str, pa.Array]:
    """Align all texts in a single merge, which works because every text ends on a token boundary on both sides."""
    overlaps = find_overlaps(a.ends, b.ends, piece_steps)
    last_a, last_b = overlaps.last_tokens()
    a_offsets = np.append(0, np.cumsum(a.counts)).astype(np.int32)
    n_overlaps, n_groups = (
        np.diff(np.searchsorted(positions, a_offsets))
        for positions in (overlaps.a, last_a)
    )

    def to_relative_positions(positions: np.ndarray, tokens: TokenBatch) -> pa.Array:
        text_starts = arrays.segment_starts(tokens.counts).astype(np.int32)
        return arrays.to_list_array(
            positions - np.repeat(text_starts, n_overlaps), n_overlaps
        )

    return {
        "a_ids": arrays.to_list_array(a.ids, a.counts),
        "b_ids": arrays.to_list_array(b.ids, b.counts),
        "overlap_a": to_relative_positions(overlaps.a, a),
        "overlap_b": to_relative_positions(overlaps.b, b),
        "links": arrays.to_list_array(
            a.ids[last_a].astype(np.int64) << _ID_BITS | b.ids[last_b], n_groups
        ),
        "groups": _format_groups(
            a, b, np.diff(np.column_stack([last_a, last_b]), axis=0, prepend=-1), labels
        ),
    }


def _format_groups(
    a: TokenBatch, b: TokenBatch, group_sizes: np.ndarray, labels: pa.Array
) -> pa.Array:
    """Format each text's groups as a string. `labels` is a lookup table of every id prefixed with each separator."""
    sizes = group_sizes.ravel()
    text_offsets = np.append(0, np.cumsum(a.counts + b.counts))
    is_a = np.repeat(np.arange(len(sizes)) & 1 == 0, sizes)
    side_starts = arrays.segment_starts(sizes)
    ids, separators = np.zeros((2, len(is_a)), np.int32)
    ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = a.ids, b.ids
    separator_positions = {
        ";": side_starts[::2],
        "|": side_starts[1::2],
        "": text_offsets[:-1][a.counts > 0],
    }
    for separator, positions in separator_positions.items():
        separators[positions] = _SEPARATORS.index(separator)
    data, label_offsets = arrays.to_byte_buffer(
        labels.take(ids * len(_SEPARATORS) + separators)
    )
    return arrays.from_byte_buffer(data, label_offsets[text_offsets])
