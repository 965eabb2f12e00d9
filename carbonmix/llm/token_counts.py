"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. A pre-token always ends
where whitespace follows non-whitespace, so text can be split there into leaves that are counted independently.
Each document stores a segment tree over its leaves, with the character and token counts of every subtree. An edit
locates the affected leaves by character offset, re-encodes only those, and updates their ancestors' sums.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from carbonmix.llm.columns import text_or_empty
from carbonmix.llm.inputs import broadcast_tokenizer_file

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 512

# The pre-tokenization pattern that the BPE rank files were trained with.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long whitespace runs overflow the stack of the tokenizer's regex engine, so they are split off first.
_LONG_WHITESPACE_CHARS = 10_000
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RE = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_CHARS},}})(?={_WHITESPACE_PATTERN}|\Z)"
)

_INDEX_SCHEMA = "doc_id long, text string, n_tokens long, tree_chars array<long>, tree_tokens array<long>"
_EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a byte-level BPE rank file to the executors. Defaults to `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`."""
    return broadcast_tokenizer_file(spark, path, DEFAULT_VOCABULARY)


def index_tokens(
    docs: DataFrame, vocabulary: Broadcast, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Build an index of each row's `doc_id`, `text`, `n_tokens` and segment tree, to persist and pass to `apply_edits`.

    Null text becomes an empty string with zero tokens. Special tokens are encoded as ordinary text. Texts of any
    length are counted leaf by leaf, without truncation.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary.value, leaf_chars)
        for batch in batches:
            trees = [_Tree.over(encoder.leaves(text.as_py())) for text in batch["text"]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": batch["text"],
                    **_build_tree_columns(trees),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(index_batches, _INDEX_SCHEMA)


def apply_edits(
    index: DataFrame, edits: Column, vocabulary: Broadcast, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's `edits` to the index, adding `n_tokens_before`, `n_edits` and `n_chars_encoded` columns.

    `edits` is an array of (`start`, `end`, `replacement`) structs, with code point offsets into the original text.
    Edits are applied by position, with ties in array order. A null array is treated as empty and a null replacement
    as a deletion. An edit that has a null offset, is out of bounds or overlaps an earlier edit is skipped and not
    counted.
    """

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary.value, leaf_chars)
        for batch in (
            input_batch.slice(start, 500)
            for input_batch in batches
            for start in range(0, len(input_batch), 500)
        ):
            has_edits = pc.greater(pc.list_value_length(batch["edits"]).fill_null(0), 0)
            yield _process_unedited_batch(batch.filter(pc.invert(has_edits)))
            if has_edits.true_count:
                yield _process_edited_batch(batch.filter(has_edits), encoder)

    input_df = index.select(
        "doc_id",
        "text",
        "n_tokens",
        "tree_chars",
        "tree_tokens",
        edits.cast(_EDITS_SCHEMA).alias("edits"),
    )
    return input_df.mapInArrow(
        update_batches,
        f"{_INDEX_SCHEMA}, n_tokens_before long, n_edits long, n_chars_encoded long",
    )


class _Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class _Encoder:
    def __init__(self, rank_file: bytes, leaf_chars: int):
        lines = map(bytes.split, rank_file.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encodings: dict[str, tiktoken.Encoding] = {}
        self._leaf = re.compile(rf".{{{leaf_chars - 1},}}?\S(?=[ \n])|.+", re.DOTALL)

    def leaves(self, text: str) -> list[tuple[int, int]]:
        """Split the text at pre-token boundaries and return the character and token count of each leaf."""
        return [(len(leaf), self._count(leaf)) for leaf in self._leaf.findall(text)]

    def _count(self, leaf: str) -> int:
        if len(leaf) < _LONG_WHITESPACE_CHARS:
            return len(self._encode(leaf, PRE_TOKENIZER_PATTERN))
        parts = enumerate(_LONG_WHITESPACE_RE.split(leaf))
        return sum(
            len(self._encode(part, r"\s+" if i % 2 else PRE_TOKENIZER_PATTERN))
            for i, part in parts
        )

    def _encode(self, text: str, pattern: str) -> list[int]:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "leaves",
                pat_str=pattern,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._encodings[pattern].encode_ordinary(text)


class _Tree(NamedTuple):
    """Segment tree of sums in heap order: the root is node 1, node i has children 2i and 2i + 1, leaves come last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[tuple[int, int]]) -> "_Tree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [*[(0, 0)] * capacity, *leaves, *[(0, 0)] * (capacity - len(leaves))]
        tree = cls(*map(list, zip(*nodes, strict=True)))
        for node in range(capacity - 1, 0, -1):
            tree._sum_children(node)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `position`, clamped to the text's bounds."""
        node = 1
        start = 0
        position = max(min(position, self.chars[1] - 1), 0)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replaced(self, replacements: dict[range, list[tuple[int, int]]]) -> "_Tree":
        """Replace ranges of leaves, updating the tree in place if the new leaves fit and rebuilding it otherwise."""
        if any(len(leaves) > len(nodes) for nodes, leaves in replacements.items()):
            node_counts = list(zip(self.chars, self.tokens, strict=True))
            for nodes, leaves in reversed(replacements.items()):
                node_counts[nodes.start : nodes.stop] = leaves
            return self.over(
                [leaf for leaf in node_counts[len(self.chars) // 2 :] if leaf[0]]
            )
        for nodes, leaves in replacements.items():
            for node, leaf in zip(
                nodes, leaves + [(0, 0)] * (len(nodes) - len(leaves)), strict=True
            ):
                self.chars[node], self.tokens[node] = leaf
                while node := node // 2:
                    self._sum_children(node)
        return self

    def _sum_children(self, node: int) -> None:
        for sums in self:
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _process_unedited_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pass unedited rows through as Arrow columns, without converting them to Python objects."""
    zeros = pa.repeat(0, len(batch))
    passthrough_cols = {
        name: batch[name] for name in batch.schema.names if name != "edits"
    }
    return pa.record_batch(
        passthrough_cols
        | {
            "n_tokens_before": batch["n_tokens"],
            "n_edits": zeros,
            "n_chars_encoded": zeros,
        }
    )


def _process_edited_batch(batch: pa.RecordBatch, encoder: _Encoder) -> pa.RecordBatch:
    rows = batch.to_pylist()
    trees = [_Tree(row["tree_chars"], row["tree_tokens"]) for row in rows]
    valid_edits = [
        _filter_valid_edits(row["edits"], tree.chars[1])
        for row, tree in zip(rows, trees, strict=True)
    ]
    results = [
        _apply_document_edits(row["text"], *tree_and_edits, encoder)
        for row, *tree_and_edits in zip(rows, trees, valid_edits, strict=True)
    ]
    texts, trees, n_chars_encoded = zip(*results, strict=True)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, batch["text"].type),
            **_build_tree_columns(trees),
            "n_tokens_before": batch["n_tokens"],
            "n_edits": [len(row_edits) for row_edits in valid_edits],
            "n_chars_encoded": n_chars_encoded,
        }
    )


def _build_tree_columns(trees: Sequence[_Tree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "tree_chars": pa.array([tree.chars for tree in trees], pa.list_(pa.int64())),
        "tree_tokens": pa.array([tree.tokens for tree in trees], pa.list_(pa.int64())),
    }


def _filter_valid_edits(edits: list[dict | None], n_chars: int) -> list[_Edit]:
    non_null_edits = (
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    )
    valid_edits: list[_Edit] = []
    for edit in sorted(non_null_edits, key=lambda edit: (edit["start"], edit["end"])):
        if (
            (valid_edits[-1].end if valid_edits else 0)
            <= edit["start"]
            <= edit["end"]
            <= n_chars
        ):
            valid_edits.append(
                _Edit(edit["start"], edit["end"], edit["replacement"] or "")
            )
    return valid_edits


def _apply_document_edits(
    text: str, tree: _Tree, edits: list[_Edit], encoder: _Encoder
) -> tuple[str, _Tree, int]:
    """Return the edited text, the updated tree, and the number of characters re-encoded.

    Each re-encoded region includes the leaves containing the characters on either side of the edit, so the region's
    boundaries remain valid pre-token boundaries.
    """
    regions: list[tuple[range, int, list[_Edit]]] = []
    for edit in edits:
        (first_leaf, start), (last_leaf, _), region_edits = (
            tree.leaf_at(edit.start - 1),
            tree.leaf_at(edit.end),
            [],
        )
        if regions and first_leaf in regions[-1][0]:
            nodes, start, region_edits = regions.pop()
            first_leaf = nodes.start
        region_edits.append(edit)
        regions.append((range(first_leaf, last_leaf + 1), start, region_edits))
    edited_regions = {
        nodes: _splice_text(
            text, start, start + sum(tree.chars[nodes.start : nodes.stop]), region_edits
        )
        for nodes, start, region_edits in regions
    }
    tree = tree.replaced(
        {nodes: encoder.leaves(region) for nodes, region in edited_regions.items()}
    )
    return (
        _splice_text(text, 0, len(text), edits),
        tree,
        sum(map(len, edited_regions.values())),
    )


def _splice_text(text: str, start: int, end: int, edits: list[_Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])
