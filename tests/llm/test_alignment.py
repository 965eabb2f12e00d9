"""Test token alignment against whole-text encoding and brute-force pairwise token comparison."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carbonmix.llm import queries, tokenizer_pair
from carbonmix.llm.alignment import align_tokens, count_links, score_links
from carbonmix.llm.merge_path import search_diagonals, find_overlaps
from carbonmix.llm.tokenizer_pair import (
    DEFAULT_BYTE_LEVEL,
    DEFAULT_SENTENCE_PIECE,
    TokenizerPair,
    load_tokenizers,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\0\x1f\x85\xa0\u2028\u3000éß地𝒳.1",
    "  ",
    "'s",
    "the",
    "ing",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


def read_tokenizer_file(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


@cache
def plain_tokenizers():
    byte_level = Tokenizer.from_buffer(read_tokenizer_file(DEFAULT_BYTE_LEVEL))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_proto=read_tokenizer_file(DEFAULT_SENTENCE_PIECE)
    )


def whole_text_tokens(text):
    """Return {end byte offset: token ID} for tokenizers A and B. Byte-level tokens have one character per byte."""
    byte_level, sp_model = plain_tokenizers()
    b_ids = sp_model.encode(text or "")
    pieces = zip(b_ids, map(sp_model.id_to_piece, b_ids), strict=True)
    b_bytes = [
        (
            bytes([int(p[1:-1], 16)])
            if sp_model.is_byte(id_)
            else p.replace("▁", " ").encode()
        )
        for id_, p in pieces
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return {}, {}
    a_encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    tokenizations = ((a_encoding.tokens, a_encoding.ids), (b_bytes, b_ids))
    return [
        dict(zip(accumulate(map(len, tokens)), ids, strict=True))
        for tokens, ids in tokenizations
    ]


def parse_groups(text):
    a, b = whole_text_tokens(text)
    groups = [([], [])]
    for end in sorted(a.keys() | b.keys()):
        for ids, id_by_end in zip(groups[-1], (a, b), strict=True):
            ids += [id_by_end[end]] if end in id_by_end else []
        groups += [([], [])] if end in a and end in b else []
    return groups[:-1]


def find_overlapping_pairs(a_ends, b_ends):
    a, b = (
        list(enumerate(zip([0, *ends], ends, strict=False)))
        for ends in (a_ends, b_ends)
    )
    return [
        (i, j)
        for i, (a_start, a_end) in a
        for j, (b_start, b_end) in b
        if max(a_start, b_start) < min(a_end, b_end)
    ]


def brute_force_alignment(pairs):
    doc_groups = [(doc_id, parse_groups(text)) for doc_id, text in pairs]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in doc_groups:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        link_counts = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *[len(groups)] * 2,
            sum(count == max_count for count, max_count in link_counts),
            sum(count for count, _ in link_counts),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@settings(deadline=None)
@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)), st.integers(1, 9))
def test_merge_path_matches_brute_force_for_any_chunk_size(
    a_boundaries, b_boundaries, piece_steps
):
    a_ends, b_ends = (
        np.array([*sorted(boundaries), 60])
        for boundaries in (a_boundaries, b_boundaries)
    )
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    a_prefix_counts = [0, *accumulate(side == "a" for _, side in merged)]
    assert (
        search_diagonals(a_ends, b_ends, np.arange(len(merged) + 1)).tolist()
        == a_prefix_counts
    )

    expected = [
        (i, j, sum(end < a_ends[i] for end in a_boundaries & b_boundaries))
        for i, j in find_overlapping_pairs(a_ends, b_ends)
    ]
    assert (
        list(zip(*find_overlaps(a_ends, b_ends, piece_steps), strict=True)) == expected
    )


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
def test_per_word_encoding_matches_whole_text_encoding(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenizer_pair, "_REMEMBERED_BYTES", remembered_bytes)
    pair = TokenizerPair(
        read_tokenizer_file(DEFAULT_BYTE_LEVEL),
        read_tokenizer_file(DEFAULT_SENTENCE_PIECE),
    )
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices([*FRAGMENTS, *" " * 6], k=rng.randrange(12)))
        for _ in range(3000)
    ]
    for texts in (
        [None],
        [""],
        [" ", "a ", "a▁b c", "▁"],
        random_texts[:1500],
        random_texts[:20],
        random_texts[1000:],
    ):
        expected = zip(*map(whole_text_tokens, texts), strict=True)
        for tokens, expected_by_text in zip(
            pair.encode(pa.array(["skipped", *texts])[1:]), expected, strict=True
        ):
            assert tokens.counts.tolist() == list(map(len, expected_by_text))
            assert tokens.ids.tolist() == [
                id_ for id_by_end in expected_by_text for id_ in id_by_end.values()
            ]


def test_query_matches_brute_force_on_edge_cases_long_texts_and_duplicates(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(FRAGMENTS),
        "lost▁space",
        generate_prose(0, 60_000),
        *(generate_prose(seed, 80) for seed in range(30)),
    ]
    pairs = [*enumerate(texts), (3, "one"), (None, "no id")]
    documents(spark, pairs).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        queries.token_alignment(spark, str(tmp_path)).drop("n_overlaps")
    )
    assert Counter(actual) == Counter(brute_force_alignment(pairs))


def test_overlaps_are_computed_per_text_despite_conflicting_columns(spark):
    texts = ["unbelievably 地 tokenized", None, generate_prose(1, 40)]
    docs = with_conflicting_columns(
        documents(spark, texts, n_partitions=1), "links", "groups", "a_ids"
    )
    invalid_utf8_df = docs.limit(1).withColumns(
        {"doc_id": lit(1), "text": lit(b"a \xff").cast("string")}
    )
    for row in records(
        align_tokens(docs.union(invalid_utf8_df), load_tokenizers(spark), piece_steps=3)
    ):
        a, b = whole_text_tokens(texts[row["doc_id"]])
        assert (row["a_ids"], row["b_ids"]) == (list(a.values()), list(b.values()))
        assert list(
            zip(row["overlap_a"], row["overlap_b"], strict=True)
        ) == find_overlapping_pairs(list(a), list(b))


def test_tied_links_are_all_best_and_unknown_links_score_zero(spark):
    first, second, third = (a_id << 32 | 7 for a_id in (1, 2, 3))
    counts_df = count_links(
        spark.createDataFrame(
            [([first, second, first, second, third],)], "links array<long>"
        )
    )
    assert collect_sorted_rows(counts_df, "a_id", "b_id", "count", "is_best") == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
    ]
    links_df = spark.createDataFrame(
        [(1, [second, third, 99]), (2, []), (3, None)], "id long, links array<long>"
    )
    assert collect_sorted_rows(score_links(links_df, counts_df)) == [
        (1, 1, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_rejects_unsupported_tokenizer_and_unset_tokenizer_dir(spark, monkeypatch):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            read_tokenizer_file("word_bpe_49k.json"),
            read_tokenizer_file(DEFAULT_SENTENCE_PIECE),
        )
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_tokenizers(spark)


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark):
    rows = [
        (1, [5, 5, 6], "a"),
        (1, [5, 5, 6], "b"),
        (1, [6], "c"),
        (None, [9, 5], "d"),
        (None, [9], "e"),
    ]
    aligned_df = spark.createDataFrame(
        [*rows, (2, [], "f"), (3, None, "g")],
        "doc_id long, links array<long>, key string",
    )
    counts_df = spark.createDataFrame(
        [(5, 10, True), (6, 3, False)], "link long, count long, is_best boolean"
    )
    scores = sorted(
        map(
            tuple,
            score_links(aligned_df, counts_df)
            .select("key", "n_best", "count_sum")
            .collect(),
        )
    )
    assert scores == [
        ("a", 2, 23),
        ("b", 2, 23),
        ("c", 0, 3),
        ("d", 1, 10),
        ("e", 0, 0),
        ("f", 0, 0),
        ("g", 0, 0),
    ]
