"""Test suffix sorting against `sorted`, and substring deduplication against a brute-force substring index."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonmix.llm.deep_shallow import suffix_ranks
from carbonmix.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_prose,
    records,
    with_conflicting_columns,
)


def brute_force_substring_dedup(pairs, length):
    texts = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in pairs
    ]
    min_ranks = {}
    for rank, _, data in texts:
        for start in range(len(data) - length + 1):
            min_ranks[data[start : start + length]] = min(
                rank, min_ranks.get(data[start : start + length], rank)
            )
    for rank, doc_id, data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            duplicate_mask[start : start + length] |= (
                min_ranks[data[start : start + length]] < rank
            )
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(spark, pairs, min_bytes=50, **options):
    rows = records(remove_repeats(documents(spark, pairs), min_bytes, **options))
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            [[s["start"], s["end"]] for s in r["spans"]],
            r["kept"],
        )
        for r in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(pairs, min_bytes), key=repr
    )


@settings(max_examples=150, deadline=None)
@given(
    pieces=st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 11, b"\0" * 9, b"\xff", b"b", b"c"]),
        min_size=1,
        max_size=40,
    ),
    depth=st.integers(8, 60),
    trie_limit=st.sampled_from([2, 16, 1000]),
    n_buckets=st.integers(1, 3),
)
def test_suffix_ranks_match_lexicographic_order_including_ties(
    pieces, depth, trie_limit, n_buckets
):
    data = b"".join(pieces) + b"z" * depth
    positions = np.arange(len(data) - depth + 1)
    ranks = suffix_ranks(
        np.frombuffer(data, np.uint8),
        positions,
        positions % n_buckets,
        depth,
        trie_limit=trie_limit,
    )
    keys = [
        (position % n_buckets, data[position : position + depth])
        for position in positions
    ]
    dense_ranks = {key: rank for rank, key in enumerate(sorted(set(keys)))}
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        dense_ranks[key] for key in keys
    ]


def test_removes_50_byte_duplicate_and_keeps_49_byte_duplicate(spark):
    passage = generate_prose(1, 30)[:50]
    rows = collect_by_id(
        remove_repeats(
            documents(spark, [f"<{passage}>", f"[{passage}]", f"({passage[:49]})"])
        )
    )
    assert [rows[doc_id]["text"] for doc_id in range(3)] == [
        f"<{passage}>",
        "[]",
        f"({passage[:49]})",
    ]
    assert rows[1]["spans"] == [{"start": 1, "end": 51}]


def test_matches_do_not_cross_document_boundaries(spark):
    passage = generate_prose(2, 30)[:80]
    assert_matches_brute_force(
        spark,
        [
            (0, passage[:40]),
            (1, passage[40:]),
            (2, passage),
            (3, passage),
            (4, passage),
        ],
    )


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 3000, "hot_suffixes": 40}, {"min_bytes": 13}]
)
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark, options):
    passage = generate_prose(3, 25)
    original = generate_prose(4, 300)
    texts = [
        f"{generate_prose(seed, seed)} {passage} {generate_prose(-seed, 9)}"
        for seed in range(10, 50)
    ]
    texts += [
        original,
        original,
        *(replace_random_words(original, 6, seed) for seed in range(5)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["é" * 40 + "à", "é" * 40 + "è", "\0" * 70, "\0" * 55]
    random.Random(0).shuffle(texts)
    pairs = [
        *enumerate(texts, -5),
        (None, original),
        (None, generate_prose(5, 40)),
        (None, generate_prose(5, 40)),
    ]
    assert_matches_brute_force(
        spark,
        [*pairs, (900, generate_prose(6, 40)), (900, generate_prose(6, 40))],
        **options,
    )


def test_text_longer_than_block_size_is_searched_in_full(spark):
    long_text = generate_prose(7, 40_000)
    assert_matches_brute_force(
        spark,
        [(0, long_text[-200:]), (1, long_text), (2, long_text[90_000:90_100])],
        block_bytes=10_000,
    )


def test_handles_empty_table_and_conflicting_columns(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    docs = with_conflicting_columns(
        documents(spark, ["a" * 60, "a" * 50]), "block", "n_bytes", "kept", "spans"
    )
    assert {row["doc_id"]: row["text"] for row in records(remove_repeats(docs))} == {
        0: "a" * 60,
        1: "",
    }
