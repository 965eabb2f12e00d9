"""Test line deduplication against a dictionary-based reference, and the sorted runs of its hash index."""

import random
import re
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from carbonmix.llm.line_dedup import LineHashIndex, dedup_lines, hash_lines
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def key_of(line):
    return line.strip(string.whitespace).encode().lower().decode()


def brute_force_line_dedup(pairs, min_chars=40, min_documents=5):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in pairs:
        for line in (text or "").split("\n"):
            doc_ids_by_key[key_of(line)].add(doc_id)

    def should_drop(doc_id, key):
        max_doc_id = max(
            doc_ids_by_key[key], key=lambda id_: float("-inf") if id_ is None else id_
        )
        return (
            len(key) >= min_chars
            and len(doc_ids_by_key[key]) >= min_documents
            and doc_id != max_doc_id
        )

    for doc_id, text in pairs:
        lines = [
            (line, should_drop(doc_id, key_of(line)))
            for line in (text or "").split("\n")
        ]
        dropped = tuple(
            line_number
            for line_number, (_, is_dropped) in enumerate(lines)
            if is_dropped
        )
        yield doc_id, len(lines), dropped, "\n".join(
            line for line, is_dropped in lines if not is_dropped
        )


def count_result_rows(result_df):
    return Counter(
        (doc_id, n_lines, tuple(dropped), text)
        for doc_id, n_lines, dropped, text in collect_sorted_rows(result_df)
    )


@pytest.mark.parametrize(("n_batches", "fan_in"), [(1, 4), (5, 2)])
def test_matches_brute_force_regardless_of_batching(spark, n_batches, fan_in):
    rng = random.Random(0)
    shared_lines = [
        *(generate_prose(seed, 12) for seed in range(60)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "𝒳" * 39,
        "\xa0" + "é" * 40,
    ]
    formatters = (
        str,
        lambda line: f" \t{line}\x0b\r",
        lambda line: line.encode().upper().decode(),
    )

    def generate_text(seed):
        lines = [
            generate_prose(-seed, 10),
            "",
            *rng.choices(shared_lines, k=3),
            *shared_lines[-5:] * (seed % 9 == 0),
            shared_lines[0],
        ]
        return "\n".join(
            rng.choice(formatters)(line) for line in rng.sample(lines, len(lines))
        )

    pairs = [
        *enumerate([*EDGE_CASE_TEXTS, *map(generate_text, range(1, 90))], start=-20)
    ]
    pairs += [
        pairs[30],
        (pairs[31][0], generate_text(0)),
        (None, generate_text(0)),
        (None, None),
        (-99, f"{shared_lines[0]}\n" * 20_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, pairs), "holder", "dropped", "line", "text_hash", "salt"
    )
    assert count_result_rows(
        dedup_lines(docs, n_batches=n_batches, fan_in=fan_in)
    ) == Counter(brute_force_line_dedup(pairs))


def test_requires_five_distinct_documents_and_keeps_all_copies_in_highest_id(spark):
    line_in_four_docs = "4" * 40
    line_in_five_docs = "5" * 40
    pairs = [
        (doc_id, f"{line_in_four_docs}\n{line_in_five_docs}\n{line_in_four_docs}")
        for doc_id in (1, 2, 3, 4, 4)
    ] + [(5, f"{line_in_five_docs}\n{line_in_five_docs}")]
    assert collect_sorted_rows(
        dedup_lines(documents(spark, pairs), n_batches=2), "doc_id", "text"
    ) == [
        *(
            (doc_id, f"{line_in_four_docs}\n{line_in_four_docs}")
            for doc_id in (1, 2, 3, 4, 4)
        ),
        pairs[-1],
    ]


def test_index_organizes_runs_into_levels(spark, tmp_path):
    index = LineHashIndex(spark, str(tmp_path), n_buckets=2, fan_in=3)
    assert index.current(0) == [] and index.current(14) == [
        range(9),
        range(9, 12),
        range(12, 13),
        range(13, 14),
    ]
    with pytest.raises(FileNotFoundError, match="0 to 0"):
        index.add(hash_lines(documents(spark, ["a"])), 1)


def test_new_index_instance_resumes_from_sorted_runs_without_shuffling_them(
    spark, tmp_path, monkeypatch
):
    def add_batch(batch_id, text):
        lines_df = hash_lines(
            documents(spark, [(batch_id, "\n".join(text))]), min_chars=1
        )
        return (
            LineHashIndex(spark, str(tmp_path), n_buckets=2, fan_in=2)
            .add(lines_df, batch_id)
            .count()
        )

    assert [add_batch(0, "abcdefgh"), add_batch(1, "ghijk"), add_batch(1, "ghijk")] == [
        8,
        3,
        3,
    ]
    compacted = [
        pq.read_table(file)["line_hash"].to_pylist()
        for file in tmp_path.glob("*/batches-0-1/*.parquet")
    ]
    assert (
        len(compacted) == 2
        and sum(map(len, compacted)) == 11
        and all(hashes == sorted(hashes) for hashes in compacted)
    )

    written_dfs = []
    original_write = LineHashIndex._write
    monkeypatch.setattr(
        LineHashIndex,
        "_write",
        lambda index, df, run: (written_dfs.append(df), original_write(index, df, run)),
    )
    assert add_batch(2, "akl") == 1
    plan = written_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert "Exchange" not in plan.rpartition("Sort [")[2]
