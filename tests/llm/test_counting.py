"""Test document blocks and cross-block count aggregation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonmix.llm.arrays import group_hashes
from carbonmix.llm.blocks import DocumentBlocks, get_block_id
from carbonmix.llm.counting import count_in_other_blocks, decode_other_block_counts
from carbonmix.llm.shingles import word_hashes
from carbonmix.sources.files import materialize, new_work_dir
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_prose

TEXTS = [None, *(generate_prose(seed, 30, n_syllables=8) for seed in range(30))]


@pytest.fixture(scope="module")
def blocks(spark):
    return DocumentBlocks(
        documents(spark, TEXTS), new_work_dir(spark, "blocks"), block_bytes=400
    )


def test_blocks_have_bounded_size_and_need_no_shuffle_or_catalog_entry(
    spark, blocks, capsys
):
    sizes_df = blocks.apply(
        lambda docs, _: pa.table({"n_docs": [len(docs)]}), "n_docs long", None
    )
    assert sum(size for (size,) in collect_sorted_rows(sizes_df)) == len(TEXTS) and max(
        collect_sorted_rows(sizes_df)
    ) <= (3,)
    sizes_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert not spark.catalog.listTables(pattern="carbonmix_blocks*")


@pytest.mark.parametrize("fan_in", [4, 1024])
def test_each_block_receives_counts_from_other_blocks(blocks, fan_in):
    def count_words(docs, _):
        return np.unique(word_hashes(docs["text"])[0], return_counts=True)

    def build_count_table(docs, messages):
        (keys, local_counts), other_counts = count_words(
            docs, None
        ), decode_other_block_counts(messages)
        block_ids = np.full(len(keys), get_block_id(docs))
        return pa.table(
            {
                "block": block_ids,
                "key": keys.view(np.int64),
                "own": local_counts,
                **other_counts._asdict(),
            }
        )

    messages = count_in_other_blocks(blocks, count_words, None, materialize, fan_in)
    rows = collect_sorted_rows(
        blocks.apply(
            build_count_table,
            "block long, key long, own long, found boolean, total long",
            messages,
        )
    )
    totals = Counter(
        key for _, key, local_count, _, _ in rows for _ in range(local_count)
    )
    assert sorted(totals.values()) == sorted(
        Counter(" ".join(TEXTS[1:]).lower().split()).values()
    )
    assert all(
        (found, total) == (totals[key] > local_count, totals[key] - local_count)
        for _, key, local_count, found, total in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 40)
        | st.integers(2**64 - 40, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_group_hashes_is_exact_when_only_low_bits_differ(hashes):
    keys, inverse_indices, sort_order = group_hashes(np.array(hashes, np.uint64))
    assert keys.tolist() == sorted(set(hashes))
    assert keys[inverse_indices].tolist() == hashes
    assert sort_order.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)
