"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import random
import re
import string

from carbonmix.llm import decontamination, inputs
from carbonmix.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    split_lowercase_words,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_contamination(texts, items):
    def extract_ngrams(text, lengths):
        words = split_lowercase_words(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
        )
        widths = {min(length, len(words)) for length in lengths} - {0}
        return {
            tuple(words[start : start + width])
            for width in widths
            for start in range(len(words) - width + 1)
        }

    ngrams_by_item = {
        item_id: item_ngrams
        for item_id, item in items
        if (item_ngrams := extract_ngrams(item, [5]))
    }
    ngrams_by_doc = (
        (doc_id, extract_ngrams(text, range(1, 6))) for doc_id, text in texts
    )
    containments = (
        (doc_id, item_id, len(item_ngrams & doc_ngrams) / len(item_ngrams))
        for doc_id, doc_ngrams in ngrams_by_doc
        for item_id, item_ngrams in ngrams_by_item.items()
    )
    return [row for row in containments if row[2] >= 0.75]


def test_find_leaks_matches_brute_force_across_item_and_document_sizes(spark):
    rng = random.Random(0)
    items = [
        *(
            generate_prose(size, size)
            for size in (3, 5, 6, 9, 14, 20, 21, 37, 59, 150, 700)
        ),
        None,
        "",
        "?!",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        items[0],
        *(generate_prose(seed, 200) for seed in range(1000, 1020)),
    ]
    for seed in range(2000, 2150):
        leak = replace_random_words(
            rng.choice(items[:11]), rng.choice([0, 0, 1, 3]), seed
        )
        texts.append(
            f"{generate_prose(seed, rng.choice([0, 7, 300]))} ({leak.upper()}) {generate_prose(-seed, rng.randrange(50))}"
        )
    words = items[9].split()
    texts.append(
        f"{' '.join(words[:70])} {generate_prose(1, 40_000)} {' '.join(words[70:])} {items[1]}"
    )

    benchmark_df = spark.createDataFrame(list(enumerate(items)), inputs.BENCHMARK)
    expected = brute_force_contamination(enumerate(texts), enumerate(items))
    assert len(expected) > 80
    assert_same_rows(
        collect_sorted_rows(
            find_leaks(documents(spark, texts), benchmark_df).drop("text_hash")
        ),
        expected,
    )


def test_finds_items_of_one_to_four_words_in_long_documents(spark):
    items = list(
        enumerate(
            ["Ishmael", "white whale", "Call me Ishmael.", "Who wrote Moby Dick?"]
        )
    )
    texts = [
        f"{generate_prose(n, 500)} {text} {generate_prose(-n, 500)}"
        for n, text in (*items, (4, "who wrote Moby, white-ish whale"))
    ]
    leaks_df = find_leaks(
        documents(spark, texts), spark.createDataFrame(items, inputs.BENCHMARK)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (2, 2),
        (3, 3),
    ]


def test_shared_prompt_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    prompt = generate_prose(0, 13)
    candidate_counts = []
    find_candidates = decontamination._candidates
    items = [
        (n, " ".join([prompt, *(f"q{n}w{k}" for k in range(4 + n % 20))]))
        for n in range(200)
    ]
    texts = [
        f"{generate_prose(n + 1, 30)} {item if n % 4 == 0 else prompt} {generate_prose(n + 300, 30)}"
        for n, item in items
    ]

    def spy_on_candidates(*args):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    monkeypatch.setattr(decontamination, "_candidates", spy_on_candidates)
    leaks_df = find_leaks(
        documents(spark, texts), spark.createDataFrame(items, inputs.BENCHMARK)
    )
    assert_same_rows(
        collect_sorted_rows(leaks_df.drop("text_hash")),
        brute_force_contamination(enumerate(texts), items),
    )
    assert candidate_counts == [50]


def test_containment_threshold_is_inclusive_with_duplicate_rows_and_null_ids(spark):
    item = "a b c d e f g h i j k l"
    benchmark_df = spark.createDataFrame(
        [(1, item), (1, item), (None, item)], inputs.BENCHMARK
    )
    pairs = [(1, item[:19]), (1, item[:19]), (1, item[:17]), (None, item), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, pairs), "doc", "text_hash", "n_items", "id", "hash"
    )
    assert collect_sorted_rows(
        flag_contaminated(docs, find_leaks(docs, benchmark_df))
    ) == [
        (None, False, 0, 0.0),
        (None, True, 2, 1.0),
        (1, False, 0, 0.0),
        (1, True, 2, 0.75),
        (1, True, 2, 0.75),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == [(None, None), (1, item[:17])]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, ["some text"]), spark.createDataFrame([], inputs.BENCHMARK)
        ).count()
        == 1
    )
