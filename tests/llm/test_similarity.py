"""Test the Jaccard similarity join and its connected components against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from carbonmix.llm import token_groups
from carbonmix.llm.components import connected_components
from carbonmix.llm.similarity import (
    drop_near_duplicates,
    link_similar,
    similar_components,
)
from carbonmix.sources.files import scratch_space
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    split_lowercase_words,
    generate_prose,
    with_conflicting_columns,
)


def shingles(text, width=5):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_near_duplicates(pairs, threshold, width):
    shingle_sets = [shingles(text, width) for _, text in pairs]
    components = {doc_id: {doc_id} for doc_id, _ in pairs}
    n_links = [0] * len(pairs)
    for i, (left_id, _) in enumerate(pairs):
        for j, (right_id, _) in enumerate(pairs[:i]):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            has_ids = None not in (left_id, right_id)
            if (
                has_ids
                and overlap
                and overlap
                >= Fraction(str(threshold)) * len(shingle_sets[i] | shingle_sets[j])
            ):
                n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[i]), min(components[doc_id]), n_links[i])
        for i, (doc_id, _) in enumerate(pairs)
    ]


def assert_matches_brute_force(spark, pairs, threshold=0.75, width=5, **options):
    actual = collect_sorted_rows(
        link_similar(documents(spark, pairs), threshold, width, **options)
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_near_duplicates(pairs, threshold, width), key=repr
    )


def assert_components_match_brute_force(spark, pairs, **options):
    actual = collect_sorted_rows(similar_components(documents(spark, pairs), **options))
    assert sorted(actual, key=repr) == sorted(
        (row[:3] for row in brute_force_near_duplicates(pairs, 0.75, 5)), key=repr
    )


def make_sequential_text(start, n_shingles):
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = [
        *(make_sequential_text(start, 70) for start in (0, 10, 20, 31)),
        make_sequential_text(500, 75),
        make_sequential_text(500, 100),
    ]
    assert collect_sorted_rows(link_similar(documents(spark, texts))) == [
        (0, 70, 0, 1),
        (1, 70, 0, 2),
        (2, 70, 0, 1),
        (3, 70, 3, 0),
        (4, 75, 4, 1),
        (5, 100, 4, 1),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"group_shingles": 1500, "block_bytes": 6000}, {"threshold": 0.4, "width": 2}],
)
def test_duplicates_boilerplate_and_edge_cases_match_brute_force(spark, options):
    rng = random.Random(1)
    boilerplate = generate_prose(0, 60)
    texts = [
        replace_random_words(generate_prose(seed % 4 + 1, 120), rng.randrange(6), seed)
        for seed in range(90)
    ]
    texts += [
        f"{boilerplate} {generate_prose(seed, rng.randrange(25))}"
        for seed in range(100, 150)
    ]
    texts += [make_sequential_text(6 * step, 50) for step in range(25)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b  C",
        "a\tB c",
        "a b c d",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    edge_case_rows = [
        (None, boilerplate),
        (None, "alone"),
        (900, "said twice"),
        (900, "said twice"),
        (901, "É"),
        (901, "z"),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts, -7), *edge_case_rows], **options
    )


def test_variants_below_threshold_are_connected_through_a_third_document(spark):
    def make_variants(start, n_unique_words):
        return [
            f"{make_sequential_text(start, 60)} {make_sequential_text(1000 * (start + n), n_unique_words - 4)}"
            for n in range(1, 5)
        ]

    texts = [
        *make_variants(0, 5),
        *make_variants(100, 15),
        *make_variants(200, 15),
        make_sequential_text(200, 60),
    ]
    assert_matches_brute_force(spark, list(enumerate(texts + texts[::3])))


def test_thousands_of_templated_pages_collapse_to_one_group_member(spark):
    pages = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{make_sequential_text(0, 40)} page', id) AS text"
    )
    assert collect_sorted_rows(
        link_similar(pages, group_shingles=512).drop("doc_id").distinct()
    ) == [(41, 0, 29_999)]


def test_near_duplicates_with_shared_edits_match_brute_force(spark):
    rng = random.Random(3)
    text = generate_prose(1, 100)
    texts = [
        replace_random_words(
            replace_random_words(text, 1, rng.randrange(60)), 1, rng.randrange(60)
        )
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), group_shingles=20_000)


def test_components_of_large_clusters_with_bridges_and_near_misses_match_brute_force(
    spark,
):
    rng = random.Random(4)
    prefix = generate_prose(0, 80)

    def with_recurring_edits(text, n_edits):
        for _ in range(n_edits):
            text = replace_random_words(text, 1, rng.randrange(40))
        return text

    base_texts = [
        f"{prefix} {generate_prose(1, 20)}",
        f"{prefix} {generate_prose(2, 20)}",
        make_sequential_text(0, 96),
        make_sequential_text(24, 96),
    ]
    texts = [
        with_recurring_edits(base, rng.choice([1, 1, 2, 2, 5]))
        for base in base_texts
        for _ in range(80)
    ]
    texts += [make_sequential_text(12, 96), *EDGE_CASE_TEXTS, *texts[::40]]
    texts += [
        f"{base_texts[0]} {make_sequential_text(1000 * n, 16)}" for n in range(1, 5)
    ]
    rng.shuffle(texts)
    edge_case_rows = [
        (None, base_texts[0]),
        (900, base_texts[1]),
        (900, "another text of that id"),
    ]
    assert_components_match_brute_force(
        spark, [*enumerate(texts, -7), *edge_case_rows], group_shingles=6000
    )


def test_groups_in_one_cluster_are_not_compared_pairwise(spark, monkeypatch):
    counts = []
    find_group_pairs = token_groups.meetings

    def spy_on_group_pairs(groups):
        counts.append((groups.count(), find_group_pairs(groups).count()))
        return find_group_pairs(groups)

    monkeypatch.setattr(token_groups, "meetings", spy_on_group_pairs)
    rng = random.Random(5)
    text = generate_prose(1, 200)
    texts = [
        replace_random_words(
            replace_random_words(text, 1, rng.randrange(150)), 1, rng.randrange(150)
        )
        for _ in range(3000)
    ]
    components = similar_components(documents(spark, texts), group_shingles=16_000)
    assert collect_sorted_rows(components.groupBy("component_id").count()) == [
        (0, 3000)
    ]
    [(n_groups, n_group_pairs)] = counts
    assert n_groups > 50 and n_group_pairs <= 2 * n_groups


def test_long_texts_are_compared_in_full(spark):
    prefix = generate_prose(1, 6000)
    text = generate_prose(2, 20_000)
    texts = [
        text,
        replace_random_words(text, 300, 0),
        f"{prefix} {generate_prose(3, 3000)}",
        f"{prefix} {generate_prose(4, 3000)}",
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), group_shingles=5000)


def test_connected_components_handles_long_path_and_large_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((1500, leaf) for leaf in range(1000, 2000)),
    ]
    with scratch_space(spark) as materialize:
        parents = collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), materialize
            )
        )
    assert parents == [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in range(1001, 2000)
    ]


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    pairs = [
        (5, replace_random_words(text, 1, 0)),
        (3, text),
        (3, text),
        (8, text),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs = with_conflicting_columns(
        documents(spark, pairs), "row", "turn", "component_id", "digest", "block"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (None, "extra"),
        (3, "extra"),
        (6, "extra"),
        (7, "extra"),
    ]


def test_empty_table_returns_no_rows(spark):
    assert link_similar(documents(spark, [])).count() == 0
    assert similar_components(documents(spark, [])).count() == 0
