"""Test base statistics against a Python reference, and the robust covariance estimate on synthetic outliers."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from carbonmix.llm.quality import (
    BASE_STATISTICS,
    drop_low_quality,
    evaluate_quality,
    text_statistics,
)
from carbonmix.llm.robust_covariance import (
    chi_squared_quantile,
    fit_mcd,
    squared_mahalanobis,
)
from carbonmix.sources.files import scratch_space
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\na\na\n \n \n",
        "#*$%&|<> @",
        "a " * 8,
        "a " * 9,
        "ab c " * 4 + "a bc " * 4,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "a\t"], k=size)) for size in range(5, 90, 3)
    ]
    texts += [f"{generate_prose(1, 30_000)} {generate_prose(1, 22)}"]
    actual = collect_sorted_rows(
        text_statistics(documents(spark, texts)), "doc_id", *BASE_STATISTICS
    )
    assert actual == [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]


def test_mcd_handles_40_percent_outliers_and_identical_points(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100, 60], [60, 64]])
    inliers = rng.multivariate_normal([5, -3], covariance, 3000)
    points = [("clean", *point) for point in inliers.tolist()] + [
        ("flat", 2.0, 2.0)
    ] * 50
    points += [
        ("dirty", *point)
        for point in np.vstack([inliers, rng.normal([90, -90], 20, (2000, 2))]).tolist()
    ]
    with scratch_space(spark) as materialize:
        points_df = materialize(
            spark.createDataFrame(points, "group string, x double, y double")
        )
        models = collect_by_id(fit_mcd(points_df, ["x", "y"], materialize), "group")
    assert np.linalg.inv(models["clean"]["precision"]) == pytest.approx(
        covariance, rel=0.25
    )
    assert models["clean"]["log_det"] == pytest.approx(
        -np.linalg.slogdet(models["clean"]["precision"])[1]
    )
    assert models["dirty"]["center"] == pytest.approx([5, -3], abs=1.5)
    assert (models["flat"]["center"], models["flat"]["precision"]) == (
        [2, 2],
        [[1, 0], [0, 1]],
    )


def test_mcd_on_small_groups_against_exhaustive_search(spark):
    """C-steps only guarantee a local optimum. Group 1 converges to one because an outlier lies near its cluster."""
    rng = np.random.default_rng(1)
    groups = {
        f"group {n}": np.vstack(
            [rng.normal(0, 10, (6, 2)), rng.uniform(-2000, 2000, (6, 2))]
        )
        for n in range(5)
    }
    points = [
        (name, *point) for name, samples in groups.items() for point in samples.tolist()
    ]
    with scratch_space(spark) as materialize:
        points_df = materialize(
            spark.createDataFrame(points, "group string, x double, y double")
        )
        models = collect_by_id(fit_mcd(points_df, ["x", "y"], materialize), "group")
    suboptimal_groups = set()
    for name, samples in groups.items():
        offsets = samples - models[name]["center"]
        precision = np.array(models[name]["precision"])
        nearest = sorted(np.argsort((offsets @ precision * offsets).sum(axis=1))[:6])
        sample_cov = np.cov(samples[nearest].T)
        fitted_cov = np.linalg.inv(precision) - np.eye(2)
        assert models[name]["center"] == pytest.approx(samples[nearest].mean(axis=0))
        assert fitted_cov / fitted_cov.trace() == pytest.approx(
            sample_cov / sample_cov.trace()
        )
        if nearest != min(
            map(list, combinations(range(12), 6)),
            key=lambda subset: np.linalg.det(np.cov(samples[subset].T)),
        ):
            suboptimal_groups.add(name)
    assert suboptimal_groups <= {"group 1"}


def test_detects_multivariate_outlier_with_typical_feature_values(spark):
    inliers = np.random.default_rng(2).multivariate_normal(
        [0, 0], [[400, 392], [392, 400]], 1000
    )
    points = [
        ("cloud", *point) for point in [*inliers.tolist(), (25.0, 25.0), (25.0, -25.0)]
    ]
    with scratch_space(spark) as materialize:
        points_df = materialize(
            spark.createDataFrame(points, "group string, x double, y double")
        )
        joined_df = points_df.join(fit_mcd(points_df, ["x", "y"], materialize), "group")
        outliers_df = joined_df.filter(
            squared_mahalanobis(["x", "y"]) > chi_squared_quantile(1 - 1e-6, 2)
        )
        assert collect_sorted_rows(outliers_df, "x", "y") == [(25, -25)]


def test_chi_squared_quantile_approximates_tabulated_value():
    assert chi_squared_quantile(0.975, 5) == pytest.approx(12.83, rel=0.01)


@pytest.fixture(scope="module")
def verdicts(spark):
    def make_pipe_delimited_text(seed):
        return generate_prose(seed, 150).replace(" ", " | ")

    repeated_passage = make_numbered_words("r", 15)
    cases = {
        "piped in prose": (make_pipe_delimited_text(1), "en", "web"),
        "piped in tables": (make_pipe_delimited_text(2), None, "tables"),
        "shouted": (generate_prose(3, 150).upper(), "en", "web"),
        "stuttered": (
            " ".join(word for word in generate_prose(8, 9).split() for _ in range(5)),
            "en",
            "web",
        ),
        "shouted alone": (generate_prose(4, 150).upper(), "xx", None),
        "clean alone": (generate_prose(5, 150), None, None),
        "19 words": (generate_prose(6, 19), "en", "web"),
        "20 words": (generate_prose(7, 20), "en", "web"),
        "30 percent": (
            f"{repeated_passage} {make_numbered_words('w', 70)} {repeated_passage}",
            "en",
            "web",
        ),
        "over 30 percent": (
            f"{repeated_passage} {make_numbered_words('w', 69)} {repeated_passage}",
            "en",
            "web",
        ),
        "null": (None, "en", "web"),
    }
    cases |= {
        f"clean {seed}": (generate_prose(seed, 20 + seed), "en", "web")
        for seed in range(10, 260)
    }
    cases |= {
        f"clean copy {n}": (generate_prose(9, 25), "en", "web") for n in range(300)
    }
    cases |= {
        f"clean table {seed}": (make_pipe_delimited_text(seed), None, "tables")
        for seed in range(200, 250)
    }
    for size in (1, 4, 39, 40):
        cases |= {
            f"one of {size}, {seed}": (
                make_pipe_delimited_text(300 + seed),
                "en",
                f"tables {size}",
            )
            for seed in range(size)
        }
    rows = collect_by_id(
        evaluate_quality(
            table(
                spark,
                [(doc_id, *case, None) for doc_id, case in enumerate(cases.values())],
            )
        )
    )
    return {name: rows[doc_id] for doc_id, name in enumerate(cases)}


def test_fixed_thresholds_are_exact_at_boundaries(verdicts):
    failed = {name for name, row in verdicts.items() if row["base_failed"]}
    assert failed == {"19 words", "over 30 percent", "null"}
    assert all(
        (verdicts[name]["kept"], verdicts[name]["distance"]) == (False, None)
        for name in failed
    )


def test_outlier_detection_uses_group_model_with_corpus_fallback(verdicts):
    assert all(
        row["kept"]
        for name, row in verdicts.items()
        if name.startswith(("clean", "20", "piped in tables"))
    )
    assert not any(
        verdicts[name]["kept"]
        for name in ("piped in prose", "shouted", "stuttered", "shouted alone")
    )


def test_group_estimate_weight_increases_smoothly_with_group_size(verdicts):
    distance_1, distance_4, distance_39, distance_40 = (
        verdicts[f"one of {size}, 0"]["distance"] for size in (1, 4, 39, 40)
    )
    assert (
        verdicts["piped in prose"]["distance"]
        > distance_1
        > distance_4
        > distance_39
        == pytest.approx(distance_40, rel=0.05)
    )
    assert all(
        row["kept"]
        for name, row in verdicts.items()
        if name.startswith(("one of 39", "one of 40"))
    )


def test_drop_low_quality_preserves_columns_null_ids_and_duplicate_rows(spark):
    pairs = [
        (1, generate_prose(1, 50)),
        (1, generate_prose(1, 50)),
        (1, "short"),
        (None, generate_prose(2, 50)),
        (None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, pairs), "kept", "group", "text_hash", "id", "hash", "n_words"
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, generate_prose(2, 50)),
        (1, generate_prose(1, 50)),
        (1, generate_prose(1, 50)),
    ]
