"""Reference secret patterns using Python's `re`, and tests for the Markov models. All credentials are fake."""

import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from carbonmix.llm.markov import build_training_strings, train_markov_pair
from tests.llm.corpus import documents, generate_prose

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_SECRET = "q7Zx9KpW2vLm8RtY4bNc"
IDENTIFIERS = """
getBoundingClientRect internationalization DEFAULT_RETRY_INTERVAL shuffle_partition_count AbstractSingletonBean
docs/getting-started/overview 2024-06-30-quarterly-summary responsibilities IllegalArgumentException
4111222233334444 background-attachment usr/share/applications
""".split()


def find_pattern_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return train_markov_pair(
        build_training_strings(
            documents(spark, [generate_prose(seed, 300) for seed in range(10)])
        )
    )


def test_likelihood_ratio_matches_smoothed_counts(spark):
    rows = [("abab", True), ("aa b", False), (None, True), ("zz", None)]
    model = train_markov_pair(
        spark.createDataFrame(rows, "string string, is_random boolean")
    )
    bits = spark.range(1).select(model.bits(lit("ab"))).first()[0]
    assert 2**bits == pytest.approx((2.5 / 35) / (0.5 / 34), rel=1e-3)
