"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from carbonmix.llm.language_model import InterpolatedModel, score_documents
from carbonmix.sources.files import scratch_space
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_lowercase_words,
    generate_prose,
    records,
    with_conflicting_columns,
)

TEXTS = [
    *(generate_prose(seed, 10 + 3 * seed, n_syllables=3) for seed in range(60)),
    *EDGE_CASE_TEXTS,
    "Rare words too",
    "rare words",
]
HOLDOUT_FILTER = "doc_id % 5 = 4"


def extract_ngrams(text, order=3):
    """Return, for each token, the n-grams of length 1 to `order` that end at that token."""
    tokens = [*[0] * (order - 1), *split_lowercase_words(text), None]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in range(order, len(tokens) + 1)
    ]


def count_ngrams(texts):
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def evidence(token_ngrams, ngram_counts, context_counts, n_types):
    nonzero_counts = [
        context_counts[ngram[:-1]]
        for ngram in token_ngrams
        if context_counts[ngram[:-1]]
    ]
    bucket = 64 * len(nonzero_counts) + (
        nonzero_counts[-1].bit_length() if nonzero_counts else 0
    )
    return bucket, np.array(
        [
            1 / (n_types + 1),
            *(
                ngram_counts[ngram] / max(context_counts[ngram[:-1]], 1)
                for ngram in token_ngrams
            ),
        ]
    )


@pytest.fixture(scope="module")
def fitted(spark):
    with scratch_space(spark) as materialize:
        model = InterpolatedModel(
            documents(spark, TEXTS),
            expr(HOLDOUT_FILTER),
            3,
            materialize,
            block_bytes=100,
        )
        return model, collect_by_id(model.scores())


@pytest.fixture(scope="module")
def training():
    return [text for doc_id, text in enumerate(TEXTS) if doc_id % 5 != 4]


def test_counts_and_all_scores_match_brute_force(fitted, training):
    (model, scores), (ngram_counts, context_counts) = fitted, count_ngrams(training)
    n_types = sum(len(ngram) == 1 for ngram in ngram_counts)
    n_tokens = context_counts[()]
    assert model.n_types == n_types and len(scores) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        unigram_counts = [
            ngram_counts[token_ngrams[0]] for token_ngrams in extract_ngrams(text)
        ]
        events = [
            evidence(token_ngrams, ngram_counts, context_counts, n_types)
            for token_ngrams in extract_ngrams(text)
        ]
        doc_ngram_counts, doc_context_counts = count_ngrams(
            [] if doc_id % 5 == 4 else [text]
        )
        leave_one_out_counts = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
        )
        leave_one_out_events = [
            evidence(token_ngrams, *leave_one_out_counts, n_types)
            for token_ngrams in extract_ngrams(text)
        ]
        assert scores[doc_id] == {
            "doc_id": doc_id,
            "held_out": doc_id % 5 == 4,
            "n_tokens": len(unigram_counts),
            "n_known": sum(count > 0 for count in unigram_counts),
            "train_tokens": n_tokens,
            "base_score": pytest.approx(
                sum(
                    math.log10((c + 1) / (n_tokens + n_types + 1))
                    for c in unigram_counts
                ),
                rel=1e-9,
            ),
            "score": pytest.approx(
                sum(math.log10(model.weights[b] @ p) for b, p in events), rel=1e-9
            ),
            "unseen_score": pytest.approx(
                sum(math.log10(model.weights[b] @ p) for b, p in leave_one_out_events),
                rel=1e-9,
            ),
        }


def test_weights_match_log_likelihood_of_per_token_em(fitted, training):
    (model, _), (ngram_counts, context_counts) = fitted, count_ngrams(training)
    estimates_by_bucket = defaultdict(list)
    for text in training:
        doc_ngram_counts, doc_context_counts = count_ngrams([text])
        leave_one_out_counts = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
        )
        for token_ngrams in extract_ngrams(text):
            bucket, estimates = evidence(
                token_ngrams, *leave_one_out_counts, model.n_types
            )
            estimates_by_bucket[bucket].append(estimates)
    model_log_likelihood = reference_log_likelihood = 0
    for bucket, estimates in (
        (bucket, np.array(rows)) for bucket, rows in estimates_by_bucket.items()
    ):
        weights = np.full(4, 0.25)
        for _ in range(500):
            weights = (estimates * weights / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        model_log_likelihood += np.log(estimates @ model.weights[bucket]).sum()
        reference_log_likelihood += np.log(estimates @ weights).sum()
    assert model_log_likelihood == pytest.approx(reference_log_likelihood, rel=0.005)


@pytest.mark.parametrize(
    "context", [(0, 0), ("ta", "re"), ("unseen", "re"), ("ta", "unseen")]
)
def test_conditional_probabilities_sum_to_one(fitted, training, context):
    (model, _), (ngram_counts, context_counts) = fitted, count_ngrams(training)
    vocabulary = [*(ngram[0] for ngram in ngram_counts if len(ngram) == 1), "unknown"]
    ngrams_per_word = (
        [(word,), (context[1], word), (*context, word)] for word in vocabulary
    )
    events = (
        evidence(token_ngrams, ngram_counts, context_counts, model.n_types)
        for token_ngrams in ngrams_per_word
    )
    assert sum(
        model.weights[bucket] @ estimates for bucket, estimates in events
    ) == pytest.approx(1)


def test_model_is_independent_of_held_out_texts_and_block_size(spark, fitted):
    modified_texts = [
        "something else" if doc_id % 10 == 9 else text
        for doc_id, text in enumerate(TEXTS)
    ]
    scores = collect_by_id(
        score_documents(documents(spark, modified_texts), expr(HOLDOUT_FILTER))
    )
    assert all(
        row == pytest.approx(scores[doc_id])
        for doc_id, row in fitted[1].items()
        if doc_id % 10 != 9
    )


def test_handles_empty_input_empty_training_set_null_ids_and_duplicates(spark):
    assert score_documents(documents(spark, []), lit(False), order=1).count() == 0
    docs = with_conflicting_columns(
        documents(spark, [(None, "a"), (4, "a b"), (4, "a b")]),
        "held_out",
        "score",
        "block",
    )
    untrained_scores = records(score_documents(docs, lit(True), order=2))
    assert [
        (row["train_tokens"], row["base_score"], row["score"])
        for row in untrained_scores
    ] == [(0, 0, 0)] * 3
    trained_scores = records(score_documents(docs, expr(HOLDOUT_FILTER), order=2))
    assert Counter(
        (row["doc_id"], row["held_out"], row["n_known"]) for row in trained_scores
    ) == {
        (None, False, 2): 1,
        (4, True, 2): 2,
    }
