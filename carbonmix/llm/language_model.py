"""Scores documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of a uniform probability and the maximum-likelihood estimate of each order.
The weights depend on the token's *bucket*: the length of its longest known context and that context's frequency,
binned by powers of two. They are fitted by expectation-maximisation on leave-one-out counts: each training document
in turn is removed from the counts and predicted from the rest.

Text is tokenized on ASCII whitespace with A-Z lowercased, and an end token is appended to each text. N-grams are
identified by 64-bit hashes. None are pruned, and the counts stay distributed, so no task holds the whole model.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from carbonmix.llm import arrays
from carbonmix.llm.blocks import BLOCK_BYTES, DocumentBlocks
from carbonmix.llm.counting import count_in_other_blocks, decode_other_block_counts
from carbonmix.llm.shingles import word_hashes
from carbonmix.sources.files import ScratchMaterializer, materialize, scratch_space

MAX_ORDER = 5

_N_OCTAVES = 64
_TOLERANCE = 1e-6
# Word and n-gram hashes are always odd, so they cannot collide with these sentinels.
_EMPTY_GRAM, _END = np.uint64(0), np.uint64(2)

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, unseen_score double"
)


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and three log10
    probabilities of the text: `base_score` under add-one unigrams, `score` under the interpolated model, and
    `unseen_score` under that model with the row's own n-grams removed from the counts. The model memorises its
    training texts, so rank a corpus by `unseen_score` per token. For a held-out row it equals `score`.

    A null or empty text has only the end token. Duplicate rows are counted and scored once per occurrence, and ids are
    passed through. With no training rows, every token maps to the single unknown token and the scores are 0.
    """
    with scratch_space(docs.sparkSession) as scratch:
        return materialize(
            InterpolatedModel(docs, held_out, order, scratch, block_bytes).scores()
        )


class InterpolatedModel:
    """A fitted interpolated n-gram model, usable only while `scratch` is open.

    `weights[bucket]` holds the uniform weight followed by the weight of each order.
    """

    def __init__(
        self,
        docs: DataFrame,
        held_out: Column,
        order: int,
        scratch: ScratchMaterializer,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        input_df = docs.select(
            col("doc_id").cast("long"),
            "text",
            held_out.eqNullSafe(True).alias("held_out"),
        )
        self.order = order
        self._blocks = DocumentBlocks(input_df, scratch.new_path(), block_bytes)
        self._counts = None
        for length in range(1, order + 1):
            counts_df = count_in_other_blocks(
                self._blocks, partial(_count_ngrams, length), self._counts, scratch
            )
            counts_df = counts_df.withColumn("length", lit(length))
            self._counts = (
                counts_df
                if self._counts is None
                else self._counts.unionByName(counts_df)
            )
        bins_df = scratch(self._held_out_counts())
        self.n_types = round(bins_df.agg(zeroifnull(F.sum("n_types"))).first()[0])
        self.weights = self._learn_weights(bins_df)

    def scores(self) -> DataFrame:
        return self._blocks.apply(
            partial(_score_block, self.weights, self.n_types),
            _SCORES_SCHEMA,
            self._counts,
        )

    def _held_out_counts(self) -> DataFrame:
        """Aggregate all training tokens into bins keyed by bucket and the binary exponent of each estimate."""
        sum_cols = ["n_tokens", "n_types", *_estimate_names(self.order)]
        schema = "bucket long, exponents long, " + ", ".join(
            f"{name} double" for name in sum_cols
        )
        bins_df = self._blocks.apply(
            partial(_aggregate_held_out, self.order), schema, self._counts
        )
        return bins_df.groupBy("bucket", "exponents").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )

    def _learn_weights(self, bins_df: DataFrame) -> np.ndarray:
        order = self.order
        uniform_prob = 1 / (self.n_types + 1)
        weights = np.array(
            [
                _uniform_weights(bucket, order)
                for bucket in range((order + 1) * _N_OCTAVES)
            ]
        )
        weights_df = bins_df.groupBy("bucket").applyInArrow(
            lambda bins: _fit_bucket_weights(bins, order, uniform_prob),
            "bucket long, weights array<double>",
        )
        for bucket, bucket_weights in weights_df.collect():
            weights[bucket] = bucket_weights
        return weights


class _BlockTokens:
    """One block's tokens, with the training counts of the n-grams up to `known_order` that end at each token.

    An n-gram is looked up in other blocks only if both its prefix and suffix (n-1)-grams occur there. Each result of
    `next_tally` starts with the empty n-gram, whose count is the number of training tokens.
    """

    def __init__(self, docs: pa.Table, notes: pa.Table | None, known_order: int):
        words, n_words = word_hashes(docs["text"])
        self._tokens = np.insert(words | 1, np.cumsum(n_words), _END)
        self.sizes = n_words + 1
        self.firsts, self.row = arrays.segment_starts(self.sizes), arrays.segment_ids(
            self.sizes
        )
        self.in_training = ~docs["held_out"].to_numpy()[self.row]
        self.counts: list[np.ndarray] = []
        self.n_training = 0
        self._groups: list[arrays.HashGroups] = []
        self._grams, self._found = np.zeros_like(self._tokens), np.ones(
            len(self._tokens), bool
        )
        for length in range(1, known_order + 1):
            self._add_counts(notes.filter(pc.field("length") == length))

    def next_tally(self) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts, mask = self._lengthen()
        return np.append(_EMPTY_GRAM, ngrams.keys[mask]), np.append(
            self.in_training.sum(), counts[mask]
        )

    def without_own_document(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Return leave-one-out n-gram counts and token totals, excluding each training token's own document."""
        return (
            list(self._deleted_counts()),
            self.n_training - self.sizes[self.row] * self.in_training,
        )

    def _deleted_counts(self) -> Iterator[np.ndarray]:
        for (_, ngram_ids, sort_order), counts in zip(
            self._groups, self.counts, strict=True
        ):
            starts = np.flatnonzero(
                arrays.run_start_mask((ngram_ids << 32 | self.row).take(sort_order))
            )
            run_lengths = np.diff(starts, append=len(sort_order))
            starts = starts[run_lengths > 1]
            run_lengths = run_lengths[run_lengths > 1]
            doc_counts = np.ones_like(counts)
            doc_counts[sort_order[arrays.concat_ranges(starts, run_lengths)]] = (
                np.repeat(run_lengths, run_lengths)
            )
            yield counts - doc_counts * self.in_training

    def estimates(
        self, counts: list[np.ndarray], n_training: np.ndarray | int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its maximum-likelihood estimate per order (0 for an unseen context)."""
        n_texts = counts[0][self.firsts + self.sizes - 1]
        contexts = [
            np.broadcast_to(n_training, len(self.row)),
            *(self._before(c, n_texts) for c in counts[:-1]),
        ]
        n_known = np.zeros(len(self.row), np.int64)
        frequency = np.zeros(len(self.row), np.int64)
        for context in contexts:
            n_known = n_known + (context > 0)
            frequency = np.where(context > 0, context, frequency)
        estimates = [
            count / np.maximum(context, 1)
            for count, context in zip(counts, contexts, strict=True)
        ]
        return n_known * _N_OCTAVES + np.frexp(frequency)[1], estimates

    def _lengthen(self) -> tuple[arrays.HashGroups, np.ndarray, np.ndarray]:
        """Advance to the next order and return its n-grams, their local counts and a mask of those to look up."""
        self._grams = (
            arrays.mix64(
                self._before(self._grams, _EMPTY_GRAM) * arrays.HASH_MULTIPLIER
                + self._tokens
            )
            | 1
        )
        ngrams = arrays.group_hashes(self._grams)
        lookup_mask = np.zeros(len(ngrams.keys), bool)
        lookup_mask[ngrams.key_of] = self._found & self._before(self._found, True)
        return (
            ngrams,
            np.bincount(ngrams.key_of[self.in_training], minlength=len(ngrams.keys)),
            lookup_mask,
        )

    def _add_counts(self, encoded_counts: pa.Table) -> None:
        ngrams, counts, found = self._lengthen()
        lookup_indices = np.flatnonzero(found)
        other_blocks = decode_other_block_counts(encoded_counts)
        self.n_training = self.in_training.sum() + other_blocks.total[0]
        counts[lookup_indices] += other_blocks.total[1:]
        found[lookup_indices] = other_blocks.found[1:]
        self._found = found.take(ngrams.key_of)
        self._groups.append(ngrams)
        self.counts.append(counts.take(ngrams.key_of))

    def _before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted


def _estimate_names(order: int) -> list[str]:
    return [f"estimate_{length}" for length in range(1, order + 1)]


def _count_ngrams(
    length: int, docs: pa.Table, notes: pa.Table | None
) -> tuple[np.ndarray, np.ndarray]:
    return _BlockTokens(docs, notes, length - 1).next_tally()


def _aggregate_held_out(order: int, docs: pa.Table, notes: pa.Table) -> pa.Table:
    tokens = _BlockTokens(docs, notes, order)
    train_idx = np.flatnonzero(tokens.in_training)
    bin_keys, estimates = tokens.estimates(*tokens.without_own_document())
    for estimate in estimates:
        bin_keys = bin_keys * _N_OCTAVES + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    encoded = pa.array(bin_keys[train_idx]).dictionary_encode()
    bin_ids = encoded.indices.to_numpy().astype(np.int64)
    bucket, exponents = np.divmod(encoded.dictionary.to_numpy(), _N_OCTAVES**order)
    # The c occurrences of a token add 1 / c each, so the sum over the corpus is the number of distinct tokens.
    per_token = {
        "n_tokens": np.ones(len(train_idx)),
        "n_types": 1 / tokens.counts[0][train_idx],
    }
    per_token |= {
        name: estimate[train_idx]
        for name, estimate in zip(_estimate_names(order), estimates, strict=True)
    }
    sums = {
        name: np.bincount(bin_ids, values).astype(float)
        for name, values in per_token.items()
    }
    return pa.table({"bucket": bucket, "exponents": exponents, **sums})


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights for the uniform estimate and each order whose context is known in this bucket."""
    is_usable = np.arange(order + 1) <= bucket // _N_OCTAVES
    return is_usable / is_usable.sum()


def _fit_bucket_weights(bins: pa.Table, order: int, uniform_prob: float) -> pa.Table:
    """Fit one bucket's weights by EM. A pseudocount of one, split evenly, keeps the usable weights above 0."""
    bins = bins.sort_by("exponents")
    bucket = bins["bucket"][0].as_py()
    n_tokens = bins["n_tokens"].to_numpy()
    means = (bins[name].to_numpy() / n_tokens for name in _estimate_names(order))
    estimates = np.column_stack([np.full(len(bins), uniform_prob), *means])
    weights = prior = _uniform_weights(bucket, order)
    while True:
        expected_counts = (
            weights * ((n_tokens / (estimates @ weights)) @ estimates) + prior
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    weights: np.ndarray, n_types: int, docs: pa.Table, notes: pa.Table
) -> pa.Table:
    tokens = _BlockTokens(docs, notes, weights.shape[1] - 1)

    def log_probability(
        counts: list[np.ndarray], n_training: np.ndarray | int
    ) -> np.ndarray:
        bucket, estimates = tokens.estimates(counts, n_training)
        terms = zip(weights.T, [1 / (n_types + 1), *estimates], strict=True)
        probability = sum(
            weight_by_bucket[bucket] * estimate for weight_by_bucket, estimate in terms
        )
        return np.add.reduceat(np.log10(probability), tokens.firsts)

    add_one_probs = (tokens.counts[0] + 1) / (tokens.n_training + n_types + 1)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_tokens": tokens.sizes,
            "n_known": np.add.reduceat(
                tokens.counts[0] > 0, tokens.firsts, dtype=np.int64
            ),
            "train_tokens": np.full(len(docs), tokens.n_training),
            "base_score": np.add.reduceat(np.log10(add_one_probs), tokens.firsts),
            "score": log_probability(tokens.counts, tokens.n_training),
            "unseen_score": log_probability(*tokens.without_own_document()),
        }
    )
