"""Distinguish random strings from ordinary identifiers using the likelihood ratio of two character Markov models."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    explode,
    floor,
    get,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from carbonmix.functions.expressions import nested_literal, evaluate_once
from carbonmix.llm.columns import sample_texts, one_based_range

ALPHABET = string.ascii_letters + string.digits + "+/_-"
ALPHABET_CLASS = "A-Za-z0-9+/_-"

_CODES = "".join(chr(ord("0") + code) for code in range(len(ALPHABET)))
_PSEUDO_COUNT = 0.5

# Words that are common in program identifiers, paths and addresses.
_PROGRAMMING_WORDS = """
abstract access account action adapter add address admin analysis application archive array async attribute auth
backup base batch binary block body buffer build button byte cache callback category change channel check child
class client close cluster code column command common component config connection content context controller
convert copy count create current customer data database date debug default delete detail device directory
display document download dynamic element empty enable engine entry environment error event example exception
execute export factory feature field file filter find first folder format frame function generate get global
graph group handler hash header helper history home http image import index information input install instance
interface internal item java job json key language layout length library limit link list load local lock logger
main manager map max memory message method model module name network next node null number object offset open
option order output package page parameter parse password path pattern pixel platform policy pool position print
private process product profile project property provider proxy public query queue quick read record reference
register release remove report request resource response result return row run schema screen search security
select server service session set settings size source start state static status storage stream string structure
support system table task template test text thread timeout type update upload user util validate value vector
version view warning web width window with worker write year zone
""".split()


@dataclass(frozen=True)
class MarkovPair:
    """Two first-order Markov models, stored as log2(P_random / P_ordinary) for each character transition."""

    log_ratios: tuple[float, ...]

    def bits(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a string over `ALPHABET`. Positive values favour the random model."""
        lookup = nested_literal(self.log_ratios, "array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, index: acc + get(lookup, index),
        )


def train_markov_pair(samples: DataFrame) -> MarkovPair:
    """Fit both models on the `string` and `is_random` columns, skipping nulls and characters outside `ALPHABET`."""
    tokens = samples.select(
        "is_random", explode(split("string", f"[^{ALPHABET_CLASS}]+")).alias("piece")
    )
    transitions = tokens.select(
        "is_random", explode(_transition_indices(col("piece"))).alias("step")
    )
    n_states = len(ALPHABET)
    counts = Counter()
    totals = Counter()
    for is_random, index, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, index] = count
        totals[is_random, index // n_states] += count

    def smoothed_probability(is_random: bool, index: int) -> float:
        return (counts[is_random, index] + _PSEUDO_COUNT) / (
            totals[is_random, index // n_states] + _PSEUDO_COUNT * n_states
        )

    ratios = (
        smoothed_probability(True, index) / smoothed_probability(False, index)
        for index in range(n_states * n_states)
    )
    return MarkovPair(tuple(round(math.log2(ratio), 3) for ratio in ratios))


def build_training_strings(
    docs: DataFrame, n_sample_docs: int = 500, n_per_kind: int = 5000
) -> DataFrame:
    """Generate synthetic training data, with at most `n_per_kind` rows for each of three kinds of string.

    Random strings are hash digests in common key encodings. Ordinary strings are identifiers built either from
    programming words or from the words of at most `n_sample_docs` documents. The latter ensure that long words in
    the corpus's languages are classified as ordinary.
    """
    ids = docs.sparkSession.range(n_per_kind, numPartitions=1)
    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = regexp_replace(base64, "[^A-Za-z0-9]", "")
    keys = _random_choice(
        col("id"),
        digest,
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        lower(base62),
    )

    vocabulary = nested_literal(_PROGRAMMING_WORDS, "array<string>")
    sampled_words = (
        vocabulary[pmod(F.hash("id", lit(n)), len(_PROGRAMMING_WORDS))]
        for n in range(3)
    )
    plain_words = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z][a-z]+(?=[.,]?(?!\S))"), 0
    )
    texts = sample_texts(docs, n_sample_docs).select(plain_words.alias("words"))
    triples = transform(
        one_based_range(floor(size("words") / 3)),
        lambda n: F.slice("words", 3 * n - 2, 3),
    )
    corpus_words = (
        texts.select(explode(triples).alias("words"))
        .orderBy(xxhash64("words"))
        .limit(n_per_kind)
    )
    words = ids.select(array(*sampled_words).alias("words")).union(corpus_words)

    identifiers = words.select(
        _generate_identifier(col("words")).alias("string"),
        lit(False).alias("is_random"),
    )
    return identifiers.union(ids.select(keys, lit(True)))


def _generate_identifier(words: Column) -> Column:
    """Join the words using a common naming convention chosen by hash. Some conventions include digits."""
    style_hash = xxhash64(lit("style"), words)
    snake_case = lower(concat_ws("_", words))
    digits = pmod(F.hash(words), 100_000_000).cast("string")
    return _random_choice(
        style_hash,
        concat_ws("", words),
        replace(initcap(concat_ws(" ", words)), lit(" ")),
        replace(
            concat_ws(" ", words[0], initcap(words[1]), initcap(words[2])), lit(" ")
        ),
        snake_case,
        upper(snake_case),
        concat_ws("_", snake_case, digits.substr(1, 4)),
        concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), words, digits),
        concat_ws("/", digits.substr(1, 4), digits.substr(5, 2), words, digits),
    )


def _random_choice(selector: Column, *choices: Column) -> Column:
    return array(*choices)[pmod(selector, len(choices))]


def _transition_indices(token: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""

    def to_bigram_indices(codes: Column) -> Column:
        return transform(
            one_based_range(size(codes) - 1),
            lambda i: codes[i - 1] * len(ALPHABET) + codes[i],
        )

    characters = split(translate(token, ALPHABET, _CODES), "")
    return evaluate_once(
        transform(characters, lambda character: F.ascii(character) - ord("0")),
        to_bigram_indices,
    )
