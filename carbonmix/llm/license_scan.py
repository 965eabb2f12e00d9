"""Detects license statements with a paragraph classifier and confirms them against each family's templates.

The classifier is a multinomial logistic regression on binary unigram and bigram features. It is fitted on a
bounded sample and then compiled to a column expression, so a scan runs in the JVM without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    exp,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from carbonmix.functions.expressions import nested_literal, evaluate_once
from carbonmix.llm.columns import text_or_empty, one_based_range
from carbonmix.llm.license_texts import PROPRIETARY, TEMPLATES, UNKNOWN
from carbonmix.sources.files import scratch_space

_STOP_WORDS = (
    "a an and are as at be for from in is it of on or that the this to was with".split()
)
# A mid-sentence newline is treated as line wrapping, unless the next line has no letters or digits.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?][\x20\t\r]{0,8}\n)|(?=[^\p{L}\p{N}\n]*+\n))"

_TEMPERATURES = np.geomspace(0.5, 4, 13)
_UNKNOWN_SHIFTS = np.linspace(-2, 2, 9)


@dataclass(frozen=True)
class LicenseClassifier:
    """A calibrated linear classifier. A paragraph's logits are the `intercepts` plus the `weights` of its n-grams."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]

    def predict(self, paragraph: Column) -> Column:
        """Return a struct of the most likely `family`, which may be `unknown`, and its `probability`."""
        weights = nested_literal(self.weights, "map<string, array<double>>")

        def to_prediction(logits: Column) -> Column:
            max_logit = array_max(logits)
            family = element_at(
                nested_literal(self.families, "array<string>"),
                array_position(logits, max_logit).cast("int"),
            )
            sum_exp = aggregate(
                logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            )
            return struct(family.alias("family"), (1 / sum_exp).alias("probability"))

        known_ngrams = array_distinct(
            F.filter(_grams(paragraph), lambda ngram: ngram.isin(*self.weights))
        )
        return aggregate(
            known_ngrams,
            nested_literal(self.intercepts, "array<double>"),
            lambda logits, ngram: zip_with(
                logits, weights[ngram], lambda logit, weight: logit + weight
            ),
            to_prediction,
        )


def train_classifier(
    examples: DataFrame, max_examples: int = 20_000, max_features: int = 2000
) -> LicenseClassifier:
    """Fit the classifier on at most `max_examples` rows of `paragraph` and `family`, skipping rows with nulls.

    The features are the `max_features` most frequent n-grams in the examples labelled with a known family. A fifth of
    the examples is held out to calibrate the probabilities with a temperature and a logit shift for `unknown`.
    """
    row_hash = xxhash64("paragraph")
    with scratch_space(examples.sparkSession) as scratch:
        sample = (
            examples.select("paragraph", "family")
            .dropna()
            .orderBy(row_hash)
            .limit(max_examples)
        )
        ngrams_df = scratch(
            sample.select(
                "family",
                _grams(col("paragraph")).alias("grams"),
                pmod(row_hash, 5).alias("fold"),
            )
        )
        families = sorted({UNKNOWN, *ngrams_df.agg(collect_set("family")).first()[0]})
        vectorizer = CountVectorizer(
            inputCol="grams", outputCol="features", binary=True, vocabSize=max_features
        )
        vectorizer_model = vectorizer.fit(ngrams_df.filter(col("family") != UNKNOWN))
        label = (
            array_position(nested_literal(families, "array<string>"), col("family")) - 1
        )
        features_df = vectorizer_model.transform(ngrams_df).withColumn("label", label)
        regression = LogisticRegression(
            family="multinomial", regParam=3e-4, standardization=False, tol=1e-4
        )
        model = regression.setMaxIter(2**31 - 1).fit(features_df.filter("fold > 0"))
        held_out = (
            model.transform(features_df.filter("fold = 0"))
            .select("label", "rawPrediction")
            .collect()
        )

    families = families[: model.numClasses]
    is_unknown = np.array(families) == UNKNOWN
    temperature, shift = _calibrate(held_out, is_unknown)
    weights = (model.coefficientMatrix.toArray().T / temperature).round(3).tolist()
    intercepts = (
        (model.interceptVector.toArray() / temperature + shift * is_unknown)
        .round(3)
        .tolist()
    )
    return LicenseClassifier(
        families,
        intercepts,
        dict(zip(vectorizer_model.vocabulary, weights, strict=True)),
    )


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_probability: float = 0.5,
    min_overlap: float = 0.75,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Classify every paragraph of every row and return `doc_id`, `license`, `probability` and `findings`.

    A finding is a `paragraph` (zero-based index) whose `family` has a `probability` of at least `min_probability`.
    Its `overlap` is the largest fraction of any of that family's templates' n-grams it contains, and it is `confirmed`
    if this reaches `min_overlap`. `license` is the family with the most evidence: the sum, over its confirmed
    findings, of probability times `n_matched`, the number of n-grams shared with that template. Ties go to the family
    found first. Any other family outranks `proprietary`, since many free licenses start with "All rights reserved".
    `probability` is the highest among the family's confirmed findings. With no confirmed findings, as for a null or
    empty text, the license is `unknown` and the probability is null.

    There is no limit on text or paragraph length, and ids are passed through.
    """
    ngrams_by_family = _template_ngrams_by_family(docs, templates)

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def check_prediction(prediction: Column) -> Column:
            def match_templates(ngrams: Column) -> Column:
                def compute_overlap(template: Column) -> Column:
                    n_matched = size(array_intersect(ngrams, template))
                    return struct(
                        (n_matched / size(template)).alias("overlap"),
                        n_matched.alias("n_matched"),
                    )

                def build_finding(best: Column) -> Column:
                    finding = prediction.withField("paragraph", index).withField(
                        "overlap", zeroifnull(best["overlap"])
                    )
                    return finding.withField("n_matched", zeroifnull(best["n_matched"]))

                family_templates = try_element_at(
                    ngrams_by_family, prediction["family"]
                )
                return evaluate_once(
                    array_max(transform(family_templates, compute_overlap)),
                    build_finding,
                )

            is_license = (prediction["family"] != UNKNOWN) & (
                prediction["probability"] >= min_probability
            )
            return when(is_license, evaluate_once(_grams(paragraph), match_templates))

        return evaluate_once(classifier.predict(paragraph), check_prediction)

    findings = array_compact(
        transform(split(text_or_empty(), paragraph_break), classify_paragraph)
    )
    findings = transform(
        findings,
        lambda finding: finding.withField(
            "confirmed", finding["overlap"] >= min_overlap
        ),
    )
    best_license = evaluate_once(
        F.filter("findings", lambda finding: finding["confirmed"]), _select_best_license
    )
    classified_df = docs.select("doc_id", findings.alias("findings")).withColumn(
        "best", best_license
    )
    family = coalesce("best.family", lit(UNKNOWN)).alias("license")
    return classified_df.select("doc_id", family, "best.probability", "findings")


def _select_best_license(confirmed: Column) -> Column:
    def score_family(findings: Column) -> Column:
        evidence = aggregate(
            findings, lit(0.0), lambda acc, x: acc + x["probability"] * x["n_matched"]
        )
        return struct(
            (findings[0]["family"] != PROPRIETARY).alias("is_grant"),
            evidence.alias("evidence"),
            (-findings[0]["paragraph"]).alias("earliness"),
            findings[0]["family"].alias("family"),
            array_max(findings["probability"]).alias("probability"),
        )

    families = array_distinct(confirmed["family"])
    by_family = transform(
        families,
        lambda family: F.filter(confirmed, lambda finding: finding["family"] == family),
    )
    return array_max(transform(by_family, score_family))


def _grams(paragraph: Column) -> Column:
    """Return the paragraph's lowercase unigrams and bigrams after removing stop words."""
    normalized = replace(lower(paragraph), lit("licence"), lit("license"))
    words = F.filter(
        regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0),
        lambda word: ~word.isin(_STOP_WORDS),
    )

    def append_bigrams(tokens: Column) -> Column:
        return concat(
            tokens,
            transform(
                one_based_range(size(tokens) - 1),
                lambda i: concat(tokens[i - 1], lit(" "), tokens[i]),
            ),
        )

    return evaluate_once(words, append_bigrams)


def _template_ngrams_by_family(
    docs: DataFrame, templates: Mapping[str, Sequence[str]]
) -> Column:
    """Build a literal map from each family to the distinct n-grams of each of its templates."""

    def to_ngram_sets(_: Column, texts: Column) -> Column:
        return F.filter(
            transform(texts, lambda text: array_distinct(_grams(text))),
            lambda x: size(x) > 0,
        )

    text_map = nested_literal(
        {family: list(texts) for family, texts in templates.items()},
        "map<string, array<string>>",
    )
    ngrams = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(transform_values(text_map, to_ngram_sets))
        .first()[0]
    )
    return nested_literal(ngrams, "map<string, array<array<string>>>")


def _calibrate(held_out: list, is_unknown: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and shift that minimise log loss, with smoothed targets as in Platt scaling."""
    if not held_out:
        return 1.0, 0.0
    logits = np.array([row["rawPrediction"].toArray() for row in held_out])
    one_hot_labels = np.array([[row["label"]] for row in held_out]) == np.arange(
        len(is_unknown)
    )
    targets = (len(held_out) * one_hot_labels + 1) / (len(held_out) + len(is_unknown))

    def log_loss(params: tuple[float, float]) -> float:
        scaled = logits / params[0] + params[1] * is_unknown
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return min(product(_TEMPERATURES, _UNKNOWN_SHIFTS), key=log_loss)
