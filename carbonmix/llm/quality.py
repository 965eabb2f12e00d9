"""Quality filtering with two fixed thresholds and outlier detection within each language and source.

Uses only DataFrame functions. The texts are scanned once, and the model is fitted on a few features per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from carbonmix.functions.expressions import evaluate_once
from carbonmix.llm.columns import (
    text_hash,
    text_or_empty,
    one_based_range,
    exclude_rows,
)
from carbonmix.llm.robust_covariance import (
    chi_squared_quantile,
    fit_mcd,
    apply_shrinkage,
    squared_mahalanobis,
)
from carbonmix.sources.files import materialize, scratch_space

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_WORD = r"[^\x20\x09-\x0D]+"
_GLOBAL_GROUP = "*"

# Feature name -> (SQL expression, minimum scale). The log and square-root transforms stabilize the variance of each
# ratio, and the smoothing terms in the denominators stop a few characters or lines from skewing a short text.
_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.12),
    "symbols": ("sqrt(n_symbols / (word_chars + 100))", 0.03),
    "capitals": ("sqrt(n_capitals / (word_chars + 100))", 0.05),
    "digits": ("sqrt(n_digits / (word_chars + 100))", 0.1),
    "duplicate_lines": ("sqrt(n_dup_lines / (n_lines + 5))", 0.12),
    "echoes": ("sqrt(n_echoes / (n_words + 20))", 0.07),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute text statistics for each row, along with its `doc_id`, `text_hash`, `lang` and `source`.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points and `n_symbols` counts the characters
    `#*$%&|<>`. `n_lines` counts non-blank lines, of which `n_dup_lines` duplicate an earlier line. `n_repeat_words`
    counts words covered by an 8-gram that occurs more than once, and `n_echoes` counts words equal to the previous word.
    """
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        text_hash(),
        "lang",
        "source",
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        regexp_count(text, lit("[0-9]")).cast("long").alias("n_digits"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeat_words(col("words")),
        "n_echoes": size(
            F.filter("words", lambda word, i: word == get("words", i - 1))
        ),
    }
    return tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop("words", "lines")


def evaluate_quality(
    docs: DataFrame, outlier_rate: float = 1e-6, prior_texts: float = 10
) -> DataFrame:
    """Return each row's `doc_id`, base statistics, `base_failed`, `kept`, `distance` and `text_hash`.

    `base_failed` flags texts with fewer than 20 words (including null or empty texts) or over 30 percent repeated
    words; these rows have a null distance and are not kept. For the rest, `distance` is the Mahalanobis distance of
    their features from the robust estimate for their `lang` and `source`, with null treated as a regular grouping value.
    They are `kept` unless the distance falls in the `outlier_rate` tail of a multivariate normal distribution.

    Texts are deduplicated before fitting and are never truncated. The estimate for a group of n distinct texts has
    weight n / (n + `prior_texts`) and is shrunk toward the estimate for its language, if any, which is in turn shrunk
    toward the corpus-wide estimate. In a large group of mostly low-quality texts, those texts are treated as inliers.
    """
    features = list(_FEATURES)
    scaled_features = {
        name: expr(f"if(base_failed, null, {sql} / {scale})")
        for name, (sql, scale) in _FEATURES.items()
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    with scratch_space(docs.sparkSession) as checkpoint:
        stats = (
            checkpoint(text_statistics(docs))
            .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
            .withColumn("group", to_json(struct("lang", "source")))
            .withColumns(scaled_features)
        )
        samples = checkpoint(
            stats.filter(~col("base_failed"))
            .select("group", "lang", "text_hash", *features)
            .distinct()
        )
        hierarchy = array_compact(
            array(lit(_GLOBAL_GROUP), concat(lit("lang "), "lang"), "group")
        )
        estimates = fit_mcd(
            samples.withColumn("group", explode(hierarchy)), features, checkpoint
        )
        groups = (
            samples.select("group", "lang").distinct().withColumn("lineage", hierarchy)
        )
        models = checkpoint(apply_shrinkage(groups, estimates, prior_texts))

        scored = stats.join(models, "group", "left").withColumn(
            "distance", sqrt(squared_mahalanobis(features))
        )
        max_distance = chi_squared_quantile(1 - outlier_rate, len(features)) ** 0.5
        is_kept = (~col("base_failed") & (col("distance") <= max_distance)).alias(
            "kept"
        )
        return materialize(
            scored.select(
                "doc_id",
                *BASE_STATISTICS,
                "base_failed",
                is_kept,
                "distance",
                "text_hash",
            )
        )


def drop_low_quality(docs: DataFrame, outlier_rate: float = 1e-6) -> DataFrame:
    """Drop the rows that fail `evaluate_quality`, preserving all columns. Rows are matched on ID and text."""
    return exclude_rows(docs, evaluate_quality(docs, outlier_rate).filter(~col("kept")))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The exact comparison runs only if two n-grams share a hash."""
    starts = one_based_range(size(words) - (REPEAT_WINDOW - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def ngram_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        lengths = transform(
            offsets,
            lambda start, i: least(get(offsets, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    exact_count = evaluate_once(
        evaluate_once(sort_array(transform(starts, ngram_at)), find_repeat_starts),
        count_covered_words,
    )
    return when(size(array_distinct(hashes)) == size(starts), 0).otherwise(exact_count)
