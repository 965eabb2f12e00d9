"""Queries that run each operator with its production parameters on a directory of `<name>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    when,
)

from carbonmix.functions.expressions import nested_literal
from carbonmix.llm import inputs
from carbonmix.llm.alignment import align_tokens, count_links, score_links
from carbonmix.llm.decontamination import find_leaks, flag_contaminated
from carbonmix.llm.html_text import extract_text
from carbonmix.llm.language_model import score_documents
from carbonmix.llm.license_scan import scan_licenses, train_classifier
from carbonmix.llm.license_texts import build_training_paragraphs
from carbonmix.llm.line_dedup import dedup_lines
from carbonmix.llm.markov import build_training_strings, train_markov_pair
from carbonmix.llm.mixing import mix_sources
from carbonmix.llm.quality import evaluate_quality
from carbonmix.llm.repeats import compute_repeat_removal
from carbonmix.llm.similarity import link_similar
from carbonmix.llm.token_counts import apply_edits, index_tokens, load_vocabulary
from carbonmix.llm.tokenizer_pair import load_tokenizers
from carbonmix.llm.whitening import (
    fit_whitening,
    quantize_vectors,
    filter_valid_vectors,
    with_exact_deviation,
)
from carbonmix.sources.files import materialize, scratch_space


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family, all template-confirmed families and the unconfirmed finding count."""
    docs = inputs.documents(spark, data_dir)
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return scan_licenses(
        docs, train_classifier(build_training_paragraphs(docs))
    ).select(
        "doc_id",
        "license",
        "probability",
        concat_ws(",", sort_array(array_distinct(confirmed["family"]))).alias(
            "families"
        ),
        (size("findings") - size(confirmed)).cast("long").alias("n_unconfirmed"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions in a training order that weights sources by size to the power 0.7."""
    return mix_sources(
        inputs.documents(spark, data_dir).select("doc_id", "source"), size_exponent=0.7
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a hash of the remainder."""
    zero = lit(0).cast("long")
    with scratch_space(spark) as checkpoint:
        summary = compute_repeat_removal(
            inputs.documents(spark, data_dir), checkpoint, min_bytes=50
        ).select(
            "doc_id",
            "n_bytes",
            aggregate(
                "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
            ).alias("n_removed"),
            size("spans").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
        return materialize(summary)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.75 on five-word shingles."""
    return link_similar(inputs.documents(spark, data_dir), threshold=0.75, width=5)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, `kept` flag and Mahalanobis distance within its language and source."""
    return evaluate_quality(inputs.documents(spark, data_dir)).drop("text_hash")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of the five-word shingles of any benchmark item."""
    docs = inputs.documents(spark, data_dir)
    return flag_contaminated(
        docs,
        find_leaks(
            docs, inputs.benchmark(spark, data_dir), min_containment=0.75, width=5
        ),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding out one seventh of the documents from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(inputs.documents(spark, data_dir), held_out, order=3)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    return extract_text(inputs.pages(spark, data_dir))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by their corpus frequency."""
    size_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "links",
        "n_links": "links",
    }
    summary = align_tokens(
        inputs.documents(spark, data_dir), load_tokenizers(spark)
    ).select(
        "doc_id",
        "links",
        *(
            size(column).cast("long").alias(name)
            for name, column in (size_columns | {"n_overlaps": "overlap_a"}).items()
        ),
        when(col("groups") != "", sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
    )
    with scratch_space(spark) as checkpoint:
        aligned = checkpoint(summary)
        scored = score_links(aligned, count_links(aligned))
        return materialize(
            scored.select(
                "doc_id",
                *size_columns,
                "n_best",
                "count_sum",
                "groups_sha256",
                "n_overlaps",
            )
        )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters shared by 5+ documents, returning line counts and a hash of the remainder."""
    return dedup_lines(
        inputs.documents(spark, data_dir), min_chars=40, min_documents=5
    ).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's first 16 whitened components, with inputs quantized to 1/64 and deduplicated for fitting."""
    vectors = filter_valid_vectors(
        quantize_vectors(inputs.embeddings(spark, data_dir), steps=64, shift=1_000_000)
    )
    with scratch_space(spark) as checkpoint:
        distinct = checkpoint(vectors.select("embedding").distinct())
        whitening = fit_whitening(distinct, n_components=16)
        whitened = whitening.apply(with_exact_deviation(vectors, distinct))
        error = whitening.identity_error(distinct)
    return whitened.select(
        "*", posexplode("embedding").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        get(
            nested_literal(whitening.explained.tolist(), "array<double>"), "index"
        ).alias("explained"),
        lit(error).alias("identity_error"),
    )
