"""Training corpus pipeline: filter, deduplicate, decontaminate, mask secrets and mix sources into a training order.

Each stage takes the Spark session, the previous stage's output and the input table directory. All document columns
are passed through; the last stage adds an `input_` prefix to any that collide with its output columns. Every stage
handles texts of any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from carbonmix.llm import inputs
from carbonmix.llm.decontamination import drop_contaminated
from carbonmix.llm.markov import build_training_strings, train_markov_pair
from carbonmix.llm.mixing import mix_sources
from carbonmix.llm.quality import drop_low_quality
from carbonmix.llm.secret_scan import mask_secrets
from carbonmix.llm.similarity import drop_near_duplicates
from carbonmix.sources.files import materialize, scratch_space


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the first document per near-duplicate cluster (similarity 0.75). Rows with null ids are kept."""
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 75% of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, inputs.benchmark(spark, sf_dir), min_containment=0.75
    )


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each text and update its length. No rows are dropped, and null texts stay null."""
    return mask_secrets(docs, train_markov_pair(build_training_strings(docs)))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a position in the training order, upsampling small sources (including null) to their weight."""
    return mix_sources(docs, size_exponent=0.7)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in the shared directory. Only the final output is retained, because
    intermediate results still contain secrets.
    """
    docs, (*intermediate_stages, (_, final_stage)) = (
        inputs.documents(spark, sf_dir),
        STAGES,
    )
    with scratch_space(spark) as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
