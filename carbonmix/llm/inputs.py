"""Readers for corpus datasets stored as `<name>.parquet` in a data directory, and for tokenizer files."""

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from carbonmix.sources.files import broadcast_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"
BENCHMARK = "item_id long, text string"
EMBEDDINGS = "vec_id long, embedding array<double>"

MAX_TOKENIZER_BYTES = 64 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents to prepare for training."""
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return spark.read.schema(PAGES).parquet(f"{data_dir}/pages.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.schema(BENCHMARK).parquet(f"{data_dir}/benchmark.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors, which may be stored in single or double precision."""
    return spark.read.schema(EMBEDDINGS).parquet(f"{data_dir}/embeddings.parquet")


def broadcast_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the tokenizer file at `path`, or `default_name` in `TOKENIZER_DIR` if `path` is None."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {default_name}"
            )
        path = "file://" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], default_name)
        )
    return broadcast_file(spark, path, MAX_TOKENIZER_BYTES)
