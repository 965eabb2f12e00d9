"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

from carbonmix.llm import inputs

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖ äö 𝒳 \x00 a\xa0b",
    "x" * 5000,
    "la " * 3000,
    "\n\nA\nA\n",
]


def documents(spark, texts, n_partitions=3):
    """Create a documents DataFrame from texts (assigned IDs from 0) or (id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs],
        n_partitions,
    )


def table(spark, rows, n_partitions=3):
    """Create a DataFrame from rows that match the documents schema."""
    return spark.createDataFrame(rows, inputs.DOCUMENTS).coalesce(n_partitions)


def with_conflicting_columns(docs, *column_names):
    """Add placeholder columns to `docs` to test name collisions with an operator's own columns."""
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def records(df):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (df if isinstance(df, pa.Table) else df.toArrow()).to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in records(df)}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def generate_prose(seed, n_words, n_syllables=20):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = (
        "ta re on in al me so ur ble ing ka du pe lo ver est ni ch om ar".split()[
            :n_syllables
        ]
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )
    return " ".join(sentences)


def replace_random_words(text, n_edits, seed):
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)
