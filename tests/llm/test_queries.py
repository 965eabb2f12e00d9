"""Test the production queries and the pipeline on the smallest sample tables and on empty tables."""

import hashlib
import html
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from carbonmix.llm import inputs, queries, queries_sql
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, discover_queries, collect_sorted_rows
from tests.llm import test_decontamination, test_quality
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.llm.test_secret_scan import find_pattern_spans

SCHEMAS = {
    name: getattr(inputs, name.upper())
    for name in ("documents", "pages", "benchmark", "embeddings")
}
QUERIES = [corpus_pipeline.run, *discover_queries(queries)]


def run_all_queries(spark, data_dir):
    """Run all queries concurrently, since Spark's stage scheduling overhead dominates on small tables."""
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, data_dir).toArrow(), QUERIES),
                strict=True,
            )
        )


@pytest.fixture(scope="module")
def result(spark, small_data_dir):
    return run_all_queries(spark, small_data_dir)


@pytest.fixture(scope="module")
def sample(small_data_dir):
    return lambda name, *columns: collect_sorted_rows(
        pq.read_table(f"{small_data_dir}/{name}.parquet"), *columns
    )


def test_empty_tables_return_empty_results_with_same_column_types(
    spark, tmp_path, result
):
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    for query, empty_result in run_all_queries(spark, str(tmp_path)).items():
        assert (len(empty_result), empty_result.schema.types) == (
            0,
            result[query].schema.types,
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.suffix_array_dedup, queries_sql.BYTES_WITHOUT_REPEATS),
        (queries.jaccard_join, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.line_dedup, queries_sql.TEXTS_WITHOUT_COMMON_LINES),
    ],
    ids=["repeats", "components", "lines"],
)
def test_exact_queries_match_reference_sql(result, small_data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert result[query].schema.names == expected.columns
        assert_same_rows(collect_sorted_rows(result[query]), expected.fetchall())


def test_quality_results_agree_with_labels(result, sample):
    rows = collect_by_id(result[queries.quality_rules])
    for doc_id, text in sample("documents", "doc_id", "text"):
        assert tuple(rows[doc_id].values())[
            1:6
        ] == test_quality.brute_force_quality_metrics(text)
    labeled_rows = [
        (rows[doc_id], quality)
        for doc_id, quality in sample("labels", "doc_id", "quality")
    ]
    assert all(
        row["kept"] or row["base_failed"] for row, quality in labeled_rows if quality
    )
    assert sum(row["kept"] == quality for row, quality in labeled_rows) >= 0.95 * len(
        labeled_rows
    )


def test_license_scan_detects_exactly_the_documents_with_license_notices(
    result, sample
):
    expected_ids = {
        doc_id
        for doc_id, text in sample("documents", "doc_id", "text")
        if re.search("icense|rights res", text)
    }
    assert expected_ids == {
        row["doc_id"]
        for row in records(result[queries.license_scan])
        if row["license"] != "unknown"
    }


def test_contaminated_documents_match_brute_force(result, sample):
    texts = sample("documents", "doc_id", "text")
    items = sample("benchmark", "item_id", "text")
    expected = {
        doc_id
        for doc_id, _, _ in test_decontamination.brute_force_contamination(texts, items)
    }
    assert expected == {
        row["doc_id"]
        for row in records(result[queries.decontamination])
        if row["contaminated"]
    }


def test_html_extraction_returns_article_text(result, sample):
    rows = collect_by_id(result[queries.html_extraction], "page_id")
    for page_id, page in sample("pages", "page_id", "html"):
        blocks = page.partition("<article>")[2].partition("</article>")[0].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert rows[page_id]["text"] == "\n\n".join(filter(None, texts))


def test_pipeline_keeps_clean_documents_and_drops_invalid_ones(result):
    def get_doc_ids(query, predicate):
        return {row["doc_id"] for row in records(result[query]) if predicate(row)}

    output_rows = records(result[corpus_pipeline.run])
    valid_ids = get_doc_ids(queries.quality_rules, lambda row: row["kept"])
    valid_ids -= get_doc_ids(queries.decontamination, lambda row: row["contaminated"])
    representative_ids = get_doc_ids(
        queries.jaccard_join, lambda row: row["doc_id"] == row["component_id"]
    )
    assert (
        valid_ids & representative_ids
        <= {row["doc_id"] for row in output_rows}
        < valid_ids
    )
    assert not any(find_pattern_spans(row["text"]) for row in output_rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The password is fake.
    benchmark_text = generate_prose(0, 30)
    text = generate_prose(1, 200)
    text_with_secret = generate_prose(2, 200) + " password=made-up-1"
    pq.write_table(
        make_arrow_table(inputs.BENCHMARK, [(1, benchmark_text)]),
        tmp_path / "benchmark.parquet",
    )
    pairs = [
        (1, None),
        (2, "too short"),
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 0)),
    ]
    pairs += [
        (5, f"{generate_prose(3, 99)} {benchmark_text}"),
        (6, text_with_secret),
        (None, generate_prose(4, 20_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, pairs), "row", "kept", "block", "spans", "a.b", "slot"
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage == [[None, 3, 3, 4, 5, 6], [None, 3, 5, 6], *[[None, 3, 6]] * 3]
    assert (
        collect_by_id(docs)[6]["text"].endswith(" password=[SECRET]")
        and collect_by_id(docs)[6]["input_slot"] == "extra"
    )


def test_pipeline_cleans_up_intermediate_files(spark, small_data_dir, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("unchanged", lambda spark, docs, data_dir: docs)] * 3,
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    result = corpus_pipeline.run(spark, small_data_dir)
    (output_dir,) = set(checkpoint_dir.glob("*")) - existing_paths
    assert all(output_dir.name in file for file in result.inputFiles())


def test_suffix_array_dedup_cleans_up_intermediate_files(spark, small_data_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    result = queries.suffix_array_dedup(spark, small_data_dir)
    (output_dir,) = set(checkpoint_dir.glob("*")) - existing_paths
    assert all(output_dir.name in file for file in result.inputFiles())


def test_jaccard_join_counts_all_links_in_near_duplicate_cluster(spark, tmp_path):
    text = generate_prose(1, 300)
    near_duplicates = [
        replace_random_words(replace_random_words(text, 1, n % 20), 1, 20 + n // 20)
        for n in range(400)
    ]
    pq.write_table(
        make_arrow_table(
            inputs.DOCUMENTS, enumerate([*near_duplicates, generate_prose(2, 300)])
        ),
        tmp_path / "documents.parquet",
    )
    actual = collect_sorted_rows(
        queries.jaccard_join(spark, str(tmp_path)), "doc_id", "component_id", "n_links"
    )
    assert actual == [*((doc_id, 0, 399) for doc_id in range(400)), (400, 400, 0)]
