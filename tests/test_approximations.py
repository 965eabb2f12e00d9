"""Test that approximate reports stay within their documented error bounds."""

import pytest

from carbonmix.operators.feed_audit import count_distinct_payloads
from carbonmix.plans import (
    feeds,
    feeds_sql,
)
from tests.compare import collect_sorted_rows, run_sql


def test_approx_distinct_payload_counts_are_within_five_percent(spark, tables):
    exact_rows = sorted(run_sql(feeds_sql.EXACT_DISTINCT_PAYLOADS, tables)[1])
    for estimate, expected in zip(
        collect_sorted_rows(feeds.approx_distinct_payloads(spark, tables)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_payload_seen_on_multiple_days_counts_once_in_total(spark):
    polls = spark.range(600_000).selectExpr(
        "id AS poll_id",
        "1L AS area_id",
        "timestamp_seconds(id DIV 200000 * 86400) AS fetched_at",
        "string(id % 200000) AS intensity_body",
        "string(null) AS generation_body",
    )
    estimates = collect_sorted_rows(
        count_distinct_payloads(polls), "day_label", "approx_payloads"
    )
    assert [label for label, _ in estimates] == [
        "1970-01-01",
        "1970-01-02",
        "1970-01-03",
        "all",
    ]
    assert [estimate for _, estimate in estimates] == pytest.approx(
        [200_000] * 4, rel=0.05
    )
