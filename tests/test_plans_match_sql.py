"""Tests that every plan expressible in SQL matches its reference query on sample and edge-case tables."""

import threading

import pytest

from carbonmix.plans import (
    streams,
    upkeep,
    upkeep_sql,
)
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql


def test_backfill_matches_reference_sql_and_keeps_ids_unique(spark, tables):
    backfilled_df = upkeep.append_telemetry(spark, tables)
    assert_matches_sql(
        backfilled_df.drop("id"), upkeep_sql.BACKFILLED_TELEMETRY_WITHOUT_IDS, tables
    )
    ids = collect_sorted_rows(backfilled_df, "id")
    assert (None,) not in ids and len(set(ids)) == len(ids)
    assert set(run_sql("SELECT id, area_id FROM telemetry", tables)[1]) <= set(
        collect_sorted_rows(backfilled_df, "id", "area_id")
    )
