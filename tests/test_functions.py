"""Tests for time arithmetic, numeric conversion, JSON parsing and data quality checks."""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from math import inf, nan

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carbonmix.functions import checks, clock, json_values, numbers, salting
from tests.builders import at_hour, frame
from tests.compare import assert_same_rows, collect_sorted_rows


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that `expression`, evaluated on column `x`, matches each (input, expected) pair in `cases`."""
    input_df = frame(
        spark,
        f"n int, x {data_type}",
        [(n, input_value) for n, (input_value, _) in enumerate(cases)],
    )
    expected = [(n, expected_value) for n, (_, expected_value) in enumerate(cases)]
    assert_same_rows(
        collect_sorted_rows(input_df.select("n", expression.alias("y"))), expected
    )


def test_parse_instant_converts_iso_8601_to_utc(spark):
    cases = {
        "2025-12-09T14:00Z": datetime(2025, 12, 9, 14),
        "2025-12-09T14:00+00:00": datetime(2025, 12, 9, 14),
        "2025-12-09T14:30+01:00": datetime(2025, 12, 9, 13, 30),
        "2025-12-09T23:30:15.25-05:30": datetime(2025, 12, 10, 5, 0, 15, 250000),
        "2025-12-09 14:30:00,1234567+0100": datetime(2025, 12, 9, 13, 30, 0, 123456),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "20251209T143015+01": datetime(2025, 12, 9, 13, 30, 15),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert_expression_results(spark, "string", clock.parse_instant("x"), cases.items())


def test_parse_instant_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "invalid",
        "2025",
        "2025-02-30",
        "0000-01-01",
        "2025-12-09T24:00Z",
        "2025-12-09T10:00:60Z",
    ]
    invalid += [
        " 2025-12-09",
        "2025-12-09T14:00Z\n",
        "2025-12-09T14:00+24:00",
        "a,b,c,d,e,f,g,h",
        "\n2025-12-09",
    ]
    invalid += ["2025-1209", "2025-12-09T14:3015", "1765288800"]
    assert_expression_results(
        spark, "string", clock.parse_instant("x"), [(text, None) for text in invalid]
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)),
            st.integers(-1439, 1439),
        ),
        min_size=30,
    )
)
def test_parse_instant_round_trips_isoformat(spark, datetimes_with_offsets):
    tz_aware = [
        dt.replace(tzinfo=timezone(timedelta(minutes=offset)))
        for dt, offset in datetimes_with_offsets
    ]
    cases = [
        (dt.isoformat(), dt.astimezone(UTC).replace(tzinfo=None)) for dt in tz_aware
    ]
    assert_expression_results(spark, "string", clock.parse_instant("x"), cases)


def test_hour_and_day_functions_use_utc_before_and_after_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert_expression_results(
        spark,
        "timestamp",
        clock.floor_hour("x"),
        [(pre_epoch, datetime(1969, 12, 31, 23)), (at_hour(1.9), at_hour(1))],
    )
    assert_expression_results(
        spark,
        "timestamp",
        clock.utc_day("x"),
        [(pre_epoch, date(1969, 12, 31)), (at_hour(0), date(2025, 3, 8))],
    )
    assert_expression_results(
        spark,
        "timestamp",
        clock.hour_of_day("x"),
        [(pre_epoch, 23), (at_hour(48), 0), (None, None)],
    )


def test_add_hours_is_unaffected_by_dst_transition(spark):
    assert_expression_results(
        spark, "timestamp", clock.add_hours("x", 24), [(at_hour(12), at_hour(36))]
    )


def test_round_to_int_rounds_half_to_even_within_int32_range(spark):
    cases = [
        (250.5, 250),
        (251.5, 252),
        (-0.5, 0),
        (2147483647.4, 2**31 - 1),
        (-2147483648.5, -(2**31)),
    ]
    cases += [(value, None) for value in (2147483647.5, nan, inf, -inf, None)]
    assert_expression_results(spark, "double", numbers.round_to_int("x"), cases)


def test_text_to_int_accepts_only_integer_strings(spark):
    cases = [("150", 150), (" -007 ", -7), ("+1", 1)]
    cases += [
        (text, None) for text in ("150.0", "1e2", "", "- 1", "2147483648", "150 g", "١")
    ]
    assert_expression_results(spark, "string", numbers.text_to_int(col("x")), cases)


def test_text_to_double_accepts_only_numeric_strings(spark):
    cases = [
        ("50", 50.0),
        (" .5e1\n", 5.0),
        ("5.", 5.0),
        ("-nan", nan),
        ("INF", inf),
        ("-infinity", -inf),
    ]
    cases += [(text, None) for text in ("1d", "0x1p3", "5,5", "", ".", "n/a", "1 2")]
    assert_expression_results(spark, "string", numbers.text_to_double(col("x")), cases)


def test_json_parsing_requires_exactly_one_strict_value(spark):
    valid = [
        "{}",
        " [1] \n",
        "null",
        '"a"',
        "-0.5e3",
        json.dumps({"text": "x" * 100_000}),
    ]
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}]",
        "1,2",
        "{'a':1}",
        "NaN",
        "[1,]",
        "01",
        '{"a":',
        '"\t"',
    ]
    cases = [(text, True) for text in valid] + [(text, False) for text in invalid]
    assert_expression_results(
        spark, "string", json_values.is_json("x"), [*cases, ('{"a":1,"a":2}', True)]
    )
    assert_expression_results(
        spark, "string", json_values.parse_document("x").isNotNull(), cases
    )


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(-500, 1000).selectExpr(
        "id", "if(id < 0, 0, id % 400) AS key"
    )
    per_key_df = (
        skewed_df.filter("key < 300")
        .groupBy("key")
        .agg(F.max("id").alias("top"), salting.collect_salt_bitmask("id"))
    )
    joined_df = salting.salted_join(skewed_df, "id", per_key_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(per_key_df.drop("salts"), "key", "left")
    )


def test_intensity_check(spark):
    cases = [(value, None) for value in (150.0, 0.0, 1000.0, 250.5, nan)]
    cases += [
        (None, "missing"),
        (-10.0, "range"),
        (1000.1, "range"),
        (1500.0, "range"),
        (inf, "range"),
    ]
    assert_expression_results(spark, "double", checks.check_intensity("x"), cases)


def test_fuel_share_check(spark):
    cases = [(value, None) for value in (50.0, 0.0, 100.0, 25.7, nan)]
    cases += [(None, "type"), (-5.0, "range"), (150.0, "range")]
    assert_expression_results(spark, "double", checks.check_fuel_share("x"), cases)


def test_timestamp_check_accepts_any_non_null_timestamp(spark):
    cases = [
        (at_hour(0), None),
        (datetime(1900, 1, 1), None),
        (datetime(2999, 1, 1), None),
        (None, "missing"),
    ]
    assert_expression_results(spark, "timestamp", checks.check_timestamp("x"), cases)


def test_is_stale_requires_age_strictly_over_two_hours(spark):
    cases = [
        (at_hour(2), False),
        (at_hour(2) + timedelta(microseconds=1), True),
        (at_hour(-5), False),
    ]
    assert_expression_results(
        spark,
        "timestamp",
        checks.is_stale(lit(at_hour(0).replace(tzinfo=UTC)), "x"),
        cases,
    )
