"""Helpers for comparing results, ignoring row order, time zone metadata and floating-point error."""

import inspect
import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa

TABLES = (
    *("areas", "polls", "feed_responses", "feed_answers", "staged_readings"),
    *("telemetry", "etl_runs", "predictions", "forecast_models"),
)


def discover_queries(*modules):
    """Return the public query functions in `modules`, identified by their `data_dir` parameter."""
    functions = (
        member
        for module in modules
        for _, member in inspect.getmembers(module, inspect.isfunction)
    )
    return [
        f
        for f in functions
        if "data_dir" in inspect.signature(f).parameters
        and not f.__name__.startswith("_")
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, converting timestamps to naive UTC."""
    table = _to_arrow(df.select(list(columns)) if columns else df)
    values = (
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*values, strict=True), key=_sort_key)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert expected, "the tables give this comparison nothing to compare"
    assert df.schema.names == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def _to_arrow(df):
    return df if isinstance(df, pa.Table) else df.toArrow()


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row):
    """Sort by non-float columns first, so floating-point error cannot change the row order."""
    exact_keys = [
        (
            (0, 0)
            if value is None or isinstance(value, float)
            else (1, _to_sortable(value))
        )
        for value in row
    ]
    return exact_keys, [
        repr(round(value, 6)) if isinstance(value, float) else "" for value in row
    ]


def _to_sortable(value):
    return repr(value) if isinstance(value, list | dict) else value
