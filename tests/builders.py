"""Builders for small test DataFrames. All feed bodies and URLs are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbonmix import schemas

START = datetime(2025, 3, 8)
FUEL_MIX = {"gas": 45.5, "nuclear": 20.0, "wind": 25.3, "solar": 5.2}
SHARE_VALUES = tuple(FUEL_MIX.values())


def at_hour(hours):
    """Return the naive UTC datetime `hours` after `START`. DST starts in the test session time zone around hour 30."""
    return None if hours is None else START + timedelta(hours=hours)


def make_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and tuples, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        dict(zip(arrow_schema.names, map(_to_utc_aware, row), strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def telemetry(spark, *rows):
    """Build telemetry from (id, area, hour, intensity[, four shares]) tuples."""
    records = [
        (id_, area, at_hour(hour), value, *(shares or SHARE_VALUES))
        for id_, area, hour, value, *shares in rows
    ]
    return frame(spark, schemas.TELEMETRY_SCHEMA, records)


def make_telemetry_series(spark, values, area=1):
    """Build telemetry for one area from a mapping of hour to intensity."""
    return telemetry(
        spark,
        *((id_, area, hour, value) for id_, (hour, value) in enumerate(values.items())),
    )


def predictions(spark, *rows):
    """Build intensity forecasts for area 1 from (id, model, origin hour, target hour, value) tuples."""
    records = [
        (
            id_,
            1,
            "overall_intensity",
            model,
            at_hour(origin),
            at_hour(target),
            int(target - origin),
            value,
        )
        for id_, model, origin, target, value in rows
    ]
    return frame(spark, schemas.PREDICTIONS, records)


def runs(spark, *rows):
    """Build a run log from (id, area, hour, status[, rows inserted, milliseconds, message]) tuples."""
    return frame(
        spark,
        schemas.ETL_RUNS_SCHEMA,
        [(id_, area, at_hour(hour), *rest) for id_, area, hour, *rest in rows],
    )


def responses(spark, *rows):
    """Build HTTP attempts for area 1 from (poll id, feed, hour, status[, milliseconds, body, transport error])."""
    records = [
        (id_, poll_id, 1, feed, at_hour(hour), *rest)
        for id_, (poll_id, feed, hour, *rest) in enumerate(rows)
    ]
    return frame(spark, schemas.FEED_RESPONSES_SCHEMA, records)


def intensity_body(start, actual=180, forecast=None):
    """Build an intensity response body. `start` is an hour offset for `at_hour`, or a JSON value used unchanged."""
    if isinstance(start, int | float):
        start = f"{at_hour(start):%Y-%m-%dT%H:%MZ}"
    return json.dumps(
        {
            "data": [
                {"from": start, "intensity": {"actual": actual, "forecast": forecast}}
            ]
        }
    )


def make_mix_entries(**overrides):
    return [
        {"fuel": fuel, "perc": perc} for fuel, perc in (FUEL_MIX | overrides).items()
    ]


def generation_body(entries=None, **overrides):
    return json.dumps(
        {
            "data": {
                "generationmix": (
                    make_mix_entries(**overrides) if entries is None else entries
                )
            }
        }
    )


def poll(poll_id, hour, value=180, area=1, fetched=None, **overrides):
    """Build a row for `polls`. By default, fetch times fall late on the first day and increase with `poll_id`."""
    fetched_at = at_hour(20 + poll_id / 1000 if fetched is None else fetched)
    return (
        poll_id,
        area,
        fetched_at,
        intensity_body(hour, value),
        generation_body(**overrides),
    )


def polls(spark, *rows):
    return frame(spark, schemas.POLLS_SCHEMA, rows)


def _to_utc_aware(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
