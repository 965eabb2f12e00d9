"""Decodes the intensity feed: `{"data": [{"from": …, "to": …, "intensity": {"actual": …, "forecast": …}}]}`.

Each step adds columns to the polls and keeps every row. A bad body becomes a fault on its row and never stops
the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from carbonmix.functions import json_layout as layout
from carbonmix.functions import json_values as json
from carbonmix.functions.clock import floor_hour, parse_instant, parse_wall_clock_hour

_RECORD = "struct<from: variant, to: variant, intensity: variant>"
_VALUES = "struct<actual: variant, forecast: variant>"

# Fast-path pattern for a typical response: one record with both timestamps and integer or null values.
_WHOLE_OR_NULL = "(?:0|[1-9][0-9]{0,8}+|null)"
_USUAL_VALUES = layout.object_pattern(
    {"forecast": _WHOLE_OR_NULL, "actual": _WHOLE_OR_NULL}
)
_USUAL_RECORD = layout.object_pattern(
    {"from": layout.PLAIN_STRING, "to": layout.PLAIN_STRING, "intensity": _USUAL_VALUES}
)
USUAL_BODY = layout.document_pattern(
    layout.object_pattern({"data": layout.wrap_in_brackets(_USUAL_RECORD)})
)


def parse_intensity(polls: DataFrame) -> DataFrame:
    """Parse the first record into `from_text`, `to_text` and the variant columns `actual` and `forecast`.

    `intensity_fault` is `fetch` if no body was fetched, `empty` if there is no data, and `malformed` for any
    other unexpected structure. It is null for a valid record. Later records are ignored.

    Bodies matching `USUAL_BODY` take a regex fast path; the rest are parsed as JSON. Both give the same result.
    """
    body = when(isnull("intensity_error"), col("intensity_body"))
    record = col("record")
    is_fast_path = col("is_usual")
    error_code = (
        when(isnull(body), "fetch")
        .when(is_fast_path | isnotnull("values"), None)
        .when(~json.has_object_at("document", "$"), "malformed")
        .when(json.is_falsy(json.value_at("document", "$.data")), "empty")
        .when(isnull(record) | isnotnull(record["intensity"]), "malformed")
    )

    def extract_timestamp_text(key: str) -> Column:
        return when(is_fast_path, _extract_field_by_regex(key, '"([^"]*+)"')).otherwise(
            json.as_text(record[key])
        )

    def extract_value(key: str) -> Column:
        number = (
            nullif(_extract_field_by_regex(key, "([0-9]++)"), lit(""))
            .try_cast("bigint")
            .cast("variant")
        )
        return when(is_fast_path, coalesce(number, json.json_null())).otherwise(
            col("values")[key]
        )

    return (
        polls.withColumn("is_usual", coalesce(body.rlike(USUAL_BODY), lit(False)))
        .withColumn(
            "document",
            when(
                isnotnull(body) & ~is_fast_path, json.parse_document("intensity_body")
            ),
        )
        .withColumn("record", json.value_at("document", "$.data[0]", _RECORD))
        .withColumn("values", record["intensity"].try_cast(_VALUES))
        .select(
            *polls.columns,
            error_code.alias("intensity_fault"),
            extract_timestamp_text("from").alias("from_text"),
            extract_timestamp_text("to").alias("to_text"),
            extract_value("actual").alias("actual"),
            extract_value("forecast").alias("forecast"),
        )
    )


def cast_intensity_values() -> list[Column]:
    """Cast the parsed `actual` and `forecast` to doubles. Strings, booleans and other non-numbers become null."""
    values = {name: col(name) for name in ("actual", "forecast")}
    return [
        when(json.type_of(v) == "number", json.as_number(v)).alias(name)
        for name, v in values.items()
    ]


def resolve_intensity(parsed_polls: DataFrame) -> DataFrame:
    """Select the actual value, falling back to the forecast if it is missing, zero or otherwise falsy.

    Adds `taken_from`, the JSON `value_type`, and the value as `value_number` or `value_text`.
    """
    is_parsed = isnull("intensity_fault")
    source = when(json.is_falsy(col("actual")), "forecast").otherwise("actual")
    taken_from = col("taken_from")
    value = col("value")
    selected_value = when(taken_from == "actual", col("actual")).when(
        taken_from == "forecast", col("forecast")
    )
    text = col("value_text")
    number = col("value_number")
    return (
        parsed_polls.withColumn("taken_from", when(is_parsed, source))
        .withColumn("value", selected_value)
        .withColumn("value_text", json.as_text(value))
        .withColumn("value_number", json.as_number(value, text))
        .withColumn("value_type", when(is_parsed, json.type_of(value, text, number)))
        .drop("value")
    )


def parse_window(parsed_polls: DataFrame) -> DataFrame:
    """Add the `from_ts` and `to_ts` timestamps, applying UTC offsets. Unparseable values become null."""
    return parsed_polls.withColumns(
        {"from_ts": parse_instant("from_text"), "to_ts": parse_instant("to_text")}
    )


def align_hour(
    parsed_polls: DataFrame, convert_offset: bool = False, name: str = "hour_ts"
) -> DataFrame:
    """Add each poll's hour bucket, falling back to the fetch hour if `from` cannot be parsed.

    By default the offset is ignored and the wall-clock time is treated as UTC, so `14:30+01:00` maps to 14:00.
    With `convert_offset` it is converted to UTC and maps to 13:00.
    """
    hour = (
        floor_hour(parse_instant("from_text"))
        if convert_offset
        else parse_wall_clock_hour("from_text")
    )
    return parsed_polls.withColumn(name, coalesce(hour, floor_hour("fetched_at")))


def _extract_field_by_regex(key: str, value: str) -> Column:
    return regexp_extract("intensity_body", layout.member_pattern(key, value), 1)
