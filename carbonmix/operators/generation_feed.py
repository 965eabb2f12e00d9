"""Parse the generation feed: `{"data": R}` or `{"data": [R]}`, where R is `{"generationmix": [{fuel, perc}]}`.

Each step adds columns to the polls and preserves every row. An invalid body is recorded as an error code on its
row and never fails the job.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from carbonmix.functions import json_layout as layout
from carbonmix.functions import json_values as json
from carbonmix.functions.expressions import any_of
from carbonmix.schemas import SHARE_COLUMN_BY_FUEL, SHARE_COLUMNS

_ENTRIES = "array<struct<fuel: variant, perc: variant>>"

# Sentinel for an entry whose name cannot be parsed. Real names are lowercased, so they cannot collide with it.
_UNREADABLE = "UNREADABLE"

# Fast-path pattern for a typical response: one record whose entries have a lowercase name and a numeric share.
_USUAL_RECORD = layout.object_pattern(
    {
        "generationmix": layout.array_pattern(
            layout.object_pattern({"fuel": '"[a-z ]*+"', "perc": layout.PLAIN_NUMBER})
        )
    },
    optional={"from": layout.PLAIN_STRING, "to": layout.PLAIN_STRING},
)
USUAL_BODY = layout.document_pattern(
    layout.object_pattern(
        {"data": f"(?:{_USUAL_RECORD}|{layout.wrap_in_brackets(_USUAL_RECORD)})"}
    )
)


def parse_generation(polls: DataFrame) -> DataFrame:
    """Parse the first record into the `entries` array, which is null if the record has no mix array.

    `generation_fault` is `fetch` if no body was fetched, `empty` if there is no data, and `malformed` for any
    other unexpected structure. It is null for a valid record, even if its mix is missing or empty.
    """
    return _parse_generation_unless(polls, lit(False))


def _parse_generation_unless(polls: DataFrame, is_known_valid: Column) -> DataFrame:
    body = _get_fetched_body()
    error_code = (
        when(is_known_valid | isnotnull("entries"), None)
        .when(isnull(body), "fetch")
        .when(~json.has_object_at("document", "$"), "malformed")
        .when(json.is_falsy(json.value_at("document", "$.data")), "empty")
        .when(isnull(_extract_record_field("", "struct<>")), "malformed")
        .when(
            ~to_json(_extract_record_field(".generationmix", "variant")).isin(
                "{}", '""'
            ),
            "malformed",
        )
    )
    document = when(
        isnotnull(body) & ~is_known_valid, json.parse_document("generation_body")
    )
    return (
        polls.withColumn("document", document)
        .withColumn("entries", _extract_record_field(".generationmix", _ENTRIES))
        .withColumn("generation_fault", error_code)
        .drop("document")
    )


def cast_entries() -> Column:
    """`entries` with each fuel as text and each share as a number; null where they are something else."""
    return transform(
        "entries",
        lambda entry: struct(
            json.as_text(entry["fuel"]).alias("fuel"),
            json.coerce_number(entry["perc"]).alias("perc"),
        ),
    )


def pivot_fuel_mix(polls: DataFrame) -> DataFrame:
    """Add `generation_fault` and the four shares. If any lookup fails, the poll is `malformed` and all are null.

    Bodies matching `USUAL_BODY` take a regex fast path; the rest are parsed as JSON. Both give the same result.
    """
    lookup_error = when(any_of(map(isnull, SHARE_COLUMNS)), "malformed")
    is_valid = isnull("generation_fault")
    is_fast_path = col("is_usual")
    numeric_shares = {
        share_col: when(is_fast_path, _extract_share_by_regex(fuel)).otherwise(
            json.coerce_number(col(share_col))
        )
        for fuel, share_col in SHARE_COLUMN_BY_FUEL.items()
    }
    flagged_polls = polls.withColumn(
        "is_usual", coalesce(_get_fetched_body().rlike(USUAL_BODY), lit(False))
    )
    parsed_polls = _parse_generation_unless(flagged_polls, is_fast_path)
    return (
        parsed_polls.withColumn(
            "names",
            coalesce(
                transform(
                    transform("entries", _extract_fuel_name), _normalize_fuel_name
                ),
                array(),
            ),
        )
        .withColumns(
            {
                share_col: lookup_fuel("entries", "names", fuel)
                for fuel, share_col in SHARE_COLUMN_BY_FUEL.items()
            }
        )
        .withColumns(numeric_shares)
        .withColumn("generation_fault", coalesce("generation_fault", lookup_error))
        .withColumns(
            {share_col: when(is_valid, col(share_col)) for share_col in SHARE_COLUMNS}
        )
        .drop("names", "entries", "is_usual")
    )


def lookup_fuel(entries_col: str, names_col: str, fuel: str) -> Column:
    """Return the `perc` of the first entry matching `fuel`, as a variant.

    The result is zero if no entry matches or the match has no `perc`, and null if an unparseable entry comes first.
    """
    fuel_position = array_position(names_col, fuel)
    unparseable_position = array_position(names_col, _UNREADABLE)
    perc = coalesce(get(entries_col, fuel_position - 1)["perc"], lit(0).cast("variant"))
    return when(
        (unparseable_position == 0) | fuel_position.between(1, unparseable_position),
        perc,
    )


def _get_fetched_body() -> Column:
    return when(isnull("generation_error"), col("generation_body"))


def _extract_share_by_regex(fuel: str) -> Column:
    perc_pattern = layout.member_after_pattern(fuel, "perc", f"({layout.PLAIN_NUMBER})")
    return coalesce(
        regexp_extract("generation_body", perc_pattern, 1).try_cast("double"), lit(0.0)
    )


def _extract_fuel_name(entry: Column) -> Column:
    """Return the raw fuel name, an empty string if it is missing, or null if it cannot be parsed."""
    return coalesce(
        json.as_text(entry["fuel"]), when(isnotnull(entry) & isnull(entry["fuel"]), "")
    )


def _normalize_fuel_name(name: Column) -> Column:
    # Avoid `lower`, which spends seconds loading Unicode tables on each executor. The stored fuel names are ASCII.
    lowercase_name = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return when(name.rlike("[A-Z]"), lowercase_name).otherwise(
        coalesce(name, lit(_UNREADABLE))
    )


def _extract_record_field(path: str, data_type: str) -> Column:
    return coalesce(
        *(
            json.value_at("document", record_path + path, data_type)
            for record_path in ("$.data[0]", "$.data")
        )
    )
