"""Strict parsing of schemaless JSON using Spark's variant type.

Variants preserve distinctions that a fixed schema would lose: `150` versus `"150"`, and an explicit null versus a
missing key. A missing key is always a SQL null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    equal_null,
    expr,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    octet_length,
    parse_json,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from carbonmix.functions.expressions import evaluate_once
from carbonmix.functions.json_limits import MIN_REJECTED_LENGTH, fit_parser_limits_sql
from carbonmix.functions.numbers import text_to_double

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Falsy JSON values, as Spark serializes them.
_FALSY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def is_json(column: str) -> Column:
    """Return whether the column contains exactly one valid JSON value. Never null."""
    return _parse_with_checksum(
        column,
        "array<string>",
        lambda text: from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
        lambda elements: equal_null(get(elements, 1), xxhash64(column).cast("string")),
    )


def parse_document(column: str) -> Column:
    """Parse the column for use with `value_at`. Return null unless it contains exactly one valid JSON value."""
    return _parse_with_checksum(
        column,
        "variant",
        try_parse_json,
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == xxhash64(column), parsed
        ),
    )


def _parse_with_checksum(
    column: str,
    data_type: str,
    parse: Callable[[Column], Column],
    finish: Callable[[Column], Column],
) -> Column:
    """Return `finish(parse("[<text>,<hash of text>]"))`, retrying only if a parser limit may have been exceeded.

    Spark's parsers stop after the first value and ignore trailing content. The hash is the second element
    only if the text was exactly one value.
    """
    original_json = expr(f"concat('[', {column}, ',', xxhash64({column}), ']')")
    rewritten_json = expr(
        f"concat('[', {fit_parser_limits_sql(column, f'xxhash64({column})')}, ']')"
    )

    def try_parse(parsed: Column, is_retry: Column) -> Column:
        should_parse = isnull(parsed) & (
            ~is_retry | (octet_length(column) >= MIN_REJECTED_LENGTH)
        )
        return when(
            should_parse, parse(when(is_retry, rewritten_json).otherwise(original_json))
        ).otherwise(parsed)

    return aggregate(
        expr("array(false, true)"), lit(None).cast(data_type), try_parse, finish
    )


def value_at(document: Column | str, path: str, data_type: str = "variant") -> Column:
    """Return the value at a path such as `$.data[0]`, or null if it is missing or cannot be cast to `data_type`."""
    return try_variant_get(document, path.replace("$", "$[0]", 1), data_type)


def has_object_at(document: Column | str, path: str) -> Column:
    """Return whether the value at `path` is a JSON object."""
    return isnotnull(value_at(document, path, "struct<>"))


def json_null() -> Column:
    """Return the JSON value `null` as a variant."""
    return parse_json(lit("null"))


def is_falsy(value: Column) -> Column:
    """Return whether a value is missing, null, false, zero or empty."""
    return isnull(value) | to_json(value).isin(*_FALSY_VALUES)


def type_of(
    value: Column, text: Column | None = None, number: Column | None = None
) -> Column:
    """Return the value's type: `null` (also when missing), `string`, `boolean`, `container` or `number`.

    Variant access is slow, so pass the results of `as_text` and `as_number` if they already exist as columns.
    """
    text = as_text(value) if text is None else text
    number = as_number(value) if number is None else number
    return (
        when(isnull(value) | is_variant_null(value), "null")
        .when(isnotnull(text), "string")
        .when(isnull(number), "container")
        .when(number.isin(0, 1) & to_json(value).isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Return the content of a JSON string, or null for other types, since only strings can be cast to binary."""
    return try_variant_get(value, "$", "binary").cast("string")


def as_number(value: Column, text: Column | None = None) -> Column:
    """Return a JSON number as a double, 1 or 0 for a boolean, or null for other types. See `type_of` for `text`."""
    return when(
        isnull(as_text(value) if text is None else text),
        try_variant_get(value, "$", "double"),
    )


def coerce_number(value: Column) -> Column:
    """Like `as_number`, but also parse numeric strings."""
    parsed_number = evaluate_once(as_text(value), text_to_double)
    return when(_is_text(value), parsed_number).otherwise(
        try_variant_get(value, "$", "double")
    )


def _is_text(value: Column) -> Column:
    return isnotnull(as_text(value))
