"""Tests for poll decoding and validation. Response bodies are synthetic, and many are deliberately malformed."""

import json
from math import nan

from carbonmix.functions.json_values import is_json
from carbonmix.operators import feed_audit
from carbonmix.operators import polls as decoded
from carbonmix.operators.quality import with_validation_results
from carbonmix.schemas import SHARE_COLUMNS
from tests.builders import (
    SHARE_VALUES,
    at_hour,
    generation_body,
    intensity_body,
    make_mix_entries,
    poll,
    polls,
)
from tests.compare import assert_same_rows, collect_sorted_rows

NULL_SHARES = (None,) * 4


def assert_decodes(spark, operator, columns, cases):
    """Decode one poll per case, using its body for both feeds, and assert that `columns` hold the expected values."""
    polls_df = polls(
        spark, *((n, 1, at_hour(15.1), body, body) for n, body in enumerate(cases))
    )
    expected = [(n, *values) for n, values in enumerate(cases.values())]
    assert_same_rows(
        collect_sorted_rows(operator(polls_df), "poll_id", *columns), expected
    )


def test_classifies_intensity_errors(spark):
    cases = {
        None: ("fetch",),
        '{"data":[{}]}': (None,),
        '{"data":[{"intensity":{}},7]}': (None,),
    }
    cases |= {
        json.dumps({"data": falsy_value}): ("empty",)
        for falsy_value in (None, [], {}, 0, False, "")
    }
    cases |= {"{}": ("empty",), '{"Data":[{}]}': ("empty",)}
    malformed = [
        "",
        "<html>",
        "[]",
        '{"data":{"a":1}}',
        '{"data":[null]}',
        '{"data":[{"intensity":null}]}',
    ]
    cases |= {
        body: ("malformed",)
        for body in [*malformed, intensity_body(1) + "x", intensity_body(1)[:-1]]
    }
    assert_decodes(spark, decoded.intensity_values, ["error"], cases)


def test_falsy_actual_falls_back_to_forecast(spark):
    cases = {
        intensity_body(1, 180, 120): ("actual", "number", 180.0, None),
        intensity_body(1, None, 120): ("forecast", "number", 120.0, None),
        intensity_body(1, 0, 120): ("forecast", "number", 120.0, None),
        intensity_body(1, 0, None): ("forecast", "null", None, None),
        intensity_body(1, [], 0): ("forecast", "number", 0.0, None),
        intensity_body(1, "", False): ("forecast", "boolean", 0.0, None),
        intensity_body(1, "0", 120): ("actual", "string", None, "0"),
        intensity_body(1, [0], 120): ("actual", "container", None, None),
    }
    columns = ["taken_from", "value_type", "value_number", "value_text"]
    assert_decodes(spark, decoded.intensity_values, columns, cases)


def test_hour_ts_uses_payload_local_time_with_fetch_time_fallback(spark):
    cases = {
        intensity_body("2025-03-08T14:30Z"): (at_hour(14), at_hour(14)),
        intensity_body("2025-03-08T14:30+01:00"): (at_hour(14), at_hour(13)),
        intensity_body("invalid"): (at_hour(15), at_hour(15)),
        intensity_body(["2025-03-08"]): (at_hour(15), at_hour(15)),
    }
    assert_decodes(spark, decoded.time_windows, ["hour_ts", "true_hour_ts"], cases)


def test_fuel_lookup(spark):
    gas, *other_fuels = make_mix_entries()
    cases = {
        generation_body(): (None, *SHARE_VALUES),
        json.dumps({"data": [{"generationmix": make_mix_entries()}, None]}): (
            None,
            *SHARE_VALUES,
        ),
        generation_body([gas | {"fuel": "GAS"}, gas | {"perc": 1}, *other_fuels]): (
            None,
            *SHARE_VALUES,
        ),
        generation_body([gas | {"fuel": " gas"}, *other_fuels]): (
            None,
            0.0,
            *SHARE_VALUES[1:],
        ),
        generation_body([{}, {"fuel": "gas"}, *other_fuels]): (
            None,
            0.0,
            *SHARE_VALUES[1:],
        ),
        generation_body(gas=" 50 ", nuclear="NaN", wind=True): (
            None,
            50.0,
            nan,
            1.0,
            5.2,
        ),
        generation_body(coal=None): (None, *SHARE_VALUES),
        generation_body([]): (None, 0.0, 0.0, 0.0, 0.0),
        '{"data":[{}]}': (None, 0.0, 0.0, 0.0, 0.0),
        '{"data":{}}': ("empty", *NULL_SHARES),
        '{"data":{"generationmix":null}}': ("malformed", *NULL_SHARES),
        generation_body(gas=None): ("malformed", *NULL_SHARES),
        generation_body(solar="x"): ("malformed", *NULL_SHARES),
    }
    assert_decodes(spark, decoded.fuel_mixes, ["error", *SHARE_COLUMNS], cases)


def test_malformed_entry_is_ignored_only_after_all_fuels_are_found(spark):
    cases = {
        generation_body([{"fuel": None}, *make_mix_entries()]): ("malformed",),
        generation_body([*make_mix_entries(), {"fuel": None}]): (None,),
        generation_body([*make_mix_entries()[:3], 7]): ("malformed",),
    }
    assert_decodes(spark, decoded.fuel_mixes, ["error"], cases)


def test_validation_lists_all_violations_in_order(spark):
    polls_df = polls(
        spark,
        poll(1, 19),
        poll(2, 1, "150", gas=150, solar=-1),
        poll(3, 19, -50),
        poll(4, 19, None, wind="NaN"),
        poll(5, 19, True, gas=100, wind=100),
        poll(6, 19, gas=None),
    )
    assert collect_sorted_rows(
        with_validation_results(decoded.decode_feeds(polls_df)),
        "poll_id",
        "violations",
        "is_valid",
        "is_stale",
    ) == [
        (1, "", True, False),
        (2, "intensity:type,gas:range,solar:range", False, True),
        (3, "intensity:range", False, False),
        (4, "intensity:missing", False, False),
        (5, "", True, False),
        (6, None, None, None),
    ]


def test_schema_drift_detection_fully_scans_deeply_nested_and_long_bodies(spark):
    nested_body = '{"a":' * 1500 + "1" + "}" * 1500
    long_body = json.dumps([{"text": '\\"' * 20_000}] + [1] * 20_000 + [{"last": None}])
    drift_df = feed_audit.detect_payload_schema_drift(
        polls(spark, (1, 1, at_hour(0), nested_body, long_body))
    )
    path_types = set(collect_sorted_rows(drift_df, "json_path", "json_type"))
    assert {
        ("$" + ".a" * 1500, "number"),
        ("$[].text", "string"),
        ("$[]", "number"),
        ("$[].last", "null"),
    } <= path_types
    assert len(path_types) == 1501 + 5


def test_fields_exceeding_parser_limits_do_not_fail_polls_or_mask_syntax_errors(spark):
    cases = {
        '"x":' + '[{"a":"]",\n"b":' * 750 + "1" + "},2]" * 750: None,
        '"x":-' + "7" * 1100 + ".5e3": None,
        '"' + "k" * 50_001 + '" :1': None,
        '"x":' + "[" * 1500 + "1," + "]" * 1500: "malformed",
        '"x":' + "[" * 1500 + "}" + "]" * 1499: "malformed",
        '"x":' + "[" * 1500 + "]" * 1499: "malformed",
        '"x":0' + "7" * 1100: "malformed",
        '"\\q' + "k" * 50_001 + '":1': "malformed",
        '"x":"' + "a" * 999_998 + "\\u00e9" + "a" * 19_100_000 + '"': None,
        '"x":"' + "a" * 20_000_001 + '\\q"': "malformed",
    }
    rows = [
        (n, 1, at_hour(0), f"{{{extra_field},{intensity_body(0, 42)[1:]}")
        for n, extra_field in enumerate(cases)
    ]
    values = collect_sorted_rows(
        decoded.intensity_values(polls(spark, *rows)),
        "poll_id",
        "error",
        "value_number",
    )
    assert values == [
        (n, error, None if error else 42) for n, error in enumerate(cases.values())
    ]
    is_json_results = collect_sorted_rows(
        polls(spark, *rows).select(
            "poll_id", is_json("intensity_body").alias("is_json")
        )
    )
    assert is_json_results == [
        (n, error is None) for n, error in enumerate(cases.values())
    ]
