"""Tests that the generation feed's regex fast path matches the JSON parser on synthetic and corrupted bodies."""

import json
import random

from pyspark.sql.functions import col, when

from carbonmix.operators import generation_feed
from carbonmix.operators.polls import fuel_mixes
from tests.builders import at_hour, generation_body, make_mix_entries, polls

NEVER_MATCH_PATTERN = r"\A(?!)"


def make_polls_with_bodies(spark, bodies):
    return polls(
        spark, *((n, 1, at_hour(1), None, body) for n, body in enumerate(bodies))
    )


def count_fast_path_rows(polls_df):
    return polls_df.filter(
        col("generation_body").rlike(generation_feed.USUAL_BODY)
    ).count()


def assert_matches_json_parser(polls_df, monkeypatch):
    """Assert that disabling the fast path gives the same rows, using `repr` to compare doubles exactly."""
    fast_path_rows = sorted(map(repr, fuel_mixes(polls_df).collect()))
    monkeypatch.setattr(generation_feed, "USUAL_BODY", NEVER_MATCH_PATTERN)
    assert fast_path_rows == sorted(map(repr, fuel_mixes(polls_df).collect()))


def random_body(rng):
    fuels = rng.choices(
        ["gas", "nuclear", "wind", "solar", "biogas", "gas ", ""], k=rng.randint(1, 6)
    )
    entries = [
        {
            "fuel": fuel,
            "perc": round(10 ** rng.uniform(-3, 6), rng.choice([None, 1, 9])),
        }
        for fuel in fuels
    ]
    times = {
        key: rng.choice(["2025-03-08T01:00Z", "gas", "é}]"])
        for key in ("from", "to")
        if rng.random() < 0.7
    }
    record = times | {"generationmix": entries}
    format_options = rng.choice([{"separators": (",", ":")}, {}, {"indent": "\t"}])
    return json.dumps(
        {"data": rng.choice([record, [record]])}, ensure_ascii=False, **format_options
    )


def apply_random_edit(body, rng):
    position = rng.randint(0, len(body))
    return (
        body[:position]
        + rng.choice(["", *'{}[],:"\\ \n\x0b\x000-.eG'])
        + body[position + rng.randint(0, 1) :]
    )


def test_fast_path_matches_json_parser_on_standard_and_corrupted_bodies(
    spark, monkeypatch
):
    rng = random.Random(0)
    standard_bodies = [random_body(rng) for _ in range(1000)]
    assert count_fast_path_rows(make_polls_with_bodies(spark, standard_bodies)) == len(
        standard_bodies
    )
    assert_matches_json_parser(
        make_polls_with_bodies(
            spark,
            standard_bodies
            + [apply_random_edit(body, rng) for body in standard_bodies * 8],
        ),
        monkeypatch,
    )


def test_non_standard_bodies_fall_back_to_json_parser(spark, monkeypatch):
    gas, wind = ([{"fuel": fuel, "perc": 7}] for fuel in ("gas", "wind"))
    bodies = [
        json.dumps({"data": [{"generationmix": wind}, {"generationmix": gas}]}),
        json.dumps({"data": {"from": json.dumps(gas), "generationmix": wind}}),
        json.dumps({"data": {"earlier": gas, "generationmix": wind}}),
        generation_body([{"fuel": "GAS", "perc": 1}, *gas]),
        generation_body(gas).replace("gas", "\\u0067as"),
        generation_body(gas).replace("7", "-0.0"),
        generation_body(gas) * 2,
    ]
    assert count_fast_path_rows(make_polls_with_bodies(spark, bodies)) == 0
    assert_matches_json_parser(make_polls_with_bodies(spark, bodies), monkeypatch)


def test_fast_path_handles_large_mix_arrays_and_failed_fetches(spark, monkeypatch):
    polls_df = make_polls_with_bodies(
        spark,
        [
            generation_body(
                [{"fuel": "coal", "perc": 0.5}] * 100_000 + make_mix_entries()
            )
        ]
        * 2,
    )
    polls_df = polls_df.withColumn(
        "generation_error", when(col("poll_id") == 1, "timeout")
    )
    assert count_fast_path_rows(polls_df) == 2
    assert_matches_json_parser(polls_df, monkeypatch)
