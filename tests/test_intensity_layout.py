"""Tests that the intensity feed's regex fast path matches the JSON parser on synthetic and corrupted bodies."""

import json
import random

from pyspark.sql.functions import col

from carbonmix.operators import intensity_feed
from carbonmix.operators.polls import intensity_records, intensity_values
from tests.builders import at_hour, polls
from tests.test_json_layout import NEVER_MATCH_PATTERN, apply_random_edit


def random_body(rng):
    times = {
        key: rng.choice(["2025-03-08T01:00Z", "to", "actual", ":5", "é}]", ""])
        for key in ("from", "to")
    }
    values = {
        key: rng.choice([None, 0, 1, rng.randrange(10 ** rng.randint(1, 9))])
        for key in ("forecast", "actual")
    }
    format_options = rng.choice([{"separators": (",", ":")}, {}, {"indent": "\t"}])
    return json.dumps(
        {"data": [times | {"intensity": values}]}, ensure_ascii=False, **format_options
    )


def test_fast_path_matches_json_parser_on_standard_and_corrupted_bodies(
    spark, monkeypatch
):
    def collect_decoded_rows():
        return [
            sorted(map(repr, decode(polls_df).collect()))
            for decode in (intensity_records, intensity_values)
        ]

    rng = random.Random(0)
    standard_bodies = [random_body(rng) for _ in range(500)]
    bodies = standard_bodies + [
        apply_random_edit(body, rng) for body in standard_bodies * 8
    ]
    polls_df = polls(
        spark,
        *(
            (n, 1, at_hour(1), body, None, None if n % 50 else "timeout")
            for n, body in enumerate(bodies)
        )
    )
    matched_df = polls_df.filter(col("intensity_body").rlike(intensity_feed.USUAL_BODY))
    assert matched_df.filter(col("poll_id") < len(standard_bodies)).count() == len(
        standard_bodies
    )
    fast_path_rows = collect_decoded_rows()
    monkeypatch.setattr(intensity_feed, "USUAL_BODY", NEVER_MATCH_PATTERN)
    assert fast_path_rows == collect_decoded_rows()
