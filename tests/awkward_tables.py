"""Generate a full set of input tables with a high rate of edge cases. Response bodies and messages are synthetic.

The data is skewed, with a third of the rows in one area. Timestamps include ties and off-hour values, and span the
Unix epoch and series block boundaries. Values include nulls, non-finite, very large and boundary values. Rows and
keys are duplicated.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from carbonmix import schemas
from carbonmix.functions.series import BLOCK_HOURS
from tests.builders import make_arrow_table

_EPOCH = datetime(1970, 1, 1)
_EDGE_CASE_SHARES = [
    None,
    nan,
    inf,
    -inf,
    -0.1,
    -0.0,
    0.0,
    100.0,
    100.1,
    1e13,
    33.3,
    0.0000005,
    12.3456785,
]
_EDGE_CASE_INTENSITIES = [None, -1, 0, 1000, 1001, 2**31 - 1, -(2**31)]
_JSON_VALUES = [
    *(
        None,
        0,
        0.0,
        False,
        True,
        "",
        [],
        {},
        [1],
        {"value": 1},
        -10,
        1000,
        1000.4,
        250.5,
        251.5,
        2**31,
        1e300,
    ),
    *("150", " +150 ", "150.5", "n/a", "99999999999", 2147483647.4, -2147483648.5),
]
_MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>",
        '{"data":[{"from"',
        "[]",
        "7",
        '"text"',
        "null",
        "{}",
        '{"Data":[{}]}',
    ),
    *(
        '{"data":[{}]} trailing',
        '{"data":[{}]}]',
        "{'data':[{}]}",
        '{"data":[{}]},1',
        '{"data":[{}]}\n',
    ),
    *(
        json.dumps({"data": data})
        for data in (None, 0, 0.0, False, True, "", "x", 5, [], {}, [{}], [None], [[]])
    ),
    *(
        json.dumps({"data": [{key: value}]})
        for key in ("intensity", "generationmix")
        for value in _JSON_VALUES[:10]
    ),
    json.dumps(
        {"a.b": [[{'é"1': [1.5e-7, "x\\", None, True]}]], "": {"7": "1:2"}}, indent=2
    ),
]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    tables = {
        "areas": (schemas.AREAS_SCHEMA, _areas()),
        "polls": (schemas.POLLS_SCHEMA, _add_duplicates(rng, _generate_polls(rng))),
        "feed_responses": (
            schemas.FEED_RESPONSES_SCHEMA,
            _add_duplicates(rng, _generate_feed_responses(rng)),
        ),
        "staged_readings": (
            schemas.STAGED_READINGS_SCHEMA,
            _add_duplicates(rng, _generate_staged_readings(rng)),
        ),
        "telemetry": (schemas.TELEMETRY_SCHEMA, _generate_telemetry(rng)),
        "etl_runs": (schemas.ETL_RUNS_SCHEMA, _generate_etl_runs(rng)),
        "predictions": (schemas.PREDICTIONS, _generate_predictions(rng)),
        "feed_answers": (schemas.FEED_ANSWERS, []),
        "forecast_models": (schemas.FORECAST_MODELS, []),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), f"{output_dir}/{name}.parquet")


def _add_duplicates(rng, rows):
    return (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )


def _random_area_id(rng):
    return rng.choice([1, 1, 1, 2, 3, 4, 5, -6, 2**40])


def _random_timestamp(rng, hours=range(-40, 60)):
    offset = rng.choice([0, 0, 0, 1800e6, 1800e6, 1, 3600e6 - 1])
    return _EPOCH + timedelta(hours=rng.choice(hours), microseconds=offset)


def _maybe_edge_case(rng, typical, edge_cases, typical_prob=0.85):
    return typical if rng.random() < typical_prob else rng.choice(edge_cases)


def _random_shares(rng):
    return [
        _maybe_edge_case(rng, round(rng.uniform(0, 40), 1), _EDGE_CASE_SHARES, 0.93)
        for _ in range(4)
    ]


def _areas():
    zones = {
        1: "all",
        2: "unassigned",
        3: None,
        4: "Île",
        5: "île",
        8: "Île",
        9: "quiet",
    }
    monitored = {3: None, 9: False}
    urls = {area: f"https://feed.example/{area}" for area in zones} | {
        2: None,
        4: "nowhere",
    }
    return [
        (area, "name", zone, urls[area], monitored.get(area, True))
        for area, zone in zones.items()
    ]


def _random_iso_timestamp(rng):
    ts = _random_timestamp(rng, range(-40, 140))
    formats = [
        "%Y-%m-%d",
        "%Y-%m-%dT%H:%M",
        "%Y-%m-%dT%H:%M:%S.%fZ",
        "%Y-%m-%dT%H:%M+05:30",
        "%Y-%m-%dT%H:%M:%S-23:00",
    ]
    malformed = [
        None,
        5,
        "",
        "1970",
        "1970-02-30",
        "1970-01-01T24:00Z",
        "1970-01-01T10:60Z",
        "1970-01-01T10:00Z\n",
        [],
    ]
    return _maybe_edge_case(
        rng,
        ts.strftime(_maybe_edge_case(rng, "%Y-%m-%dT%H:%MZ", formats, 0.6)),
        malformed,
    )


def _random_intensity_body(rng):
    keys = _maybe_edge_case(rng, ["actual", "forecast"], [["actual"], ["forecast"], []])
    values = {
        key: _maybe_edge_case(rng, rng.randrange(500), _JSON_VALUES, 0.6)
        for key in keys
    }
    record = {
        "from": _random_iso_timestamp(rng),
        "to": _random_iso_timestamp(rng),
        "intensity": values,
    }
    return _maybe_edge_case(
        rng,
        json.dumps({"data": _maybe_edge_case(rng, [record], [[record, None], record])}),
        _MALFORMED_BODIES,
    )


def _random_generation_body(rng):
    edge_case_fuels = [
        "GAS",
        "Wind",
        " wind",
        "Marée",
        "MARÉE",
        "",
        "true",
        "7",
        "UNREADABLE",
    ]
    edge_case_percs = [
        None,
        True,
        False,
        "50",
        " 5e1 ",
        "NaN",
        "-Infinity",
        "1d",
        "0x10",
        "",
        "5,5",
        [],
        -1,
        100,
        101,
    ]
    entries = [
        {
            "fuel": _maybe_edge_case(rng, fuel, edge_case_fuels),
            "perc": _maybe_edge_case(
                rng, rng.randrange(400) / 10, edge_case_percs, 0.93
            ),
        }
        for fuel in (*schemas.FUELS, "coal", "coal")
    ]
    malformed_entries = [
        None,
        7,
        "gas",
        [],
        {},
        {"fuel": None},
        {"fuel": 7},
        {"fuel": True},
        {"fuel": "gas"},
    ]
    entries += _maybe_edge_case(rng, [], [[entry] for entry in malformed_entries])
    rng.shuffle(entries)
    record = {"generationmix": entries}
    return _maybe_edge_case(
        rng,
        json.dumps({"data": rng.choice([record, [record], [record, 1]])}),
        _MALFORMED_BODIES,
    )


def _generate_polls(rng):
    return [
        (
            id_,
            _random_area_id(rng),
            _random_timestamp(rng),
            _random_intensity_body(rng),
            _random_generation_body(rng),
        )
        + tuple(
            _maybe_edge_case(rng, None, ["", "timed out"], 0.97) for _ in schemas.FEEDS
        )
        for id_ in range(-100, 2400)
    ]


def _generate_feed_responses(rng):
    rows = []
    for id_ in range(2000):
        feed = _maybe_edge_case(rng, rng.choice(schemas.FEEDS), ["Intensity", ""], 0.95)
        body = (
            _random_generation_body(rng)
            if feed == "generation"
            else _random_intensity_body(rng)
        )
        status = _maybe_edge_case(
            rng, 200, [None, -1, 399, 400, 404, 429, 499, 500, 999], 0.5
        )
        elapsed = _maybe_edge_case(rng, rng.randrange(5000), [None, 2**31 - 1])
        rows.append(
            (
                id_,
                rng.randrange(70),
                _random_area_id(rng),
                feed,
                _random_timestamp(rng, range(-30, 30, 9)),
                status,
                elapsed,
                body,
            )
        )
    return rows


def _generate_staged_readings(rng):
    edge_cases = [
        None,
        nan,
        inf,
        -0.4,
        0.0,
        1000.0,
        1000.4,
        250.5,
        251.5,
        2147483647.4,
        2147483647.5,
        -2147483648.5,
    ]
    return [
        (
            id_,
            _random_area_id(rng),
            _random_timestamp(rng),
            _maybe_edge_case(rng, _random_timestamp(rng, range(20, 140)), [None], 0.95),
        )
        + (
            _maybe_edge_case(rng, rng.randrange(1000) / 2, edge_cases, 0.7),
            *_random_shares(rng),
        )
        for id_ in range(1200)
    ]


def _generate_telemetry(rng):
    spans = [
        range(-130, 100),
        range(BLOCK_HOURS - 30, BLOCK_HOURS + 30),
        range(3 * BLOCK_HOURS, 3 * BLOCK_HOURS + 30),
    ]
    rows = [
        (7, None, 5, *_random_shares(rng)),
        (8, _random_timestamp(rng), 5000, *_random_shares(rng)),
    ]
    for area, n_spans in {1: 3, 2: 3, 3: 2, 4: 1, 5: 1, -6: 3}.items():
        values = None
        for hour in (
            hour for span in spans[:n_spans] for hour in span if rng.random() < 0.85
        ):
            if values is None or rng.random() < 0.6:
                values = (
                    _maybe_edge_case(
                        rng, rng.randrange(150, 250), _EDGE_CASE_INTENSITIES, 0.92
                    ),
                    *_random_shares(rng),
                )
            rows.append(
                (
                    area,
                    _maybe_edge_case(rng, _random_timestamp(rng, [hour]), [None], 0.98),
                    *values,
                )
            )
    rows += [
        (1, _random_timestamp(rng, range(3)), rng.randrange(2000), *_random_shares(rng))
        for _ in range(400)
    ]
    return [
        (id_, *row)
        for id_, row in zip(rng.sample(range(-500, 5000), len(rows)), rows, strict=True)
    ]


def _generate_etl_runs(rng):
    statuses = [*schemas.STATUSES, "failure", "failure", "FAILURE", None]
    messages = [
        None,
        None,
        "",
        "\nsecond line",
        "HTTP 503 at 10.0.0.1",
        "HTTP 429 at 10.0.0.22",
        "٣ é\r\n1",
        "a  B",
    ]
    hours = [
        *range(-30, 30),
        *range(100, 110),
        *range(BLOCK_HOURS - 5, BLOCK_HOURS + 5),
    ]
    rows = [
        (
            id_,
            _random_area_id(rng),
            _maybe_edge_case(rng, _random_timestamp(rng, hours), [None], 0.97),
            rng.choice(statuses),
        )
        + (
            rng.choice([None, 0, 1, 2**31 - 1]),
            rng.choice([None, id_, 2**31 - 1]),
            rng.choice(messages),
        )
        for id_ in range(1500)
    ]
    return rows + [(-id_, 9, _EPOCH, "failure") for id_ in range(1, 700)]


def _generate_predictions(rng):
    rows = []
    for id_ in range(6000):
        origin = _random_timestamp(rng, [-3, -2, 30, 3 * BLOCK_HOURS + 20]).replace(
            minute=0, second=0, microsecond=0
        )
        horizon = rng.randrange(-1, 9)
        target = origin + timedelta(
            hours=horizon, minutes=_maybe_edge_case(rng, 0, [30])
        )
        metric = _maybe_edge_case(
            rng, "overall_intensity", [*schemas.SHARE_COLUMNS, "Overall_Intensity"], 0.6
        )
        value = _maybe_edge_case(
            rng, rng.randrange(-2, 30) * 10.0, [None, nan, inf, -inf]
        )
        rows.append(
            (
                id_,
                _random_area_id(rng),
                metric,
                rng.choice(["a", "B", "é"]),
                origin,
                target,
                horizon,
                value,
            )
        )
    return rows
