"""Tests for fetching feeds over a mocked network. All URLs and responses are synthetic."""

import io
import json
import threading
import urllib.error
import urllib.request
import urllib.response
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonmix import schemas
from carbonmix.jobs.ingest import load_live_feeds
from carbonmix.sources import landing
from carbonmix.sources.http import (
    FeedClient,
    group_recorded_responses,
    http_get,
    is_valid_json,
)
from carbonmix.sources.rate_limit import HostRateLimit, RateLimiter
from tests.builders import at_hour, frame, generation_body, intensity_body
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    ("answers", "waits"),
    [
        ([(200, '{"data":[]}')], []),
        ([(200, "NaN"), (200, "{}")], [2]),
        ([TimeoutError(), (503, "{}"), (200, "{}")], [2, 4]),
        ([(404, ""), (200, ""), (200, "<html>")], [2, 4]),
        ([(200, '{"a":[' * 50_000 + "]}" * 49_999)] * 3, [2, 4]),
        ([(200, '{"a":[' * 50_000 + "]}" * 50_000)], []),
    ],
)
def test_request_is_attempted_up_to_three_times_with_exponential_backoff(
    answers, waits
):
    pending_responses, sleep_calls = list(answers), []

    def fake_get(url, timeout_s):
        assert (url, timeout_s) == ("https://feed.example/1/intensity", 10)
        response = pending_responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    client = FeedClient(get=fake_get, sleep=sleep_calls.append)
    attempts = client.attempt(
        {"feed_url": "https://feed.example/1/", "feed": "intensity"}
    )
    assert (len(attempts), sleep_calls, pending_responses) == (len(answers), waits, [])


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*'[]{},:" 1\\', '"]"', '"a":', "[1]", '{"a":', "null"]),
        max_size=7,
    ).map("".join)
)
def test_is_valid_json_agrees_with_json_loads(text):
    try:
        json.loads(text)
    except ValueError:
        assert not is_valid_json(text)
    else:
        assert is_valid_json(text)


def test_host_rate_limit_is_enforced_across_tasks_threads_and_retries(spark):
    """Each thread has its own fake clock, which advances only when the thread sleeps."""

    def fake_clock():
        return getattr(threading.current_thread(), "made_up_time", 0.0)

    def fake_sleep(seconds):
        threading.current_thread().made_up_time = fake_clock() + seconds

    def fake_get(url, timeout_s):
        return 503 if "/7/" in url else 200, "{}"

    hosts = dict(
        enumerate(
            ["quiet.example"] * 3
            + ["busy.example", "BUSY.example", "busy.example:8443"] * 19
        )
    )
    areas_df = frame(
        spark,
        schemas.AREAS_SCHEMA,
        [(area, None, None, f"https://{host}/{area}") for area, host in hosts.items()],
    )
    client = FeedClient(
        tasks=5,
        get=fake_get,
        sleep=fake_sleep,
        clock=fake_clock,
        budget=HostRateLimit(per_second=8, lanes=3),
    )
    sent_requests = collect_sorted_rows(
        client.request_feeds(areas_df, 1).selectExpr(
            "unix_millis(requested_at)", "area_id"
        )
    )
    busy_times, quiet_times = (
        [ms for ms, area in sent_requests if (area >= 3) == is_busy]
        for is_busy in (True, False)
    )
    assert (
        len(busy_times) == 2 * 57 + 4
        and min(later - earlier for earlier, later in pairwise(busy_times)) == 125
    )
    assert len(quiet_times) == 6 and max(quiet_times) < 6 * 3 * 125


def test_rate_limiter_backs_off_after_http_429():
    sleep_calls = []
    responses = [(429, "{}"), (200, "{}"), (200, "{}")]
    rate_limiter = RateLimiter(
        HostRateLimit(per_second=10, lanes=1), lambda: 0.0, sleep_calls.append
    )
    client = FeedClient(
        get=lambda url, timeout_s: responses.pop(0), sleep=lambda seconds: None
    )
    for _ in range(2):
        client.attempt(
            {
                "feed_url": "https://feed.example",
                "feed": "intensity",
                "host": "feed",
                "lane": 0,
            },
            rate_limiter,
        )
    assert sleep_calls == [0, 2, 2.1]


def test_http_get_returns_error_responses_and_rejects_non_http_schemes(monkeypatch):
    def fake_urlopen(url, timeout):
        if url.endswith("busy"):
            raise urllib.error.HTTPError(url, 429, "busy", {}, io.BytesIO(b"later"))
        return urllib.response.addinfourl(
            io.BytesIO('\ufeff"é"'.encode()), {}, url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://feed.example/fine", 10) == (200, '"é"')
    assert http_get("https://feed.example/busy", 10) == (429, "later")
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_get("file:///made/up", 10)


def test_live_feeds_are_fetched_once_then_landed_and_loaded(spark, store, tmp_path):
    bodies = {"intensity": intensity_body(5, 123), "generation": generation_body()}
    request_log = tmp_path / "asked"

    def fake_get(url, timeout_s):
        with request_log.open("a") as log_file:
            log_file.write(url + "\n")
        if "down" in url:
            raise ConnectionError("refused")
        return 200, bodies[url.rsplit("/", 1)[1]]

    area_rows = [
        (1, None, None, "https://up.example"),
        (2, None, None, "https://down.example"),
    ]
    landing_dir = str(tmp_path / "landing")
    client = FeedClient(get=fake_get, sleep=lambda seconds: None)
    load_live_feeds(
        client.request_feeds(frame(spark, schemas.AREAS_SCHEMA, area_rows), poll_id=1),
        landing_dir,
        store,
    )

    assert len(request_log.read_text().split()) == 2 + 2 * 3
    assert collect_sorted_rows(
        store.telemetry.read(), "area_id", "ts", "overall_intensity"
    ) == [(1, at_hour(5), 123)]
    assert collect_sorted_rows(store.run_log.read(), "area_id", "status") == [
        (1, "success"),
        (2, "failure"),
    ]
    errors = collect_sorted_rows(
        landing.read_lines(spark, landing_dir), "area_id", "intensity_error"
    )
    assert errors == [(1, None), (2, "transport: ConnectionError: refused")]


def test_recorded_responses_are_replayed_with_retry_policy_and_timed_per_run(
    spark, store, tmp_path
):
    responses = [
        (9, "a", "intensity", 1, 200, 1, intensity_body(5, 999)),
        (1, "a", "intensity", 1, 200, 10_001, intensity_body(5, 111)),
        (2, "a", "intensity", 2, 200, 10_000, intensity_body(5, 222)),
        (3, "a", "generation", 1, 200, 500, generation_body()),
        (4, "b", "intensity", 3, 429, 40, "{}"),
        (5, "b", "intensity", 4, 200, 1, intensity_body(5)),
        (6, "b", "generation", 1, 200, 60, generation_body()),
    ]
    areas_df = frame(
        spark, schemas.AREAS_SCHEMA, [(1, None, None, "a"), (2, None, None, "b")]
    )
    attempts_df = FeedClient().request_feeds(
        areas_df,
        0,
        group_recorded_responses(frame(spark, schemas.FEED_ANSWERS, responses * 2)),
    )
    load_live_feeds(attempts_df, str(tmp_path), store)

    assert collect_sorted_rows(
        store.telemetry.read(), "area_id", "overall_intensity"
    ) == [(1, 222)]
    first_run, second_run = collect_sorted_rows(
        store.run_log.read(), "area_id", "execution_time_ms", "error_message"
    )
    assert second_run[1] - first_run[1] == 26_100 - 22_500 and second_run[2].endswith(
        "intensity feed: http: 429"
    )
