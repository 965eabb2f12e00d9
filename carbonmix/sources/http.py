"""Fetches area feeds over HTTP on the executors and records every request attempt."""

import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    min_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbonmix.operators.responses import FIRST_ERROR_STATUS, RetryPolicy
from carbonmix.schemas import FEED_RESPONSES_SCHEMA, FEEDS
from carbonmix.sources.rate_limit import HostRateLimit, RateLimiter

_STRING_OR_BRACKET = re.compile(r"""("(?:[^"\\]++|\\.)*+"?|[\[\]{}])""", re.DOTALL)


def http_get(url: str, timeout_s: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {url}")
    try:
        response = urllib.request.urlopen(url, timeout=timeout_s)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class FeedClient:
    """HTTP client for the feeds. Concurrency is limited to `tasks` times `threads_per_task` requests.

    If set, `budget` limits the requests per second to each host across all tasks.
    """

    policy: RetryPolicy = RetryPolicy()
    tasks: int | None = None
    threads_per_task: int = 16
    get: Callable[[str, float], tuple[int, str]] = http_get
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.time
    budget: HostRateLimit | None = None

    def request_feeds(
        self, areas: DataFrame, poll_id: int, recorded_df: DataFrame | None = None
    ) -> DataFrame:
        """Request `<feed_url>/<feed>` for both feeds of every area and return one row per attempt.

        Each evaluation of the result resends the requests, so materialize it before use. If `recorded_df` from
        `group_recorded_responses` is given, its responses are replayed under the same retry policy and nothing is sent.
        """
        schema = StructType.fromDDL(FEED_RESPONSES_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fetch = partial(
                self.attempt,
                pacer=self.budget and RateLimiter(self.budget, self.clock, self.sleep),
            )
            with ThreadPoolExecutor(self.threads_per_task) as pool:
                for batch in batches:
                    attempts = chain.from_iterable(pool.map(fetch, batch.to_pylist()))
                    yield pa.RecordBatch.from_pylist(list(attempts), arrow_schema)

        requests = areas.select(
            "area_id",
            "feed_url",
            lit(poll_id).alias("poll_id"),
            explode(lit(list(FEEDS))).alias("feed"),
        )
        n_tasks = self.tasks or areas.sparkSession.sparkContext.defaultParallelism
        if recorded_df is not None:
            requests = requests.join(recorded_df, ["feed_url", "feed"], "left")
        partitioned = (
            self.budget.deal(requests, n_tasks)
            if self.budget
            else requests.repartition(n_tasks, "area_id")
        )
        return partitioned.mapInArrow(fetch_partition, schema)

    def attempt(self, request: dict, pacer: RateLimiter | None = None) -> list[dict]:
        """Run a request with retries and return the attempts up to the first success, numbered by `response_id`."""
        attempts = []
        responses = (
            self._replay(request) if "answers" in request else self._ask(request, pacer)
        )
        for attempt_number, response in enumerate(responses, start=1):
            attempts.append(request | response | {"response_id": attempt_number})
            if _is_successful_response(response):
                break
        return attempts

    def _ask(self, request: dict, pacer: RateLimiter | None) -> Iterator[dict]:
        url = f"{(request['feed_url'] or '').rstrip('/')}/{request['feed']}"
        for backoff_s in self.policy.waits_s:
            if backoff_s:
                self.sleep(backoff_s)
            if pacer:
                pacer.wait_for_turn(request["host"], request["lane"])
            requested_at = round(self.clock() * 1_000_000)
            start_s = time.monotonic()
            try:
                status, body = self.get(url, self.policy.timeout_s)
                response = {"http_status": status, "body": body}
            except (OSError, HTTPException, ValueError) as error:
                response = {"transport_error": f"{type(error).__name__}: {error}"}
            if pacer and response.get("http_status") == HTTPStatus.TOO_MANY_REQUESTS:
                pacer.hold_back(
                    request["host"], request["lane"], self.policy.first_wait_s
                )
            yield response | {
                "requested_at": requested_at,
                "elapsed_ms": int((time.monotonic() - start_s) * 1000),
            }

    def _replay(self, request: dict) -> Iterator[dict]:
        """Replay recorded responses on a clock starting at `poll_id` ms. Missing or late responses become timeouts."""
        recorded = dict(request["answers"] or ())
        clock_ms = request["poll_id"]
        timeout_ms = int(self.policy.timeout_s * 1000)
        for attempt_number, backoff_s in enumerate(self.policy.waits_s, start=1):
            response = recorded.get(attempt_number)
            if response is None or (response["elapsed_ms"] or 0) > timeout_ms:
                response = {
                    "transport_error": f"TimeoutError: no answer in {timeout_ms} ms",
                    "elapsed_ms": timeout_ms,
                }
            clock_ms += 1000 * backoff_s
            yield response | {"requested_at": 1000 * clock_ms}
            clock_ms += max(response["elapsed_ms"] or 0, 0)


def group_recorded_responses(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Group recorded responses into one row per URL and feed, keeping the lowest `answer_id` for each attempt."""
    response = struct("http_status", "elapsed_ms", "body", "transport_error")
    return (
        responses.where(col("attempt").between(1, policy.attempts))
        .groupBy("feed_url", "feed", "attempt")
        .agg(min_by(response, "answer_id").alias("answer"))
        .groupBy("feed_url", "feed")
        .agg(
            map_from_entries(collect_list(struct("attempt", "answer"))).alias("answers")
        )
    )


def is_valid_json(text: str) -> bool:
    """Return whether the text is a single valid JSON value, at any nesting depth.

    Each array or object is validated when it closes, with nested ones replaced by `[]`, to avoid deep recursion.
    """
    stack = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}"):
            if not _is_flat_json("".join(stack.pop())):
                return False
            stack[-1].append("[]")
    return len(stack) == 1 and _is_flat_json("".join(stack[0]))


def _is_flat_json(text: str) -> bool:
    try:
        # `int` rejects NaN and Infinity, which are not valid JSON; `str` avoids the limit on integer digits.
        json.loads(text, parse_constant=int, parse_int=str)
    except ValueError:
        return False
    return True


def _is_successful_response(response: dict) -> bool:
    status = response.get("http_status")
    return (
        status is not None
        and status < FIRST_ERROR_STATUS
        and is_valid_json(response["body"] or "")
    )
