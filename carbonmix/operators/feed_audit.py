"""Audit reports on the raw feeds, including data that the load discards."""

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    min_by,
    pandas_udf,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

from carbonmix.functions.checks import is_valid_intensity, is_valid_share
from carbonmix.functions.clock import utc_day
from carbonmix.functions.json_values import is_json
from carbonmix.functions.statistics import bias, mae, mape
from carbonmix.operators.generation_feed import parse_generation, cast_entries
from carbonmix.operators.intensity_feed import (
    align_hour,
    parse_window,
    resolve_intensity,
    parse_intensity,
    cast_intensity_values,
)
from carbonmix.operators.polls import deduplicate_polls, filter_valid_intensity_polls
from carbonmix.schemas import FEEDS, FUELS, HOUR_KEY

# In valid JSON, matches everything up to the next string or number value, including keys (group 1), then the value.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_VALUE_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}"\s*+:)*+)(?:("){_STRING_CONTENT_PATTERN}"|[\d-][\d.eE+-]*+)'

# In a JSON skeleton, matches a key (group 1) and its colon, a closing bracket, or the start of a value.
_SKELETON_TOKEN_RE = re.compile(
    rf'("{_STRING_CONTENT_PATTERN}")\s*:|"0"|true|false|null|[0\[\]{{}}]'
)
_JSON_TYPE_BY_PREFIX = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def compute_other_fuel_breakdown(polls: DataFrame) -> DataFrame:
    """Break down the Other share by area and fuel. A fuel listed twice in a poll is counted once."""
    entries = (
        deduplicate_polls(parse_generation(polls), cast_entries().alias("entries"))
        .withColumn("names", transform("entries.fuel", lambda name: lower(name)))
        .select("area_id", "names", posexplode("entries.perc").alias("index", "perc"))
        .withColumn("fuel", get("names", "index"))
    )
    is_first_occurrence = array_position("names", col("fuel")) == col("index") + 1
    return (
        entries.where(
            is_first_occurrence & ~col("fuel").isin(*FUELS) & is_valid_share("perc")
        )
        .groupBy("area_id", "fuel")
        .agg(
            count("*").alias("n_polls"),
            avg("perc").alias("mean_perc"),
            F.max("perc").alias("max_perc"),
        )
    )


def compute_feed_forecast_accuracy(polls: DataFrame) -> DataFrame:
    """Compute the bias, MAE and MAPE of the feed's own forecast per area, using each period's latest poll."""
    error = col("latest.forecast") - col("latest.actual")
    return (
        filter_valid_intensity_polls(
            parse_window(parse_intensity(polls)),
            "fetched_at",
            "from_ts",
            *cast_intensity_values(),
        )
        .where(isnotnull("from_ts") & (col("actual") != 0))
        .where(is_valid_intensity("actual") & is_valid_intensity("forecast"))
        .groupBy("area_id", "from_ts")
        .agg(
            F.max(struct("fetched_at", "poll_id", "actual", "forecast")).alias("latest")
        )
        .groupBy("area_id")
        .agg(
            count("*").alias("n_periods"),
            bias(error),
            mae(error),
            mape(error, "latest.actual"),
        )
    )


def compute_discarded_poll_drift(polls: DataFrame) -> DataFrame:
    """For each hour polled more than once, compare later intensities with the first, which the load keeps."""
    resolved = align_hour(resolve_intensity(parse_intensity(polls)))
    value = when(col("value_type") == "number", col("value_number")).alias("value")
    order_key = struct("fetched_at", "poll_id")
    return (
        deduplicate_polls(resolved, "fetched_at", "hour_ts", value)
        .where(is_valid_intensity("value"))
        .groupBy(*HOUR_KEY)
        .agg(
            count("*").alias("n_polls"),
            min_by("value", order_key).alias("first_intensity"),
            max_by("value", order_key).alias("last_intensity"),
            avg("value").alias("mean_intensity"),
            (F.max("value") - F.min("value")).alias("spread"),
        )
        .where(col("n_polls") >= 2)
    )


def count_distinct_payloads(polls: DataFrame) -> DataFrame:
    """Count responses and approximate distinct payloads per feed and day, with an `all` rollup per feed."""
    payload_hashes = (
        when(isnotnull(f"{feed}_body"), xxhash64("area_id", f"{feed}_body")).alias(feed)
        for feed in FEEDS
    )
    return (
        deduplicate_polls(polls, utc_day("fetched_at").alias("day"), *payload_hashes)
        .unpivot("day", list(FEEDS), "feed", "digest")
        .where(isnotnull("digest"))
        .groupBy("feed", "day")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("digest", _SKETCH_BITS).alias("sketch"),
        )
        .groupingSets([["feed", "day"], ["feed"]], "feed", "day")
        .agg(F.sum("n").alias("n_responses"), hll_union_agg("sketch").alias("sketch"))
        .select(
            "feed",
            coalesce(col("day").cast("string"), lit("all")).alias("day_label"),
            "n_responses",
            least(hll_sketch_estimate("sketch"), "n_responses").alias(
                "approx_payloads"
            ),
        )
    )


def detect_payload_schema_drift(polls: DataFrame) -> DataFrame:
    """Report each feed's JSON paths and types, with poll counts and first and last seen timestamps.

    Bodies vary in their values but rarely in structure. They are grouped by JSON skeleton in the JVM, so only
    the distinct skeletons are traversed in Python. Any nesting depth is supported.
    """
    seen_range_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    extract_paths_udf = pandas_udf(
        _extract_json_paths_batch, "array<struct<json_path: string, json_type: string>>"
    )
    return (
        deduplicate_polls(
            polls,
            "fetched_at",
            *(_build_json_skeleton(f"{feed}_body").alias(feed) for feed in FEEDS),
        )
        .unpivot("fetched_at", list(FEEDS), "feed", "outline")
        .where(isnotnull("outline"))
        .withColumns({"first_seen": col("fetched_at"), "last_seen": col("fetched_at")})
        .groupBy("feed", "outline")
        .agg(count("*").alias("n_polls"), *seen_range_aggs)
        .select("*", inline(extract_paths_udf("outline")))
        .groupBy("feed", "json_path", "json_type")
        .agg(F.sum("n_polls").alias("n_polls"), *seen_range_aggs)
    )


def _build_json_skeleton(body_col: str) -> Column:
    """Replace every number with `0` and every string value with `"0"`. Invalid JSON becomes an empty string."""
    return when(
        is_json(body_col), regexp_replace(body_col, _NEXT_VALUE_PATTERN, r"$1$2\0$2")
    ).when(isnotnull(body_col), "")


def _extract_json_paths_batch(outlines: pd.Series) -> pd.Series:
    return outlines.map(
        lambda skeleton: [
            {"json_path": path, "json_type": json_type}
            for path, json_type in _extract_json_paths(skeleton)
        ]
    )


def _extract_json_paths(skeleton: str) -> set[tuple[str, str]]:
    if not skeleton:
        return {("$", "invalid")}
    typed_paths, container_stack, key = set(), [], ""
    for token in _SKELETON_TOKEN_RE.finditer(skeleton):
        if token[1]:
            # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
            key = json.loads(token[1]).encode(errors="replace").decode()
        elif token[0] in "]}":
            container_stack.pop()
        else:
            parent_path, parent_type = (
                container_stack[-1] if container_stack else ("$", None)
            )
            typed_path = (
                parent_path
                + {"object": f".{key}", "array": "[]", None: ""}[parent_type],
                _JSON_TYPE_BY_PREFIX[token[0][0]],
            )
            typed_paths.add(typed_path)
            if token[0] in "[{":
                container_stack.append(typed_path)
    return typed_paths
