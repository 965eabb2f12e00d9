"""Deduplicated tables decoded from raw polls.

Bodies are parsed before deduplication, so only the few decoded columns are shuffled. Filters are applied last,
because predicate pushdown would otherwise make Spark parse each body several times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    posexplode,
    when,
)

from carbonmix.functions.checks import is_stale
from carbonmix.functions.clock import hours_between
from carbonmix.operators.generation_feed import (
    pivot_fuel_mix,
    parse_generation,
    cast_entries,
)
from carbonmix.operators.intensity_feed import (
    align_hour,
    parse_window,
    resolve_intensity,
    parse_intensity,
    cast_intensity_values,
)
from carbonmix.operators.quality import with_validation_results
from carbonmix.schemas import POLL_KEY, SHARE_COLUMNS


def deduplicate_polls(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the poll key and `columns`, dropping duplicates from polls that were landed more than once."""
    return polls.select(*POLL_KEY, *columns).dropDuplicates(POLL_KEY)


def filter_valid_intensity_polls(
    parsed_polls: DataFrame, *columns: Column | str
) -> DataFrame:
    """Run `deduplicate_polls` and keep the polls whose intensity record was parsed successfully."""
    deduplicated_polls = deduplicate_polls(parsed_polls, "intensity_fault", *columns)
    return deduplicated_polls.filter(isnull("intensity_fault")).drop("intensity_fault")


def intensity_records(polls: DataFrame) -> DataFrame:
    """Return each poll's first intensity record: its raw timestamp strings and both values, if numeric."""
    time_columns = (
        when(isnull("intensity_fault"), col(name)).alias(name)
        for name in ("from_text", "to_text")
    )
    return deduplicate_polls(
        parse_intensity(polls),
        col("intensity_fault").alias("error"),
        *time_columns,
        *cast_intensity_values(),
    )


def intensity_values(polls: DataFrame) -> DataFrame:
    """Return each poll's resolved intensity and its source field, or an error code."""
    resolved = resolve_intensity(parse_intensity(polls))
    value_columns = ("taken_from", "value_type", "value_number", "value_text")
    return deduplicate_polls(
        resolved, col("intensity_fault").alias("error"), *value_columns
    )


def time_windows(polls: DataFrame) -> DataFrame:
    """Return each intensity record's time window, stored hour bucket and offset-adjusted UTC hour."""
    aligned = align_hour(parse_window(parse_intensity(polls)))
    with_utc_hour = align_hour(aligned, convert_offset=True, name="true_hour_ts")
    return filter_valid_intensity_polls(
        with_utc_hour, "from_ts", "to_ts", "hour_ts", "true_hour_ts"
    )


def flag_stale(polls: DataFrame) -> DataFrame:
    """Compute the age of each poll's hour at fetch time and flag it as stale if over two hours old."""
    aligned = filter_valid_intensity_polls(
        align_hour(parse_intensity(polls)), "hour_ts", "fetched_at"
    )
    return aligned.select(
        "poll_id",
        "area_id",
        "hour_ts",
        hours_between("hour_ts", "fetched_at").alias("age_hours"),
        is_stale("hour_ts", "fetched_at").alias("is_stale"),
    )


def explode_fuel_entries(polls: DataFrame) -> DataFrame:
    """Explode each poll's mix into one row per entry, numbered from 1, including fuels that are not stored."""
    mixes = deduplicate_polls(parse_generation(polls), cast_entries().alias("entries"))
    return mixes.select(
        *POLL_KEY, posexplode("entries").alias("index", "entry")
    ).select(
        *POLL_KEY, (col("index") + 1).alias("entry_no"), "entry.fuel", "entry.perc"
    )


def fuel_mixes(polls: DataFrame) -> DataFrame:
    """Return each poll's four stored fuel shares, or an error code."""
    pivoted = pivot_fuel_mix(polls)
    return deduplicate_polls(
        pivoted, col("generation_fault").alias("error"), *SHARE_COLUMNS
    )


def decode_feeds(polls: DataFrame, convert_offset: bool = False) -> DataFrame:
    """Add the columns a load needs from both feeds, setting `extract_error` if either cannot be decoded."""
    with_intensity = align_hour(
        resolve_intensity(parse_intensity(polls)), convert_offset
    )
    error = coalesce(_format_feed_error("intensity"), _format_feed_error("generation"))
    return pivot_fuel_mix(with_intensity).withColumn("extract_error", error)


def validate_polls(polls: DataFrame) -> DataFrame:
    """Return the validation results for each poll that can be decoded."""
    return deduplicate_polls(
        with_validation_results(decode_feeds(polls)), "violations", "is_valid"
    ).dropna(subset="is_valid")


def _format_feed_error(feed: str) -> Column:
    error_code = col(f"{feed}_fault")
    return (
        when(error_code == "empty", f"No {feed} data returned")
        .when(error_code == "malformed", f"Malformed {feed} response")
        .when(
            error_code == "fetch",
            concat_ws(": ", lit(f"Could not fetch the {feed} feed"), f"{feed}_error"),
        )
    )
