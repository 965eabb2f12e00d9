"""UTC time arithmetic and ISO 8601 parsing.

Spark's `date_trunc`, `to_date` and interval arithmetic depend on the session time zone. These expressions use
epoch microseconds instead, so results are the same in every zone and across daylight-saving changes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from carbonmix.functions.expressions import evaluate_once

# Durations in microseconds.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UTC_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

_ISO_8601 = r"""(?xs)
    \A (?<year>(?!0000)\d{4}) (?<dash>-?) (?<month>\d\d) \k<dash> (?<day>\d\d)
    (?: [T\x20] (?<hour>[01]\d|2[0-3])
        (?: (?<colon>:?) (?<minute>[0-5]\d) (?: \k<colon> (?<second>[0-5]\d) (?: [.,] (?<fraction>\d+) )? )? )?
        (?: Z | (?<sign>[+-]) (?<offsetHour>[01]\d|2[0-3]) (?: :? (?<offsetMinute>[0-5]\d) )? )?
    )? \z
    | \A .*  # any other text has no parts
"""


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def period_number(ts: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period that contains the timestamp."""
    return floor_div(unix_micros(ts), period_micros)


def hour_number(ts: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return period_number(ts, HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an `hour_number` to the timestamp at the start of that hour."""
    return timestamp_micros(epoch_hour * HOUR)


def floor_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, HOUR))


def floor_hour_sql(ts: str) -> str:
    """Return the SQL equivalent of `floor_hour`."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {HOUR}))"


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return pmod(hour_number(ts), 24).cast("int")


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY))


def utc_day_sql(ts: str) -> str:
    """Return the SQL equivalent of `utc_day`."""
    return f"date_from_unix_date((unix_micros({ts}) - pmod(unix_micros({ts}), {DAY})) div {DAY})"


def to_utc_ntz(ts: str) -> Column:
    """Convert a timestamp to a `TIMESTAMP_NTZ` holding its UTC wall-clock time."""
    return expr(f"timestampadd(MICROSECOND, unix_micros({ts}), {UTC_EPOCH})")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return timestamp_micros(unix_date(day) * DAY)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add `hours`, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(ts) + hours * HOUR)


def hours_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return (unix_micros(end_ts) - unix_micros(start_ts)) / HOUR


def parse_wall_clock_hour(text: Column | str) -> Column:
    """Parse the hour of an ISO 8601 string as UTC, ignoring the offset: `14:30+01:00` gives 14:00. Null if invalid."""
    hour_text = regexp_replace(text, _ISO_8601, "${year}-${month}-${day}${hour}00")
    return timestamp_micros(evaluate_once(hour_text, _parse_hour_micros))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC. Return null for malformed input or nonexistent times."""
    # Only trailing fields can be missing, so padding with zeros gives every field a fixed position.
    datetime_template = (
        "${year}-${month}-${day}${hour}${minute}${second}${fraction}000000000000"
    )
    offset_template = "${offsetHour}${offsetMinute}0000${sign}"

    def to_epoch_micros(normalized: Column) -> Column:
        offset_text = substring_index(normalized, ";", -1)
        offset_micros = (
            _substring_to_long(offset_text, 1, 2) * HOUR
            + _substring_to_long(offset_text, 3, 2) * MINUTE
        )
        local_micros = (
            _parse_hour_micros(normalized)
            + _substring_to_long(normalized, 13, 2) * MINUTE
            + _substring_to_long(normalized, 15, 8)
        )
        return local_micros - offset_micros * when(
            normalized.endswith("-"), -1
        ).otherwise(1)

    return timestamp_micros(
        evaluate_once(
            regexp_replace(text, _ISO_8601, f"{datetime_template};{offset_template}"),
            to_epoch_micros,
        )
    )


def _parse_hour_micros(clock: Column) -> Column:
    """Parse the `yyyy-MM-ddHH` prefix of a string into epoch microseconds."""
    date = when(~clock.startswith("--"), substring(clock, 1, 10).try_cast("date"))
    return unix_date(date) * DAY + _substring_to_long(clock, 11, 2) * HOUR


def _substring_to_long(text: Column, start: int, length: int) -> Column:
    return substring(text, start, length).cast("bigint")
