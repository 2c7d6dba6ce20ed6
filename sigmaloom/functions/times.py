"""Wall-clock time helpers. All use timezone-naive timestamps and ignore the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, length, lit, substring, translate, when

from sigmaloom.functions.numbers import integer_divide
from sigmaloom.settings import MAX_CLOCK_SKEW_SECONDS, PLANT_UTC_OFFSET_HOURS

HOUR_SECONDS = 3600

_DAY_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"
_CLOCK_SEPARATORS = {5: b"-", 8: b"-", 11: b" ", 14: b":", 17: b":"}
_EPOCH = datetime(1970, 1, 1)
_MIN_TIMESTAMP = datetime.min


def utc_now() -> datetime:
    """The current UTC time, without a zone."""
    return datetime.now(UTC).replace(tzinfo=None)


def plant_now() -> datetime:
    """The current plant time, without a zone."""
    return utc_now() + timedelta(hours=PLANT_UTC_OFFSET_HOURS)


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    if value.tzinfo is not None:
        raise ValueError(
            f"Expected a wall-clock time without a zone, not {value.isoformat()}"
        )
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def parse_timestamp(text: Column) -> Column:
    """Parse `text` strictly as `yyyy-MM-dd HH:mm:ss`, returning null if invalid.

    Spark's cast also accepts short fields, fractional seconds, time zones and padding. Checking the length,
    five separators and final digit rejects all of these, and makes a full scan a third faster than a regex.
    """
    raw_bytes = text.cast("binary")
    well_formed = (
        (length(raw_bytes) == 19)
        & (text >= "0001")
        & raw_bytes.substr(19, 1).between(b"0", b"9")
    )
    for position, separator in _CLOCK_SEPARATORS.items():
        well_formed &= raw_bytes.substr(position, 1) == separator
    return when(well_formed, text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse `text` strictly as `yyyy-MM-dd`, returning null if invalid."""
    return when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring(timestamp.cast("string"), 1, 19)


def day_key(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd`."""
    return timestamp.cast("date").cast("string")


def hour_key(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy/MM/dd/HH`."""
    return translate(substring(timestamp.cast("string"), 1, 13), "- ", "//")


def hour_key_to_day(hour: Column) -> Column:
    """Convert an `hour_key` to a `yyyy-MM-dd` day key."""
    return translate(substring(hour, 1, 10), "/", "-")


def hour_key_to_timestamp(hour: Column) -> Column:
    """Convert an `hour_key` to the timestamp at the start of that hour."""
    return concat(
        hour_key_to_day(hour), lit(" "), substring(hour, 12, 2), lit(":00")
    ).cast("timestamp_ntz")


def utc_to_plant_time(utc_time: Column) -> Column:
    """Convert a UTC timestamp to plant-local time."""
    return utc_time + seconds_interval(PLANT_UTC_OFFSET_HOURS * HOUR_SECONDS)


def is_clock_ahead(event_time: Column, arrival_time_utc: Column) -> Column:
    """Return whether the event time is later than the arrival time by more than the allowed clock skew."""
    return event_time > utc_to_plant_time(arrival_time_utc) + seconds_interval(
        MAX_CLOCK_SKEW_SECONDS
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def slot_number(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time slot containing `timestamp`."""
    return integer_divide(
        (timestamp - timestamp_literal(_MIN_TIMESTAMP)).cast("long"), width_seconds
    )


def slot_start(slot_index: Column, width_seconds: int) -> Column:
    """Return the start timestamp of a time slot."""
    return (
        timestamp_literal(_MIN_TIMESTAMP) + seconds_interval(width_seconds) * slot_index
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to a UTC timestamp."""
    return timestamp_literal(_EPOCH) + seconds_interval(1) / 1000 * millis
