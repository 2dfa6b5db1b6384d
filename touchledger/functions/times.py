"""`timestamp_ntz` arithmetic and event time parsing, independent of the session time zone."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.text import DECIMAL_NUMBER

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 1e15

# The two timestamp formats used by purchase feeds: 2024-01-25T10:00:00.5-08:00 and 1/25/2024 10:00:00.
ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)
US_DATE_TIME = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})((?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?)\z"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def to_epoch(dt: datetime) -> int:
    return int((to_naive_utc(dt) - EPOCH).total_seconds())


def time_literal(dt: datetime) -> Column:
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    return F.floor(seconds_between(start, end)).cast("long")


def epoch_seconds(local_ts: Column, zone: str = "UTC") -> Column:
    """Convert a local timestamp in `zone` to whole epoch seconds."""
    utc_ts = (
        local_ts
        if zone == "UTC"
        else F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts)
    )
    return (utc_ts - time_literal(EPOCH)).cast("long")


def week_start(ts: Column) -> Column:
    """Return the Monday on or before `ts`."""
    return F.trunc(ts.cast("date"), "week")


def parse_offset_seconds(offset: Column) -> Column:
    """Convert a UTC offset in +HH:mm or +HHmm format to seconds east of UTC."""
    abs_seconds = (
        F.substring(offset, 2, 2).try_cast("long") * 3600
        + F.substring(offset, -2, 2).try_cast("long") * 60
    )
    return F.when(offset.startswith("-"), -abs_seconds).otherwise(abs_seconds)


def trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(string.whitespace))


def parse_event_seconds(text: Column, zone: str = "UTC") -> Column:
    """Parse a trimmed number, ISO timestamp or M/d/yyyy timestamp to epoch seconds; null for anything else.

    Numbers are always treated as seconds. Timestamps without an offset are interpreted in `zone`.
    """
    numeric_value = text.try_cast("double")
    us_format_ts = F.regexp_replace(text, US_DATE_TIME, "$3-$1-$2$4").try_cast(
        "timestamp_ntz"
    )
    return (
        F.when(text.rlike(ISO_TIME), _parse_iso_seconds(text, zone))
        .when(
            text.rlike(DECIMAL_NUMBER),
            F.when(
                F.abs(numeric_value) < MAX_EPOCH_SECONDS, numeric_value.try_cast("long")
            ),
        )
        .when(text.rlike(US_DATE_TIME), epoch_seconds(us_format_ts, zone))
    )


def _parse_iso_seconds(text: Column, zone: str) -> Column:
    has_seconds = F.substring(text, 17, 1) == ":"
    local_ts = F.substring(text, 1, F.when(has_seconds, 19).otherwise(16)).try_cast(
        "timestamp_ntz"
    )
    offset = F.substring(text, -6, 6)
    has_offset = offset.like("+__:__") | offset.like("-__:__")
    return (
        F.when(has_offset, epoch_seconds(local_ts) - parse_offset_seconds(offset))
        .when(text.endswith("Z"), epoch_seconds(local_ts))
        .otherwise(epoch_seconds(local_ts, zone))
    )
