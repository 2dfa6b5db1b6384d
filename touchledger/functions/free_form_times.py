"""Times written in English or relative to now: 'Jan 25, 2024 10:00 AM', 'yesterday noon', '3 days ago'.

A text is a day phrase, a clock and a zone, each optional. Anything left over makes the whole text unreadable.
A date without a year lies in the current one, and two-digit years run from 1970 to 2069.
"""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.times import epoch_seconds, parse_offset_seconds

MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
# UTC offset in hours for each supported time zone abbreviation.
ZONE_OFFSET_HOURS = {
    "z": 0,
    "utc": 0,
    "gmt": 0,
    "cet": 1,
    "cest": 2,
    "edt": -4,
    "est": -5,
    "cdt": -5,
    "cst": -6,
    "mdt": -6,
    "mst": -7,
    "pdt": -7,
    "pst": -8,
}
RELATIVE_DAY_OFFSETS = {"yesterday": -1, "today": 0, "tomorrow": 1}
RELATIVE_UNIT_OFFSETS = {"last": -1, "this": 0, "next": 1, "a": 1, "an": 1}
UNIT_SECONDS = {
    "sec": 1,
    "second": 1,
    "min": 60,
    "minute": 60,
    "hour": 3600,
    "day": 86_400,
    "week": 604_800,
    "fortnight": 1_209_600,
}
UNIT_MONTHS = {"month": 1, "year": 12}

_MONTH = (
    r"(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\.?"
)
_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_DAY = r"(\d\d?)(?:st|nd|rd|th)?"
_YEAR = r"(\d{4}|\d\d)"
# Date patterns, mapped to replacements that reorder the capture groups as year, month, day.
_DATE_FORMATS = {
    rf"{_MONTH}[ -]{_DAY}(?:[ -]{_YEAR})?": "$3 $1 $2",
    rf"{_DAY}(?: of)?[ -]{_MONTH}(?:[ -]{_YEAR})?": "$3 $2 $1",
    r"(\d{4})[/-](\d\d?)[/-](\d\d?)": "$1 $2 $3",
    rf"(\d\d?)/(\d\d?)(?:/{_YEAR})?": "$3 $1 $2",
    r"(\d\d?)[.-](\d\d?)[.-](\d{4})": "$3 $2 $1",
}
_TIME_OF_DAY = (
    r"(?:\A| at | |(?<=\d)t)"
    r"(?:(noon|midnight)|(\d\d?)(?=:| ?[ap]\.?m)(?::([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?)?(?: ?([ap])\.?m\.?)?)"
    rf"(?: ?(?:(?:gmt|utc)?([+-]\d\d(?::?[0-5]\d)?)|({'|'.join(ZONE_OFFSET_HOURS)}|\b[a-z]+/[\w/+-]+)))?(?= |\z)"
)
_RELATIVE_OFFSET = rf"([+-]?\d{{1,7}}|{'|'.join(RELATIVE_UNIT_OFFSETS)}) ?({'|'.join(UNIT_SECONDS | UNIT_MONTHS)})s?\b"
_RELATIVE_OFFSETS = rf"\A(?:{_RELATIVE_OFFSET} ?){{1,8}}(?:ago)?\z"
_COMPACT_TIMESTAMP = r"\A(\d{4})(\d\d)(\d\d)t(\d\d):?(\d\d):?(\d\d)"
# Offsets beyond these limits are unrealistic and would overflow.
_MAX_MONTHS, _MAX_SECONDS = 10**5, 10**11


def normalize_time_text(text: Column) -> Column:
    """`text` in lower case, with single spaces in place of commas and white space, and 20240125T100000 spelt out."""
    return F.regexp_replace(
        F.trim(F.regexp_replace(F.lower(text), r"[\s,]+", " ")),
        _COMPACT_TIMESTAMP,
        "$1-$2-$3 $4:$5:$6",
    )


def parse_prefixed_epoch(text: Column) -> Column:
    """Parse epoch seconds from a string like @1706176800, or return null if it does not match."""
    return F.regexp_extract(text, r"\A\s*@(-?\d{1,14})(?:\.\d+)?\s*\z", 1).try_cast(
        "long"
    )


def split_date_and_time(text: Column) -> Column:
    """Split `normalize_time_text` output into a struct of the `day` phrase and time fields; missing parts are ''."""
    field_names = ("word", "hour", "minute", "second", "half", "offset", "zone")
    time_fields = (
        F.regexp_extract(text, _TIME_OF_DAY, group).alias(name)
        for group, name in enumerate(field_names, start=1)
    )
    return F.when(
        text != "",
        F.struct(
            F.trim(F.regexp_replace(text, f"{_TIME_OF_DAY}(.*)", "$8")).alias("day"),
            *time_fields,
        ),
    )


def parse_calendar_date(date_text: Column, now: Column) -> Column:
    """Parse a calendar date with an optional leading weekday, or return null if it is invalid."""
    patterns = {
        rf"\A(?:{_WEEKDAY}\.? )?{date_pattern}\z": replacement
        for date_pattern, replacement in _DATE_FORMATS.items()
    }
    ymd_candidates = (
        F.when(
            date_text.rlike(pattern), F.regexp_replace(date_text, pattern, replacement)
        )
        for pattern, replacement in patterns.items()
    )

    def build_date(parts: Column) -> Column:
        month = F.coalesce(
            parts[1].try_cast("long"),
            F.array_position(F.lit(MONTHS), F.left(parts[1], F.lit(3))),
        )
        century = F.when(
            F.length(parts[0]) == 2, F.when(parts[0] < "70", "20").otherwise("19")
        )
        year = F.when(parts[0] == "", F.year(now).cast("string")).otherwise(
            F.concat_ws("", century, parts[0])
        )
        return F.concat_ws("-", year, month, parts[2]).try_cast("date")

    return F.transform(F.array(F.split(F.coalesce(*ymd_candidates), " ")), build_date)[
        0
    ]


def parse_relative_time(date_text: Column, now: Column) -> Column:
    """Resolve a relative date phrase against `now` to a local timestamp, or return null if it is invalid."""
    today = now.cast("date")
    months = _sum_relative_offsets(date_text, UNIT_MONTHS, _MAX_MONTHS)
    seconds = _sum_relative_offsets(date_text, UNIT_SECONDS, _MAX_SECONDS)
    shifted_ts = (
        now
        + F.make_ym_interval(months=months.cast("int"))
        + F.make_dt_interval(secs=seconds)
    )
    weekday = (
        F.array_position(
            F.lit(WEEKDAYS), F.left(F.substring_index(date_text, " ", -1), F.lit(3))
        )
        - 1
    )
    days_ahead = F.pmod(weekday - F.weekday(today), 7).cast("int")
    day_offset = (
        F.when(date_text.startswith("last"), days_ahead - 7)
        .when(date_text.startswith("next") & (days_ahead == 0), 7)
        .otherwise(days_ahead)
    )
    return F.coalesce(
        F.when(date_text.isin("", "now"), now),
        F.date_add(today, _map_lookup(RELATIVE_DAY_OFFSETS, date_text)).cast(
            "timestamp_ntz"
        ),
        F.when(
            date_text.rlike(rf"\A(?:(?:last|this|next) )?{_WEEKDAY}\z"),
            F.date_add(today, day_offset),
        ).cast("timestamp_ntz"),
        F.when(date_text.rlike(_RELATIVE_OFFSETS), shifted_ts),
    )


def resolve_epoch_seconds(
    base_ts: Column, time_parts: Column, zone: str = "UTC"
) -> Column:
    """Convert `base_ts` to epoch seconds, applying any time of day and time zone from `split_date_and_time`."""
    raw_hour, minute, second = (
        time_parts[name].try_cast("int") for name in ("hour", "minute", "second")
    )
    hour = (
        F.when(
            time_parts["word"] != "",
            F.when(time_parts["word"] == "noon", 12).otherwise(0),
        )
        .when(time_parts["half"] == "", F.when(raw_hour < 24, raw_hour))
        .when(
            raw_hour.between(1, 12),
            raw_hour % 12 + F.when(time_parts["half"] == "p", 12).otherwise(0),
        )
    )
    time_of_day = F.make_dt_interval(
        hours=hour, mins=F.coalesce(minute, F.lit(0)), secs=F.coalesce(second, F.lit(0))
    )
    has_time = F.concat(time_parts["word"], time_parts["hour"]) != ""
    local_ts = F.when(
        has_time, base_ts.cast("date").cast("timestamp_ntz") + time_of_day
    ).otherwise(base_ts)
    explicit_offset = F.when(
        time_parts["offset"] != "",
        F.rpad(F.replace(time_parts["offset"], F.lit(":")), 5, "0"),
    )
    offset_seconds = F.coalesce(
        parse_offset_seconds(explicit_offset),
        _map_lookup(ZONE_OFFSET_HOURS, time_parts["zone"]) * 3600,
    )
    zone_lookup = F.map_from_arrays(
        *(
            F.split(F.lit(names), ",")
            for names in (_region_zone_names().lower(), _region_zone_names())
        )
    )
    zoned_text = F.concat(
        local_ts.cast("string"),
        F.lit(" "),
        F.try_element_at(zone_lookup, time_parts["zone"]),
    )
    return F.when(
        time_parts["zone"].contains("/"),
        F.unix_seconds(zoned_text.try_cast("timestamp_ltz")),
    ).otherwise(
        F.coalesce(
            epoch_seconds(local_ts) - offset_seconds, epoch_seconds(local_ts, zone)
        )
    )


def _sum_relative_offsets(
    date_text: Column, units: dict[str, int], limit: int
) -> Column:
    """What a phrase like '1 week 2 days ago' adds up to in these `units`. 'ago' turns all of its parts round."""

    def add_offset(total: Column, offset_text: Column) -> Column:
        amount_text, unit = (
            F.regexp_extract(offset_text, _RELATIVE_OFFSET, group) for group in (1, 2)
        )
        amount = F.coalesce(
            amount_text.try_cast("long"),
            _map_lookup(RELATIVE_UNIT_OFFSETS, amount_text),
        )
        return total + amount * F.coalesce(_map_lookup(units, unit), F.lit(0))

    def apply_limit_and_sign(total: Column) -> Column:
        return F.when(
            F.abs(total) <= limit,
            F.when(date_text.endswith("ago"), -total).otherwise(total),
        )

    return F.aggregate(
        F.regexp_extract_all(date_text, F.lit(_RELATIVE_OFFSET), 0),
        F.lit(0).cast("long"),
        add_offset,
        apply_limit_and_sign,
    )


@cache
def _region_zone_names() -> str:
    """Zone names like America/Los_Angeles, joined by commas."""
    return ",".join(sorted(name for name in available_timezones() if "/" in name))


def _map_lookup(mapping: dict[str, int], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
