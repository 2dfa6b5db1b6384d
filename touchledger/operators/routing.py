"""Eligibility rules for sending cleaned purchases to an ad platform as web or offline events.

`as_of` is the reference time for computing event age; None means the query execution time.
"""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import SECONDS_PER_DAY, to_epoch

WEB = "web7d"
OFFLINE = "offline62d"
# Lookback window in days for each mode.
WINDOW_DAYS = {WEB: 7, OFFLINE: 62}
REQUIRED_FIELDS = ("order_id", "value", "event_time")
CLICK_SIGNALS = ("fbc", "fbp", "fbclid", "utm_source")


def filter_required_fields(purchases: DataFrame) -> DataFrame:
    """Keep the purchases with an order id, a value and an event time. A buyer identifier is not required."""
    return purchases.filter(reduce(and_, _has_required_fields().values()))


def filter_replay_window(
    purchases: DataFrame, as_of: datetime | None, days: int
) -> DataFrame:
    """Keep the purchases from `days` before `as_of` up to `as_of`, both bounds inclusive."""
    return purchases.filter(_in_window(as_of, days))


def filter_attribution_signal(purchases: DataFrame) -> DataFrame:
    """Keep the purchases with a cookie, click id or source that ties them to an ad click."""
    return purchases.filter(_has_click_signal())


def sendable(
    purchases: DataFrame, mode: str, as_of: datetime | None, strict: bool = True
) -> DataFrame:
    """Return the purchases that pass all checks for `mode`. Only strict web mode requires a click signal."""
    valid_df = filter_replay_window(
        filter_required_fields(purchases), as_of, WINDOW_DAYS[mode]
    )
    return filter_attribution_signal(valid_df) if strict and mode == WEB else valid_df


def skip_reason(mode: str, as_of: datetime | None, strict: bool = True) -> Column:
    """Return the name of the first check that a cleaned purchase fails, or null if it is `sendable`."""
    checks = _has_required_fields() | {"window": _in_window(as_of, WINDOW_DAYS[mode])}
    if strict and mode == WEB:
        checks["attribution"] = _has_click_signal()
    return F.coalesce(*(F.when(~condition, name) for name, condition in checks.items()))


def route_rows(
    purchases: DataFrame,
    as_of: datetime | None,
    modes: tuple[str, ...] = (WEB, OFFLINE),
    strict: bool = True,
) -> DataFrame:
    """Return one row per purchase and `mode`, with a `kept` flag and a `skip_reason`."""
    reasons = {
        mode: skip_reason(mode, as_of, strict).alias("skip_reason") for mode in modes
    }
    routes = (
        F.struct(F.lit(mode).alias("mode"), reason) for mode, reason in reasons.items()
    )
    return purchases.select("*", F.inline(F.array(*routes))).withColumn(
        "kept", F.col("skip_reason").isNull()
    )


def _has_required_fields() -> dict[str, Column]:
    return {name: F.col(name).isNotNull() for name in REQUIRED_FIELDS}


def _in_window(as_of: datetime | None, days: int) -> Column:
    now = (
        F.lit(to_epoch(as_of)).cast("long")
        if as_of
        else F.unix_seconds(F.current_timestamp())
    )
    return F.col("event_time").between(now - days * SECONDS_PER_DAY, now)


def _has_click_signal() -> Column:
    return F.coalesce(*CLICK_SIGNALS).isNotNull()
