"""Fallback parsing for purchases whose event time is not in a standard format."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions import free_form_times as free_form
from touchledger.functions.times import time_literal
from touchledger.operators.cleaning import parse_event_times, resolve_columns
from touchledger.operators.columns import with_columns_no_pushdown


def recover_event_times(
    purchases: DataFrame, now: datetime, zone: str = "UTC"
) -> DataFrame:
    """Parse `event_time` into epoch seconds, including free-form English dates and times relative to `now`.

    `raw_time` preserves the original text, and `time_form` records its format: 'regular', 'calendar',
    'relative', or null if parsing failed. The result is valid input for any job that takes raw purchases.
    """
    parsed_df = parse_event_times(
        resolve_columns(purchases).withColumn("raw_time", F.col("event_time")), zone
    )
    is_regular = F.col("event_time").isNotNull()
    day_text = F.col("_phrase.day")
    df = with_columns_no_pushdown(
        parsed_df,
        _phrase=F.when(~is_regular, free_form.normalize_time_text(F.col("raw_time"))),
    )
    df = with_columns_no_pushdown(
        df, _phrase=free_form.split_date_and_time(F.col("_phrase"))
    )
    local_now = F.convert_timezone(F.lit("UTC"), F.lit(zone), time_literal(now))
    date = free_form.parse_calendar_date(day_text, local_now)
    relative_time = free_form.parse_relative_time(day_text, local_now)
    df = with_columns_no_pushdown(df, _date=date, _relative=relative_time)
    timestamp = F.coalesce(F.col("_date").cast("timestamp_ntz"), "_relative")
    epoch_seconds = F.coalesce(
        free_form.parse_prefixed_epoch(F.col("raw_time")),
        free_form.resolve_epoch_seconds(timestamp, F.col("_phrase"), zone),
    )
    df = with_columns_no_pushdown(df, _recovered=F.when(~is_regular, epoch_seconds))
    recovered_time = F.nullif("_recovered", F.lit(0))
    fallback_format = F.when(F.col("_relative").isNotNull(), "relative").otherwise(
        "calendar"
    )
    return df.withColumns(
        {
            "event_time": F.coalesce("event_time", recovered_time),
            "time_form": F.when(is_regular, "regular").when(
                recovered_time.isNotNull(), fallback_format
            ),
        }
    ).drop("_phrase", "_date", "_relative", "_recovered")
