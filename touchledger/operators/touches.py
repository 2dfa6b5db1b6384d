"""Build touches from sessions. A touch is a time interval in which one ad is in effect for a user.

`hot` identifies the users whose timelines need slicing. It only affects performance; if omitted, all are sliced.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import time_literal
from touchledger.operators.campaigns import (
    AD_TAGS,
    derive_attribution_id,
    extract_campaign_params,
)
from touchledger.operators.hot_keys import HotKeys
from touchledger.operators.timeline import (
    Timeline,
    along,
    label_runs,
    run_start,
    running,
    with_previous,
)

# Sentinel end time for a user's last touch.
END_OF_TIME = datetime(2100, 10, 24)
AD_SOURCES = ("stored", "derived")
SESSION_COLUMNS = ("root_session_id", "user_id", "ad_attribution_id", "created_at_pt")
_USER_TIMELINE = Timeline(["user_id"], "created_at_pt", ["root_session_id"])


def filter_attributed_sessions(sessions: DataFrame) -> DataFrame:
    """Keep the sessions with a user, an ad and a timestamp. Other sessions never end an ad's run."""
    return sessions.filter(
        "user_id is not null and ad_attribution_id is not null and created_at_pt is not null"
    )


def join_session_logs(sessions: DataFrame, logs: DataFrame) -> DataFrame:
    """Deduplicate sessions and join each to its first request. Unmatched sessions are dropped.

    Duplicate session rows are identical. They are dropped before the single shuffle that the join already needs.
    """
    landing_requests = logs.withColumnRenamed("id", "root_session_id")
    return sessions.dropDuplicates(["root_session_id"]).join(
        landing_requests, "root_session_id"
    )


def get_ad_sessions(
    sessions: DataFrame,
    logs: DataFrame,
    ad_source: str = "stored",
    tags: Sequence[str] = (),
) -> DataFrame:
    """Return the sessions that make up touches, with the requested `tags` from their landing URLs.

    `ad_source` selects the ad id `stored` by the shop or the one `derived` from the URL.
    """
    if ad_source not in AD_SOURCES:
        raise ValueError(f"ad_source must be one of {AD_SOURCES}, not {ad_source!r}")
    sessions = sessions.select(*SESSION_COLUMNS)
    if ad_source == "derived":
        joined_df = join_session_logs(
            sessions.filter("user_id is not null"),
            logs.select("id", "query_parameters"),
        )
        tagged_df = derive_attribution_id(
            extract_campaign_params(joined_df, sorted({*AD_TAGS, *tags}))
        )
        joined_df = filter_attributed_sessions(
            tagged_df.withColumn("ad_attribution_id", F.col("derived_attribution_id"))
        )
    else:
        joined_df = join_session_logs(
            filter_attributed_sessions(sessions), logs.select("id", "query_parameters")
        )
        joined_df = extract_campaign_params(joined_df, tags) if tags else joined_df
    return joined_df.select(*SESSION_COLUMNS, *tags)


def with_previous_ad(sessions: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add `prev_ad_id`, the ad of the user's previous session, to `get_ad_sessions` output."""
    return along(
        sessions,
        _USER_TIMELINE,
        hot,
        partial(with_previous, column="ad_attribution_id", name="prev_ad_id"),
    )


def find_ad_change_points(sessions: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return the `get_ad_sessions` rows at which the user's ad changes: A, A, B, A gives A, B, A."""
    return with_previous_ad(sessions, hot).filter(
        "not prev_ad_id <=> ad_attribution_id"
    )


def touch_intervals(sessions: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Collapse a user's consecutive `get_ad_sessions` rows with the same ad into a [touch_start, touch_end) interval.

    Each output row is the run's first session, with the run's `sessions` count, `last_seen_at` and `prev_ad_id`.
    """
    renames = {
        "created_at_pt": "touch_start",
        "next_at": "touch_end",
        "run_length": "sessions",
        "last_at": "last_seen_at",
        "prev_label": "prev_ad_id",
    }
    runs = along(
        sessions, _USER_TIMELINE, hot, partial(label_runs, label="ad_attribution_id")
    ).withColumnsRenamed(renames)
    return runs.withColumn(
        "touch_end", F.coalesce("touch_end", time_literal(END_OF_TIME))
    )


def join_touch_asof(
    payments: DataFrame,
    sessions: DataFrame,
    hot: HotKeys | None = None,
    owner: str = "user_id",
) -> DataFrame:
    """As-of join each payment to the touch in effect at its `payment_date`, with no lookback limit.

    `sessions` is `get_ad_sessions` output. A touch is represented by its first session, with the timestamp as
    `touch_start`; unmatched payments get nulls. To avoid a range join, both sides are unioned into one timeline
    per `owner` and the touch is forward-filled.
    """
    sessions = sessions.withColumnRenamed("created_at_pt", "touch_start")
    fill_columns = [
        name for name in sessions.columns if name not in (owner, "ad_attribution_id")
    ]
    events = sessions.withColumn("_at", F.col("touch_start")).unionByName(
        payments.withColumn("_at", F.col("payment_date")), allowMissingColumns=True
    )
    # Sessions sort before payments with the same timestamp because their `payment_date` is null.
    tiebreakers = dict.fromkeys(
        ["payment_date", "root_session_id", *payments.drop(owner).columns]
    )
    touch_agg = run_start(F.col("ad_attribution_id"), F.struct(*fill_columns))

    def forward_fill_touch(df: DataFrame, timeline: Timeline) -> DataFrame:
        # The touch struct duplicates most session columns. Repartition first, or Spark builds it before the shuffle.
        partitioned_df = df if timeline.is_sliced else df.repartition(owner)
        return running(
            partitioned_df,
            timeline,
            keep=F.col("touch_start").isNull(),
            _touch=touch_agg,
        )

    filled_df = along(
        events, Timeline([owner], "_at", list(tiebreakers)), hot, forward_fill_touch
    )

    is_active = F.col("payment_date") < F.greatest(
        "_touch_overall.value.touch_start", time_literal(END_OF_TIME)
    )
    field_paths = {name: f"_touch.value.{name}" for name in fill_columns} | {
        "ad_attribution_id": "_touch.label"
    }
    touch_columns = (
        F.when(is_active, F.col(field_paths[name])).alias(name)
        for name in sessions.columns
        if name != owner
    )
    return filled_df.select(*payments.columns, *touch_columns)
