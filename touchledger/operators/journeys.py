"""Group touches into journeys: one per conversion, plus an open journey for a user's remaining touches."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.payments import PLATFORM, conversions
from touchledger.operators.timeline import (
    Timeline,
    along,
    next_non_null,
    running_count,
    run_start,
    running,
    with_previous,
)
from touchledger.operators.touches import get_ad_sessions
from touchledger.sources.warehouse import Warehouse

NO_TAG = "(none)"
# Composite key of a journey. A user's open journey has a null `payment_id`.
JOURNEY_KEYS = ("user_id", "payment_id")


def build_journey_touches(
    warehouse: Warehouse, tags: Sequence[str] = (), platform: str = PLATFORM
) -> DataFrame:
    """Return every touch with the user's first conversion at or after the start of that touch.

    Each row also includes its `step_no`, the journey's `n_steps`, its `tags`, and the previous step's tags
    as `prev_<tag>`. Spark prunes the computation of any of these columns that a query does not use.
    """
    payments, sessions, logs = warehouse.require(
        "payments", "session_starts", "interaction_logs"
    )
    clicks = get_ad_sessions(sessions, logs, tags=tags).fillna(NO_TAG, list(tags))
    clicks = clicks.withColumnRenamed("created_at_pt", "touch_start")
    conversions_df = conversions(payments, platform).select(
        "user_id",
        F.col("payment_date").alias("touch_start"),
        F.struct("payment_id", "payment_date", "amount").alias("paid"),
    )
    # Sessions sort before payments with the same timestamp because their `paid` is null.
    timeline = Timeline(["user_id"], "touch_start", ["paid", "root_session_id"])
    events = clicks.unionByName(conversions_df, allowMissingColumns=True)
    return along(
        events, timeline, warehouse.hot_users, partial(_assign_journeys, tags=tags)
    )


def _assign_journeys(
    rows: DataFrame, by_user: Timeline, tags: Sequence[str]
) -> DataFrame:
    sessions = running(
        rows,
        by_user,
        keep=F.col("paid").isNull(),
        run=run_start(F.col("ad_attribution_id"), F.col("root_session_id")),
        conversion=next_non_null(F.col("paid")),
    )
    touches = sessions.filter("run.value = root_session_id").select(
        *rows.drop("paid").columns, "conversion.*"
    )
    by_journey = replace(by_user, keys=JOURNEY_KEYS, ties=["root_session_id"])
    steps = running(touches, by_journey, step_no=running_count()).withColumnRenamed(
        "step_no_overall", "n_steps"
    )
    for tag in tags:
        steps = with_previous(steps, by_journey, tag, f"prev_{tag}")
    return steps
