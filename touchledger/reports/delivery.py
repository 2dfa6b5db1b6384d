"""Reports on batch delivery outcomes. `response_log` is the raw response table or any run's ledger."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.money import sum_money
from touchledger.functions.times import SECONDS_PER_DAY, whole_seconds_between
from touchledger.operators import replies
from touchledger.operators.cleaning import clean_purchases
from touchledger.operators.events import Destination, deduplicate_orders
from touchledger.operators.numbering import number_rows
from touchledger.operators.routing import OFFLINE, WINDOW_DAYS, sendable, skip_reason
from touchledger.operators.timeline import Timeline, along, label_runs


def summarize_runs(response_log: DataFrame) -> DataFrame:
    """Aggregate delivery metrics for each run in the log."""
    is_sent = replies.was_sent()
    return (
        replies.with_warnings(replies.classify_responses(response_log))
        .groupBy("run_id", "mode", "namespace")
        .agg(
            F.min("sent_at").alias("started_at"),
            whole_seconds_between(F.min("sent_at"), F.max("sent_at")).alias(
                "duration_seconds"
            ),
            F.count("*").alias("batches"),
            F.count_if(~is_sent).alias("failed_batches"),
            F.sum("n_events").alias("kept"),
            replies.count_events_where(is_sent).alias("sent"),
            replies.count_events_where(~is_sent).alias("failed"),
            F.sum(F.size("warnings")).alias("warnings"),
        )
        .withColumn("success", F.col("failed") == 0)
    )


def rank_failure_reasons(response_log: DataFrame) -> DataFrame:
    """Group each run's failures by kind, status, code and reason; `place` 1 has the most failed events."""
    failed_batches = replies.classify_responses(response_log).filter(
        ~replies.was_sent()
    )
    reason = F.coalesce("transport_error", "error_message", replies.error_text()).alias(
        "reason"
    )
    reasons = failed_batches.groupBy(
        "run_id", "failure_kind", "status", "error_code", reason
    ).agg(
        F.count("*").alias("failed_batches"),
        F.sum("n_events").alias("failed_events"),
        F.min("batch_id").alias("first_batch_id"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    # A reason may contain a request ID, so one run can have as many distinct reasons as batches.
    ranked = number_rows(
        reasons.withColumn("loss", -F.col("failed_events")),
        ["loss", "first_batch_id"],
        ["run_id"],
    )
    return ranked.select(
        "run_id",
        (F.col("position") + 1).cast("int").alias("place"),
        *reasons.columns[1:]
    )


def detect_outages(response_log: DataFrame, min_batches: int = 2) -> DataFrame:
    """Find periods of consecutive batch failures per destination, with their recovery times."""
    batches = replies.classify_responses(response_log).select(
        "namespace", "sent_at", "batch_id", "outcome", "n_events"
    )
    # There are few destinations, so all of them are split into time slices.
    timeline = Timeline(["namespace"], "sent_at", ["batch_id"])
    streaks = along(
        batches, timeline, None, partial(label_runs, label="outcome", sums=["n_events"])
    )
    return streaks.filter(
        ~replies.was_sent() & (F.col("run_length") >= min_batches)
    ).select(
        F.col("batch_id").alias("first_batch_id"),
        "namespace",
        F.col("sent_at").alias("started_at"),
        F.col("last_at").alias("ended_at"),
        F.col("run_length").alias("batches"),
        F.col("n_events").alias("lost_events"),
        F.col("next_at").alias("recovered_at"),
    )


def summarize_unsent_backlog(
    purchases: DataFrame,
    response_log: DataFrame,
    destinations: Sequence[Destination],
    as_of: datetime,
) -> DataFrame:
    """Summarize the sendable orders each destination has not accepted, by expiry date."""
    cleaned = clean_purchases(purchases)

    def get_sendable_orders(destination: Destination) -> DataFrame:
        expiry_day = (
            F.floor(F.col("event_time") / SECONDS_PER_DAY)
            + WINDOW_DAYS[destination.mode]
        )
        return sendable(cleaned, destination.mode, as_of, destination.strict).select(
            F.lit(destination.namespace).alias("namespace"),
            F.date_from_unix_date(expiry_day.cast("int")).alias("expires_on"),
            "order_id",
            "row_seq",
            "currency",
            "value",
        )

    keys = ["namespace", "order_id"]
    orders = deduplicate_orders(
        reduce(DataFrame.unionByName, map(get_sendable_orders, destinations)),
        "row_seq",
        keys,
    )
    state = F.when(F.col("attempts").isNull(), "never_tried").otherwise(replies.FAILED)
    return (
        orders.join(
            replies.aggregate_order_outcomes(replies.classify_responses(response_log)),
            keys,
            "left",
        )
        .filter("attempts is null or accepted = 0")
        .groupBy("namespace", "expires_on", state.alias("state"), "currency")
        .agg(F.count("*").alias("orders"), F.sum("value").alias("total_value"))
    )


def compute_unreported_revenue(
    attributed_payments: DataFrame,
    purchases: DataFrame,
    response_log: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Aggregate each campaign's paid orders and revenue by the furthest delivery `stage` reached.

    In order of precedence, the stages are `accepted` (in an accepted batch), `failed` (only in failed batches),
    `waiting` (a sendable offline purchase), `skipped` (an unsendable one) and `not_exported`. Each order is
    attributed to the campaign of its first payment in `attributed_payments`. Each source is aggregated to one
    row per order before the joins.
    """
    first_campaign = F.min(F.struct("payment_date", "payment_id", "utm_campaign"))[
        "utm_campaign"
    ]
    orders = (
        attributed_payments.filter("order_id is not null and amount > 0")
        .groupBy(F.col("order_id").cast("string").alias("order_id"))
        .agg(first_campaign.alias("utm_campaign"), sum_money("amount").alias("revenue"))
    )
    posted = replies.classify_responses(response_log).select(
        F.explode("order_ids").alias("order_id"), "outcome"
    )
    posted = posted.groupBy("order_id").agg(
        F.bool_or(replies.was_sent()).alias("accepted")
    )
    is_sendable = F.bool_or(skip_reason(OFFLINE, as_of).isNull()).alias("sendable")
    exported = clean_purchases(purchases).groupBy("order_id").agg(is_sendable)
    stage = (
        F.when(F.col("accepted"), "accepted")
        .when(~F.col("accepted"), "failed")
        .when(F.col("sendable"), "waiting")
        .when(~F.col("sendable"), "skipped")
        .otherwise("not_exported")
    )
    campaign_revenue = F.sum("revenue").over(Window.partitionBy("utm_campaign"))
    return (
        orders.join(posted, "order_id", "left")
        .join(exported, "order_id", "left")
        .groupBy("utm_campaign", stage.alias("stage"))
        .agg(F.count("*").alias("orders"), sum_money("revenue").alias("revenue"))
        .withColumn(
            "revenue_share",
            F.col("revenue").cast("double") / campaign_revenue.cast("double"),
        )
    )
