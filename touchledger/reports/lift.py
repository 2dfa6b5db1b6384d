"""Estimate each campaign's incremental payments with a stratified comparison.

There is no holdout group, so this is an observational estimate. A visit day is a day on which a signed-in
user started a session. Visit days exposed to a campaign are compared with unexposed ones in the same
stratum: the same week, with similar counts of sessions that day and of prior purchases. The estimate does
not adjust for any other confounders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.times import week_start
from touchledger.operators.campaigns import with_landing_tags
from touchledger.operators.payments import PLATFORM, conversions
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import checkpointed

# Counts are capped at this value when assigning strata.
TOP_BAND = 3


def compute_incremental_lift(
    warehouse: Warehouse, horizon_days: int = 7, platform: str = PLATFORM
) -> DataFrame:
    """Compute each campaign's `visit_days` and its observed, expected and incremental payments.

    A visit day with several campaigns is split equally among them, so campaign totals are additive.
    """
    sessions = (
        warehouse["session_starts"]
        .select("root_session_id", "user_id", "created_at_pt")
        .dropna()
        .distinct()
    )
    exposures = checkpointed(
        with_landing_tags(sessions, warehouse["interaction_logs"], ["utm_campaign"])
        .groupBy(
            "user_id", F.col("created_at_pt").cast("date").alias("day"), "utm_campaign"
        )
        .agg(F.count("*").alias("sessions"))
    )
    visits = checkpointed(
        _build_visit_days(
            exposures, conversions(warehouse["payments"], platform), horizon_days
        )
    )
    is_control = F.col("campaigns") == 0
    stratum_stats = visits.groupBy("stratum").agg(
        F.count_if(is_control).alias("controls"),
        F.avg(F.when(is_control, F.col("paid"))).alias("usual"),
        F.var_samp("paid").alias("variance"),
    )
    exposed_stats = (
        exposures.filter("utm_campaign is not null")
        .join(visits, ["user_id", "day"])
        .groupBy("utm_campaign", "stratum")
        .agg(
            F.sum(1 / F.col("campaigns")).alias("days"),
            F.sum(F.col("paid") / F.col("campaigns")).alias("paid"),
        )
    )
    days = F.col("days")
    # A stratum without controls has no baseline, so it contributes no incremental payments.
    expected = F.coalesce(days * F.col("usual"), "paid")
    variance = F.col("variance") * days * (1 + F.try_divide(days, "controls"))
    return (
        exposed_stats.join(stratum_stats, "stratum")
        .groupBy("utm_campaign")
        .agg(
            F.sum("days").alias("visit_days"),
            F.sum("paid").alias("payments"),
            F.sum(expected).alias("expected_payments"),
            (F.sum("paid") - F.sum(expected)).alias("incremental_payments"),
            F.sqrt(F.sum(variance)).alias("standard_error"),
        )
        .withColumn("lift", F.try_divide("incremental_payments", "expected_payments"))
    )


def _build_visit_days(
    exposures: DataFrame, payments: DataFrame, horizon_days: int
) -> DataFrame:
    """Return each visit day with its stratum and payment count up to the user's next visit day, within the horizon."""
    payment_days = payments.select(
        "user_id",
        F.col("payment_date").cast("date").alias("day"),
        F.lit(True).alias("paid"),
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("day")
    bands = (
        F.least(F.max("sessions"), F.lit(TOP_BAND)),
        F.least(F.min("earlier"), F.lit(TOP_BAND)),
    )
    return (
        exposures.unionByName(payment_days, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("utm_campaign").alias("campaigns"),
            F.count("paid").alias("paid"),
        )
        .withColumn(
            "visit_day",
            F.max(F.when(F.col("sessions") > 0, F.col("day"))).over(cumulative_window),
        )
        .withColumn("earlier", F.sum("paid").over(cumulative_window) - F.col("paid"))
        .filter(F.datediff("day", "visit_day") < horizon_days)
        .groupBy("user_id", "visit_day")
        .agg(
            F.sum("paid").alias("paid"),
            F.max("campaigns").alias("campaigns"),
            F.struct(week_start(F.col("visit_day")), *bands).alias("stratum"),
        )
        .withColumnRenamed("visit_day", "day")
    )
