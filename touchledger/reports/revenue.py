"""Reports on revenue attributed to the ad in effect at payment time.

`attributed_payments` is the output of `attribution.credited_payments`, including its tags.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.money import MONEY_TOTAL_TYPE, sum_money
from touchledger.functions.times import SECONDS_PER_DAY, week_start
from touchledger.operators import payments
from touchledger.operators.attribution import get_all_ad_sessions, credit
from touchledger.operators.campaigns import may_have_tag, with_landing_tags
from touchledger.operators.joins import skew_join
from touchledger.operators.touches import find_ad_change_points, join_touch_asof
from touchledger.sources.warehouse import Warehouse

HAS_TOUCH = "root_session_id is not null"


def compute_revenue_rollup(attributed_payments: DataFrame) -> DataFrame:
    """Roll up revenue by channel, campaign and ad. `depth` distinguishes subtotal rows from null tags."""
    levels = ["ad_channel", "utm_campaign", "ad_attribution_id"]
    totals = (
        attributed_payments.filter(HAS_TOUCH)
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("n_payments"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            sum_money("amount").alias("revenue"),
        )
    )
    return totals.select("depth", *levels, "n_payments", "orders", "buyers", "revenue")


def get_top_ads(attributed_payments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` ads by revenue per channel and week, with the channel's weekly total."""
    ad_revenue = (
        attributed_payments.filter(HAS_TOUCH)
        .groupBy(
            week_start(F.col("payment_date")).alias("week_start"),
            "ad_channel",
            "ad_attribution_id",
        )
        .agg(F.count("*").alias("n_payments"), sum_money("amount").alias("revenue"))
    )
    channel_week_window = Window.partitionBy("week_start", "ad_channel")
    return ad_revenue.select(
        "week_start",
        "ad_channel",
        F.row_number()
        .over(channel_week_window.orderBy(F.desc("revenue"), "ad_attribution_id"))
        .alias("place"),
        "ad_attribution_id",
        "n_payments",
        "revenue",
        F.sum("revenue")
        .over(channel_week_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("channel_revenue"),
    ).filter(F.col("place") <= top_n)


def compute_rolling_revenue(attributed_payments: DataFrame, days: int = 7) -> DataFrame:
    """Compute revenue and exact distinct buyer counts per channel and day over the trailing `days`."""
    daily_buyer_totals = (
        attributed_payments.filter(HAS_TOUCH)
        .groupBy(
            "ad_channel", "user_id", F.col("payment_date").cast("date").alias("day")
        )
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        daily_buyer_totals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy("ad_channel", F.date_add("day", "age").alias("report_day"))
        .agg(
            sum_money(F.when(F.col("age") == 0, F.col("amount"))).alias("day_revenue"),
            sum_money("amount").alias(f"revenue_{days}d"),
            F.count_distinct("user_id").alias(f"buyers_{days}d"),
        )
    )


def compare_windows(
    attributed_payments: DataFrame, window_days: Sequence[int] = (1, 7, 28, 62)
) -> DataFrame:
    """Compare each campaign's payments and revenue across attribution lookback windows."""

    def aggregate_window(days: int):
        in_window = F.col("lag_seconds") <= days * SECONDS_PER_DAY
        return F.struct(
            F.lit(days).alias("window_days"),
            F.count_if(in_window).alias("n_payments"),
            sum_money(F.when(in_window, F.col("amount"))).alias("revenue"),
            (F.count_if(in_window) / F.count("*")).alias("payment_share"),
        )

    campaigns = (
        attributed_payments.filter(HAS_TOUCH)
        .groupBy("utm_campaign")
        .agg(F.array(*map(aggregate_window, window_days)).alias("rows"))
    )
    return campaigns.select("utm_campaign", F.inline("rows"))


def conversion_lag(
    attributed_payments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of touch-to-conversion seconds per channel, with relative rank error 1 / `accuracy`."""
    estimates = F.percentile_approx(
        "lag_seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_cols = (
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    )
    conversions = attributed_payments.filter(HAS_TOUCH).filter("amount > 0")
    return conversions.groupBy("ad_channel").agg(
        F.count("*").alias("n_payments"), *percentile_cols
    )


def ad_conversion_rates(
    warehouse: Warehouse, platform: str = payments.PLATFORM
) -> DataFrame:
    """Compute each ad's conversion rate, with counts of converted touches, buyers and repeat buyers."""
    sessions = get_all_ad_sessions(warehouse)
    hot_users = warehouse.hot_users
    touch_keys = ["ad_attribution_id", "user_id", "root_session_id"]
    converted_touches = (
        join_touch_asof(
            payments.conversions(warehouse["payments"], platform), sessions, hot_users
        )
        .filter(HAS_TOUCH)
        .groupBy(*touch_keys)
        .agg(F.sum("amount").alias("earned"))
    )
    ad_user_stats = (
        find_ad_change_points(sessions, hot_users)
        .select(*touch_keys)
        .unionByName(converted_touches, allowMissingColumns=True)
        .groupBy("ad_attribution_id", "user_id")
        .agg(
            F.count_if(F.col("earned").isNull()).alias("touches"),
            F.count("earned").alias("converted"),
            F.sum("earned").alias("earned"),
        )
    )
    repeat_buyers = (
        payments.repeat_buyer_cohort(warehouse["guest_payments"])
        .select("user_id")
        .distinct()
    )
    has_converted = F.col("converted") > 0
    return (
        ad_user_stats.join(
            repeat_buyers.withColumn("repeats", F.lit(True)), "user_id", "left"
        )
        .groupBy("ad_attribution_id")
        .agg(
            F.sum("touches").alias("touches"),
            F.count("*").alias("users"),
            F.sum("converted").alias("converted_touches"),
            F.count_if(has_converted).alias("buyers"),
            F.count_if(has_converted & F.col("repeats")).alias("repeat_buyers"),
            sum_money("earned").alias("revenue"),
        )
        .withColumn("conversion_rate", F.col("converted_touches") / F.col("touches"))
    )


def compute_product_mix(
    warehouse: Warehouse, platform: str = payments.PLATFORM
) -> DataFrame:
    """Aggregate sales by campaign and product, attributing each order to the campaign of its first payment."""
    valid_payments = payments.get_distinct_valid_payments(
        warehouse["payments"], platform
    ).filter("order_id is not null")
    attributed_orders = _attribute_first_payments(
        warehouse, valid_payments, "order_id"
    ).filter(HAS_TOUCH)
    landing_logs = warehouse["interaction_logs"].filter(may_have_tag("utm_campaign"))
    campaign_orders = with_landing_tags(
        attributed_orders, landing_logs, ["utm_campaign"]
    )
    # Duplicate request logs fan out the join, but each order must still be counted once.
    is_first = (
        F.row_number().over(
            Window.partitionBy("order_id", "utm_campaign").orderBy("order_id")
        )
        == 1
    )
    order_products = (
        payments.filter_platform(warehouse["order_line"], platform)
        .groupBy("order_id", "order_item_sku")
        .agg(
            F.sum("order_line_quantity").alias("units"),
            F.sum("order_line_amount").alias("amount"),
        )
    )
    # An order has one row per product, so only the campaign totals need to shuffle order IDs for a distinct count.
    is_total = F.col("is_total")
    order_count = F.count_if(~is_total & F.col("is_first")) + F.count_distinct(
        F.when(is_total, F.col("order_id"))
    )
    totals = (
        skew_join(
            order_products,
            campaign_orders.select(
                "order_id", "utm_campaign", is_first.alias("is_first")
            ),
            "order_id",
        )
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumns(
            {
                name: F.when(~is_total, F.col(name))
                for name in ("order_item_sku", "units", "amount")
            }
        )
        .groupBy("utm_campaign", "order_item_sku", "is_total")
        .agg(
            order_count.alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            sum_money("amount").alias("line_revenue"),
        )
    )
    share = F.col("orders") / F.max("orders").over(Window.partitionBy("utm_campaign"))
    return (
        totals.withColumn("order_share", share).filter("not is_total").drop("is_total")
    )


def compute_cohort_value(
    warehouse: Warehouse, platform: str = payments.PLATFORM
) -> DataFrame:
    """Compute weekly activity and cumulative value for buyer cohorts, defined by first-conversion week and channel."""
    conversions = payments.conversions(warehouse["payments"], platform)
    week = week_start(F.col("payment_date"))
    cohorts = _attribute_first_payments(warehouse, conversions, "user_id", "ad_channel")
    weekly_buyer_totals = conversions.groupBy("user_id", week.alias("week")).agg(
        F.sum("amount").alias("amount")
    )
    weekly_cohort_stats = (
        weekly_buyer_totals.join(
            cohorts.select("user_id", week.alias("cohort_week"), "ad_channel"),
            "user_id",
        )
        .groupBy(
            "cohort_week",
            "ad_channel",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_buyers"), sum_money("amount").alias("revenue"))
    )
    cumulative_window = Window.partitionBy("cohort_week", "ad_channel").orderBy(
        "week_no"
    )
    cohort_size = F.first("active_buyers").over(cumulative_window)
    return weekly_cohort_stats.select(
        "cohort_week",
        "ad_channel",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        "revenue",
        (F.sum("revenue").over(cumulative_window).cast("double") / cohort_size).alias(
            "value_per_buyer"
        ),
    )


def _attribute_first_payments(
    warehouse: Warehouse, payments_df: DataFrame, key: str, *tags: str
) -> DataFrame:
    """Return the earliest payment per `key`, with its attributed touch and that touch's `tags`."""
    earliest = F.min(F.struct("payment_date", "payment_id", "user_id")).alias("first")
    columns = {
        "user_id": F.col("first.user_id"),
        "payment_date": F.col("first.payment_date"),
    }
    first_payments = (
        payments_df.groupBy(key).agg(earliest).withColumns(columns).drop("first")
    )
    return credit(warehouse, first_payments, tags)
