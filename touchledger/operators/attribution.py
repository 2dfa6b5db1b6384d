"""Attribute payments to the ad touch that was active at payment time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import whole_seconds_between
from touchledger.operators import orders, payments, touches
from touchledger.operators.campaigns import CAMPAIGN_TAGS, with_landing_tags
from touchledger.operators.hot_keys import HotKeys
from touchledger.operators.joins import semi_join, bloom_semi_join
from touchledger.sources.warehouse import ATTRIBUTION_TABLES, Warehouse
from touchledger.storage.folders import checkpointed, stored

ATTRIBUTED_COLUMNS = (
    "pk_user_orders",
    "user_id",
    "email",
    "phone",
    "zipcode",
    "order_id",
    "payment_date",
    "first_interaction_at_pt",
    "ip_address",
    "server_name",
    "event_source_url",
    *CAMPAIGN_TAGS,
    "order_items",
)


@dataclass(frozen=True)
class AttributionOptions:
    """Payment filters and the ad id source for an attribution run."""

    as_of: datetime
    days: int = payments.LOOKBACK_DAYS
    platform: str = payments.PLATFORM
    min_orders: int = payments.MIN_ORDERS
    ad_source: str = "stored"
    channel: str | None = None


def attributed_purchases(
    warehouse: Warehouse,
    options: AttributionOptions,
    payment_columns: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """Return repeat buyers' recent payments with their ad, order items and contact data, oldest first if `sort`.

    `payment_columns` lists extra columns to include from the payments table, such as the amount.
    """
    warehouse.require(*ATTRIBUTION_TABLES)
    payments_df = checkpointed(
        recent_cohort_payments(warehouse, options, payment_columns)
    )
    purchases = orders.join_order_items(
        join_payment_landings(warehouse, payments_df, options),
        get_buyer_order_items(warehouse, payments_df, options),
    )
    accounts = payments.filter_platform(warehouse["dim_users"], options.platform)
    purchases = orders.join_customer_contact(
        purchases, accounts, warehouse["dim_user_geolocation"]
    )
    if options.channel is not None:
        purchases = purchases.filter(F.col("ad_channel") == options.channel)
    purchases = purchases.select(*ATTRIBUTED_COLUMNS, *payment_columns)
    return sort_attributions(purchases) if sort else purchases


def recent_cohort_payments(
    warehouse: Warehouse,
    options: AttributionOptions,
    payment_columns: Sequence[str] = (),
) -> DataFrame:
    """Return repeat buyers' valid, deduplicated payments within the lookback window, with their order key."""
    cohort = payments.repeat_buyer_cohort(
        warehouse["guest_payments"], options.min_orders
    )
    return (
        payments.filter_valid_payments(warehouse["payments"])
        .transform(payments.filter_platform, options.platform)
        .transform(payments.filter_payment_lookback, options.as_of, options.days)
        .transform(payments.join_cohort_payments, cohort)
        .transform(payments.distinct_payments, payment_columns)
        .transform(payments.add_order_keys)
    )


def attribute_recent_payments(
    payments_df: DataFrame,
    sessions: DataFrame,
    logs: DataFrame,
    ad_source: str = "stored",
) -> DataFrame:
    """Join payments from a short period to their active touch. Only the paying users' sessions are sorted and
    scanned for hot keys. `payments_df` is read several times.
    """
    candidates = (
        touches.filter_attributed_sessions(sessions)
        if ad_source == "stored"
        else sessions
    )
    payer_sessions = semi_join(
        candidates.filter("user_id is not null"), payments_df, "user_id"
    )
    payer_sessions = checkpointed(
        touches.get_ad_sessions(payer_sessions, logs, ad_source)
    )
    return touches.join_touch_asof(
        payments_df,
        payer_sessions,
        HotKeys.find("user_id", payer_sessions, payments_df),
    )


def join_payment_landings(
    warehouse: Warehouse, payments_df: DataFrame, options: AttributionOptions
) -> DataFrame:
    """Return the payments that match a touch, with its start time, landing request and tags.

    A user's touches never overlap, so the join creates no duplicates. The request log is filtered to the
    attributed sessions before its wide columns are shuffled.
    """
    logs = warehouse["interaction_logs"]
    attributed = attribute_recent_payments(
        payments_df, warehouse["session_starts"], logs, options.ad_source
    )
    attributed = stored(attributed.filter("root_session_id is not null"))
    landings = bloom_semi_join(
        logs, attributed.select(F.col("root_session_id").alias("id")), "id"
    )
    return (
        with_landing_tags(
            attributed,
            landings,
            CAMPAIGN_TAGS,
            ("ip_address", "server_name", "url"),
            how="inner",
        )
        .withColumnsRenamed(
            {"touch_start": "first_interaction_at_pt", "url": "event_source_url"}
        )
        .drop("root_session_id", "ad_attribution_id")
    )


def get_buyer_order_items(
    warehouse: Warehouse, payments_df: DataFrame, options: AttributionOptions
) -> DataFrame:
    """Return the item arrays for all orders, including historical ones, of the users in `payments_df`."""
    order_lines = payments.filter_platform(warehouse["order_line"], options.platform)
    return orders.collect_order_items(
        orders.semi_join_order_lines(order_lines, payments_df)
    )


def sort_attributions(purchases: DataFrame) -> DataFrame:
    """Sort by payment time, then order id, nulls last."""
    return purchases.orderBy(
        F.asc_nulls_last("payment_date"), F.asc_nulls_last("order_id")
    )


def get_all_ad_sessions(warehouse: Warehouse, ad_source: str = "stored") -> DataFrame:
    """Return the ad sessions that make up every user's touches, across the full history."""
    return touches.get_ad_sessions(
        warehouse["session_starts"], warehouse["interaction_logs"], ad_source
    )


def credit(
    warehouse: Warehouse, payments_df: DataFrame, tags: Sequence[str] = ()
) -> DataFrame:
    """Add the active touch and its `tags` to any DataFrame with `user_id` and `payment_date` columns."""
    attributed = touches.join_touch_asof(
        payments_df, get_all_ad_sessions(warehouse), warehouse.hot_users
    )
    return (
        with_landing_tags(attributed, warehouse["interaction_logs"], tags)
        if tags
        else attributed
    )


def credited_payments(
    warehouse: Warehouse, tags: Sequence[str] = (), platform: str = payments.PLATFORM
) -> DataFrame:
    """Return all valid payments with their touch, its `tags` and `lag_seconds`, or nulls if unattributed."""
    attributed = credit(
        warehouse,
        payments.get_distinct_valid_payments(warehouse["payments"], platform),
        tags,
    )
    return attributed.withColumn(
        "lag_seconds",
        whole_seconds_between(F.col("touch_start"), F.col("payment_date")),
    )


def compare_ad_sources(
    warehouse: Warehouse, platform: str = payments.PLATFORM
) -> DataFrame:
    """Compare each valid payment's ad and first session under the stored ad id and the URL-derived one."""
    attributed = payments.get_distinct_valid_payments(
        warehouse["payments"], platform
    ).select("payment_id", "user_id", "payment_date")
    hot_users = warehouse.hot_users
    for source in touches.AD_SOURCES:
        renames = {
            "ad_attribution_id": f"{source}_ad",
            "root_session_id": f"{source}_session_id",
        }
        attributed = touches.join_touch_asof(
            attributed, get_all_ad_sessions(warehouse, source), hot_users
        )
        attributed = attributed.withColumnsRenamed(renames).drop("touch_start")
    same_ad = F.col("stored_ad").eqNullSafe(F.col("derived_ad")).alias("same_ad")
    return attributed.select(
        "payment_id",
        "stored_ad",
        "stored_session_id",
        "derived_ad",
        "derived_session_id",
        same_ad,
    )
