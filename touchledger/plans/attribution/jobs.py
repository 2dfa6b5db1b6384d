"""Attribution jobs that read from a directory of warehouse tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import attribution, campaigns, journeys, payments, touches
from touchledger.operators.attribution import AttributionOptions
from touchledger.plans.defaults import AS_OF, table
from touchledger.sources.warehouse import Warehouse


def attributed_purchases(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, **options
) -> DataFrame:
    """Return repeat buyers' payments from the past week with their attributed ad, order items and contact data.

    `options` are passed to `AttributionOptions`: days, platform, min_orders, ad_source and channel.
    """
    return attribution.attributed_purchases(
        Warehouse.in_folder(spark, data_dir), AttributionOptions(as_of, **options)
    )


def repeat_buyer_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in which a buyer placed multiple orders."""
    return payments.repeat_buyer_cohort(table(spark, data_dir, "guest_payments"))


def recent_cohort_payments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return repeat buyers' deduplicated valid payments from the past week, with their order key."""
    return attribution.recent_cohort_payments(
        Warehouse.in_folder(spark, data_dir), AttributionOptions(as_of)
    )


def campaign_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's click id and campaign tags, and derive its ad attribution id."""
    logs = table(spark, data_dir, "interaction_logs").select("id", "query_parameters")
    return campaigns.derive_attribution_id(campaigns.extract_campaign_params(logs))


def touch_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals in which each ad was in effect for each user."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return touches.touch_intervals(
        attribution.get_all_ad_sessions(warehouse), warehouse.hot_users
    ).select(
        "root_session_id",
        "user_id",
        "ad_attribution_id",
        "prev_ad_id",
        "touch_start",
        "touch_end",
        "sessions",
    )


def order_item_arrays(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one sorted item array per order for the repeat buyers who paid in the past week."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    options = AttributionOptions(as_of)
    return attribution.get_buyer_order_items(
        warehouse, attribution.recent_cohort_payments(warehouse, options), options
    )


def attribute_all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute all valid historical payments to ads. Payments with no preceding ad are kept, with nulls."""
    tags = ["ad_channel", "utm_source", "utm_campaign", "fbclid"]
    return attribution.credited_payments(Warehouse.in_folder(spark, data_dir), tags)


def attribution_by_derived_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attribution differences between the ad id derived from a session's URL and the one the shop stored."""
    return attribution.compare_ad_sources(Warehouse.in_folder(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every touch as a numbered step of a journey that either ends in a payment or is still open."""
    touches_df = journeys.build_journey_touches(
        Warehouse.in_folder(spark, data_dir), ["ad_channel", "utm_campaign"]
    )
    return touches_df.drop("prev_ad_channel", "prev_utm_campaign")
