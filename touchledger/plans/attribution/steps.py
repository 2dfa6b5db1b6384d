"""Individual steps of the attribution job, for debugging where a payment was dropped or duplicated."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators import attribution, campaigns, orders, payments, touches
from touchledger.operators.attribution import AttributionOptions
from touchledger.plans.attribution.jobs import (
    order_item_arrays,
    recent_cohort_payments,
    repeat_buyer_cohort,
)
from touchledger.plans.defaults import AS_OF, table
from touchledger.sources.warehouse import ATTRIBUTION_TABLES, Warehouse
from touchledger.storage.folders import checkpointed


def scan_attribution_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that all seven source tables exist with their required columns, and return their row counts."""
    tables = Warehouse.in_folder(spark, data_dir).require(*ATTRIBUTION_TABLES)
    row_counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in zip(ATTRIBUTION_TABLES, tables, strict=True)
    )
    return reduce(DataFrame.unionByName, row_counts)


def filter_valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-test payment rows that count as revenue."""
    return payments.filter_valid_payments(table(spark, data_dir, "payments"))


def filter_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter valid payment rows to the main storefront."""
    return payments.filter_platform(filter_valid_payments(spark, data_dir))


def filter_payment_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter the storefront's valid payment rows to the one-week lookback window."""
    return payments.filter_payment_lookback(filter_platform(spark, data_dir), as_of)


def join_cohort_payments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join the last week's valid payment rows to the repeat buyer cohort, keeping duplicates."""
    cohort = repeat_buyer_cohort(spark, data_dir)
    return payments.join_cohort_payments(
        filter_payment_lookback(spark, data_dir, as_of), cohort
    )


def distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the storefront's full history of valid payments by user, email, order and timestamp."""
    return payments.distinct_payments(filter_platform(spark, data_dir))


def add_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order key to each payment row."""
    return payments.add_order_keys(
        table(spark, data_dir, "payments").select("payment_id", "user_id", "order_id")
    )


def filter_attributed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session rows that have a user, an ad and a timestamp."""
    return touches.filter_attributed_sessions(table(spark, data_dir, "session_starts"))


def join_session_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its landing request."""
    sessions, logs = Warehouse.in_folder(spark, data_dir).require(
        "session_starts", "interaction_logs"
    )
    landing_columns = ["id", "ip_address", "server_name", "url", "query_parameters"]
    return touches.join_session_logs(
        sessions.select(*touches.SESSION_COLUMNS), logs.select(*landing_columns)
    )


def extract_campaign_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract campaign parameters from each session's landing request."""
    landings = join_session_logs(spark, data_dir).select(
        "root_session_id", "query_parameters"
    )
    return campaigns.extract_campaign_params(landings)


def derive_attribution_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's stored attribution ID and the ID derived from its landing URL."""
    tagged_sessions = campaigns.extract_campaign_params(
        join_session_logs(spark, data_dir), campaigns.AD_TAGS
    )
    derived_df = campaigns.derive_attribution_id(tagged_sessions)
    return derived_df.select(
        "root_session_id", "ad_attribution_id", "derived_attribution_id"
    )


def previous_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad session with the ad from the user's previous ad session."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return touches.with_previous_ad(
        attribution.get_all_ad_sessions(warehouse), warehouse.hot_users
    )


def ad_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions where a user's ad changes."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return touches.find_ad_change_points(
        attribution.get_all_ad_sessions(warehouse), warehouse.hot_users
    )


def join_touch_asof(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """As-of join repeat buyers' recent payments to ad touches, dropping unmatched payments."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    cohort_payments = attribution.recent_cohort_payments(
        warehouse, AttributionOptions(as_of)
    )
    return attribution.credit(warehouse, cohort_payments).filter(
        "root_session_id is not null"
    )


def distinct_attributions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per attributed payment with its landing request, before the contact join can fan out."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    options = AttributionOptions(as_of)
    cohort_payments = checkpointed(
        attribution.recent_cohort_payments(warehouse, options)
    )
    return attribution.join_payment_landings(warehouse, cohort_payments, options)


def sort_attributions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sort attributed payments into delivery order."""
    return attribution.sort_attributions(distinct_attributions(spark, data_dir, as_of))


def semi_join_order_lines(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter the storefront's order lines to repeat buyers who paid in the last week."""
    order_lines = payments.filter_platform(table(spark, data_dir, "order_line"))
    return orders.semi_join_order_lines(
        order_lines, recent_cohort_payments(spark, data_dir, as_of)
    )


def build_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a line item from each order line."""
    return orders.build_line_items(table(spark, data_dir, "order_line"))


def collect_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each order's items into a sorted array."""
    return orders.collect_order_items(table(spark, data_dir, "order_line"))


def join_order_items(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join repeat buyers' recent payments to their order items."""
    cohort_payments = recent_cohort_payments(spark, data_dir, as_of)
    return orders.join_order_items(
        cohort_payments, order_item_arrays(spark, data_dir, as_of)
    )


def join_customer_contact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join repeat buyers' recent payments to contact data, fanning out over matching phone and postal code rows."""
    accounts, locations = Warehouse.in_folder(spark, data_dir).require(
        "dim_users", "dim_user_geolocation"
    )
    cohort_payments = recent_cohort_payments(spark, data_dir, as_of)
    return orders.join_customer_contact(
        cohort_payments, payments.filter_platform(accounts), locations
    )
