"""Incremental data mart loads. Output is written to `folder`, which defaults to a new shared folder."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.marts import channel_export
from touchledger.marts.contacts import ContactTable
from touchledger.marts.credits import AttributionTable
from touchledger.marts.deliveries import DeliveryTable
from touchledger.operators.attribution import AttributionOptions, attributed_purchases
from touchledger.operators.payments import filter_platform
from touchledger.plans.defaults import AS_OF, table
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import generate_folder_path

REFRESH_DAYS_AGO = (6, 3, 0)


def attribution_refresh_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Upsert attributed payments in three overlapping refreshes, flagging changes caused by late-arriving sessions."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    attributions = AttributionTable(
        spark, folder or generate_folder_path(spark, "credits")
    )
    for days_ago in REFRESH_DAYS_AGO:
        attributions.refresh(warehouse, as_of - timedelta(days=days_ago))
    return attributions.read()


def latest_contacts_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert monthly loads and return each user's latest phone and postal code."""
    accounts, locations = Warehouse.in_folder(spark, data_dir).require(
        "dim_users", "dim_user_geolocation"
    )
    contacts = ContactTable(spark, folder or generate_folder_path(spark, "contacts"))
    for month_filter in _build_month_filters("loaded_at", accounts, locations):
        contacts.merge(
            filter_platform(accounts).filter(month_filter),
            locations.filter(month_filter),
        )
    return contacts.read()


def order_delivery_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each order's delivery state per destination from the response log, one month at a time."""
    response_log = table(spark, data_dir, "batch_replies")
    deliveries = DeliveryTable(
        spark, folder or generate_folder_path(spark, "deliveries")
    )
    for month_filter in _build_month_filters("sent_at", response_log):
        deliveries.merge(response_log.filter(month_filter))
    return (
        deliveries.read()
        .withColumn("last_batch_id", F.col("last_batch.batch_id"))
        .drop("last_batch")
    )


def channel_purchase_export(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Export attributed purchases by channel and day, and return a manifest computed from the written files."""
    purchases = attributed_purchases(
        Warehouse.in_folder(spark, data_dir), AttributionOptions(as_of), sort=False
    )
    exported_df = channel_export.export_by_channel(
        purchases, folder or generate_folder_path(spark, "channels"), channel
    )
    return channel_export.build_manifest(exported_df)


def _build_month_filters(column: str, *tables: DataFrame) -> list[Column]:
    """Build a filter for each calendar month in `column`, oldest first, using ranges to allow predicate pushdown."""
    timestamp = F.col(column)
    month_starts = reduce(
        DataFrame.union,
        (df.select(F.trunc(timestamp.cast("date"), "month")) for df in tables),
    ).distinct()
    return [
        (timestamp >= start) & (timestamp < F.add_months(F.lit(start), 1))
        for (start,) in sorted(month_starts.collect())
    ]
