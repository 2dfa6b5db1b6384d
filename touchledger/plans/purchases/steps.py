"""Individual event-building steps, for inspecting how each rule affects a feed."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators import batching, cleaning, events, routing
from touchledger.plans.defaults import (
    AS_OF,
    DATASET,
    PIXEL,
    export_folder,
    purchases_query,
    table,
)
from touchledger.plans.purchases.jobs import offline_events, read_purchase_csv
from touchledger.sources import csv_exports
from touchledger.sources.sql import scan_sql

_REQUIRED_COLUMNS = ("row_seq", *routing.REQUIRED_FIELDS)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV export records with their file names, resolving each file's fallback columns."""
    records = cleaning.resolve_columns(
        csv_exports.scan_csv(spark, export_folder(spark, data_dir))
    )
    return records.select(
        F.substring_index("file", "/", -1).alias("file"),
        "record_no",
        *cleaning.FALLBACK_COLUMNS
    )


def scan_sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases from a SQL source, as a backfill does."""
    return scan_sql(spark, purchases_query(data_dir))


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each purchase's fallback columns to one column per field."""
    return cleaning.resolve_columns(table(spark, data_dir, "purchases")).select(
        "row_seq", *cleaning.FALLBACK_COLUMNS
    )


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's plain text fields with whitespace trimmed and blank values removed."""
    cleaned_df = cleaning.clean_text_fields(resolve_columns(spark, data_dir))
    return cleaned_df.select(
        "row_seq", *cleaning.TRIMMED_FIELDS, *cleaning.PASSTHROUGH_FIELDS
    )


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's email, or null if it is invalid."""
    return cleaning.validate_emails(resolve_columns(spark, data_dir)).select(
        "row_seq", "email"
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each purchase's phone number for hashing."""
    return cleaning.normalize_phones(resolve_columns(spark, data_dir)).select(
        "row_seq", "phone"
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each purchase's amount, returning null unless it is a positive number."""
    return cleaning.parse_amounts(resolve_columns(spark, data_dir)).select(
        "row_seq", "value"
    )


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each purchase's currency code."""
    return cleaning.normalize_currency(resolve_columns(spark, data_dir)).select(
        "row_seq", "currency"
    )


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that have an order ID, a value and a timestamp."""
    return routing.filter_required_fields(
        _load_cleaned_purchases(spark, data_dir)
    ).select(*_REQUIRED_COLUMNS)


def filter_replay_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return purchases that have all required fields and fall within the web replay window."""
    complete_purchases = filter_required_fields(spark, data_dir)
    return routing.filter_replay_window(
        complete_purchases, as_of, routing.WINDOW_DAYS[routing.WEB]
    )


def filter_attribution_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that have a click signal."""
    return routing.filter_attribution_signal(
        _load_cleaned_purchases(spark, data_dir)
    ).select("row_seq", *routing.CLICK_SIGNALS)


def route_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag each purchase as kept or skipped for a non-strict web run (no click signal required)."""
    routed_df = routing.route_rows(
        _load_cleaned_purchases(spark, data_dir), as_of, (routing.WEB,), strict=False
    )
    return routed_df.select("row_seq", "kept", "skip_reason")


def add_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event ID that identifies each purchase's order in the pixel's namespace."""
    return events.add_event_ids(
        _load_cleaned_purchases(spark, data_dir).select("row_seq", "order_id"),
        PIXEL.namespace,
    )


def build_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each purchase's buyer identity in both the web and offline schemas."""
    web_identity_df = events.build_identity(
        cleaning.hash_identifiers(_load_cleaned_purchases(spark, data_dir)), routing.WEB
    )
    return events.build_identity(web_identity_df, routing.OFFLINE).select(
        "row_seq", *events.IDENTITY_FIELD.values()
    )


def build_web_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build events for a non-strict web run (no click signal required)."""
    non_strict_pixel = replace(PIXEL, strict=False)
    return events.build_conversion_events(
        table(spark, data_dir, "purchases"), non_strict_pixel, as_of, ["row_seq"]
    )


def build_offline_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build offline events from the CSV exports."""
    return events.build_conversion_events(
        read_purchase_csv(spark, data_dir), DATASET, as_of, ["file_id", "record_no"]
    )


def batch_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign each offline event a batch and a slot within that batch."""
    return batching.batch_events(
        offline_events(spark, data_dir, as_of).select("row_seq", "event_id"),
        ["row_seq"],
    )


def _load_cleaned_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_purchases(table(spark, data_dir, "purchases"))
