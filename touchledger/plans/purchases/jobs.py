"""Jobs that build conversion events from a folder of tables without sending them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import batching, cleaning, routing
from touchledger.operators.events import Destination, build_conversion_events
from touchledger.operators.time_recovery import recover_event_times
from touchledger.plans.defaults import AS_OF, DATASET, PIXEL, export_folder, table
from touchledger.sources.csv_exports import scan_csv, with_file_ids
from touchledger.storage.folders import checkpointed


def read_purchase_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV exports into one DataFrame of string columns, even if their headers differ."""
    return with_file_ids(scan_csv(spark, export_folder(spark, data_dir)))


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve fallback columns, trim text, and parse the amount and currency of each purchase."""
    client_columns = ["ip", "user_agent", "event_source_url", *routing.CLICK_SIGNALS]
    return _load_cleaned_purchases(spark, data_dir).select(
        "row_seq", "order_id", "value", "currency", "zip", *client_columns
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric, ISO and M/d/yyyy purchase timestamps into epoch seconds."""
    purchases = cleaning.resolve_columns(table(spark, data_dir, "purchases"))
    return cleaning.parse_event_times(purchases).select("row_seq", "event_time")


def parse_free_form_times(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Parse purchase timestamps into epoch seconds, including those in free-form English or relative to `as_of`."""
    recovered_df = recover_event_times(table(spark, data_dir, "purchases"), as_of)
    return recovered_df.select("row_seq", "raw_time", "event_time", "time_form")


def hash_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each purchase's email, phone and postal code."""
    purchases = cleaning.clean_text_fields(
        cleaning.resolve_columns(table(spark, data_dir, "purchases"))
    )
    return cleaning.hash_identifiers(purchases).select("row_seq", "em", "ph", "zp")


def route_purchases(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each purchase's delivery eligibility per mode, with the first failed check as the skip reason."""
    return routing.route_rows(_load_cleaned_purchases(spark, data_dir), as_of).select(
        "row_seq", "mode", "kept", "skip_reason"
    )


def web_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a web event for each purchase in the last seven days that has a click signal."""
    return build_conversion_events(
        table(spark, data_dir, "purchases"), PIXEL, as_of, ["row_seq"]
    )


def offline_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build an offline event for each purchase in the last 62 days."""
    return build_conversion_events(
        table(spark, data_dir, "purchases"), DATASET, as_of, ["row_seq"]
    )


def web_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the JSON requests that a web run would send in test mode."""
    return _requests(web_events(spark, data_dir, as_of), PIXEL)


def offline_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the tagged JSON requests that an offline run would send."""
    return _requests(offline_events(spark, data_dir, as_of), DATASET)


def _load_cleaned_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_purchases(table(spark, data_dir, "purchases"))


def _requests(events: DataFrame, destination: Destination) -> DataFrame:
    batched_events = batching.batch_events(checkpointed(events), ["row_seq"])
    return batching.build_requests(
        batched_events, destination, bounds=["row_seq"]
    ).drop("order_ids")
