"""Run each streaming job over a folder of tables, feeding all rows incrementally and restarting after each increment."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.delivery.transport import get_dry_run_calls
from touchledger.plans.defaults import AS_OF, DATASET, PIXEL, dry_run, table
from touchledger.sources.csv_exports import with_file_ids
from touchledger.storage.folders import generate_folder_path
from touchledger.streaming.attribution import (
    CurrentTouch,
    PaymentAttribution,
    RepeatBuyers,
)
from touchledger.streaming.counters import CampaignTraffic, DeliveryHealth
from touchledger.streaming.feeds import Backlog, run_backfill
from touchledger.streaming.job import StreamJob
from touchledger.streaming.replay import CsvFolderReplay, PurchaseReplay
from touchledger.streaming.visits import Visits

_WEB_PAYLOAD_SCHEMA = """
    data array<struct<event_id: string, event_time: bigint, custom_data: struct<order_id: string, value: double>>>
"""


def stream_web_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the purchase stream and return each web event the transport received, with its delivery count."""
    delivery = dry_run(spark, recorded=True)
    job = PurchaseReplay(
        spark, generate_folder_path(spark, "stream"), PIXEL, delivery, as_of
    )
    selected_events = _backfill_from_tables(job, data_dir, "purchases")
    posted_events = get_dry_run_calls(spark, delivery.transport).select(
        F.inline(F.from_json("body", _WEB_PAYLOAD_SCHEMA)["data"])
    )
    return (
        posted_events.groupBy(
            "event_id", "event_time", "custom_data.order_id", "custom_data.value"
        )
        .agg(F.count("*").alias("posts"))
        .join(selected_events.select("event_id", "row_seq"), "event_id")
        .select("event_id", "order_id", "posts", "row_seq", "event_time", "value")
    )


def stream_csv_offline_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay CSV exports from a watched folder as offline events and return per-file counts."""
    job = CsvFolderReplay(
        spark, generate_folder_path(spark, "stream"), DATASET, dry_run(spark), as_of
    )
    file_counts = run_backfill(
        job, Backlog.of_exports(table(spark, data_dir, "purchase_files"))
    )
    return with_file_ids(file_counts).drop("failed")


def stream_current_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's current ad touch from the session stream."""
    job = CurrentTouch(
        spark,
        generate_folder_path(spark, "stream"),
        table(spark, data_dir, "interaction_logs"),
    )
    return _backfill_from_tables(job, data_dir, "session_starts")


def stream_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute streamed payments to touches from the session stream, correcting for late-arriving sessions."""
    job = PaymentAttribution(
        spark,
        generate_folder_path(spark, "stream"),
        table(spark, data_dir, "interaction_logs"),
    )
    return _backfill_from_tables(job, data_dir, "payments", "session_starts")


def stream_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify repeat buyers in the checkout stream, with the time each qualified."""
    return _backfill_from_tables(
        RepeatBuyers(spark, generate_folder_path(spark, "stream")),
        data_dir,
        "guest_payments",
    )


def stream_campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tagged requests per campaign and hour from the request stream."""
    return _backfill_from_tables(
        CampaignTraffic(spark, generate_folder_path(spark, "stream")),
        data_dir,
        "interaction_logs",
    )


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failures and alerts per destination over a one-hour sliding window of the response stream."""
    return _backfill_from_tables(
        DeliveryHealth(spark, generate_folder_path(spark, "stream")),
        data_dir,
        "batch_replies",
    )


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream into visits, each with its landing ad."""
    return _backfill_from_tables(
        Visits(spark, generate_folder_path(spark, "stream")),
        data_dir,
        "interaction_logs",
    )


def _backfill_from_tables(
    job: StreamJob, data_dir: str, *table_names: str
) -> DataFrame:
    return run_backfill(
        job,
        *(
            Backlog.of_table(name, table(job.spark, data_dir, name))
            for name in table_names
        )
    )
