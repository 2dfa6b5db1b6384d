"""Dry runs of each backfill type over a folder of tables, and reports on its response log.

Each run executes end to end and writes a ledger and a summary to a new shared folder. To send real requests,
call the functions in `touchledger.delivery` with an `HttpTransport`.
"""

from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.delivery.backfill import (
    Source,
    backfill,
    backfill_attributed,
    resend_failed,
)
from touchledger.delivery.configs import run_configs
from touchledger.delivery.run import Run, replay, stage_purchases
from touchledger.delivery.transport import get_dry_run_calls
from touchledger.operators import replies
from touchledger.operators.attribution import AttributionOptions, credited_payments
from touchledger.operators.events import EVENT_FIELDS, Destination
from touchledger.plans.defaults import (
    AS_OF,
    DATASET,
    PIXEL,
    dry_run,
    export_folder,
    purchases_query,
    table,
)
from touchledger.plans.purchases.jobs import read_purchase_csv
from touchledger.reports import delivery as reports
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import generate_folder_path


def replay_web_from_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the last seven days of CSV purchases as web events, returning each with its batch and batch outcome."""
    return _replay_csv(spark, data_dir, PIXEL, as_of)


def replay_offline_from_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the last 62 days of CSV purchases as offline events, returning each with its batch and batch outcome."""
    return _replay_csv(spark, data_dir, DATASET, as_of)


def replay_web_from_sql(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the last seven days of a SQL source as web events, returning each with its batch and batch outcome."""
    return _replay_sql(spark, data_dir, PIXEL, as_of)


def replay_offline_from_sql(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the last 62 days of a SQL source as offline events, returning each with its batch and batch outcome."""
    return _replay_sql(spark, data_dir, DATASET, as_of)


def replay_with_free_form_times(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the offline backfill from SQL, including purchases with free-form English or relative timestamps."""
    source = Source(sql=purchases_query(data_dir))
    return backfill(
        spark,
        source,
        DATASET,
        dry_run(spark),
        generate_folder_path(spark, "run"),
        as_of,
    ).outcomes()


def replay_attributed_purchases(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay repeat buyers' attributed payments as web events and return the events sent."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    run = backfill_attributed(
        warehouse,
        AttributionOptions(as_of),
        PIXEL,
        dry_run(spark),
        generate_folder_path(spark, "run"),
    )
    return run.outcomes().select(*EVENT_FIELDS[PIXEL.mode])


def replay_configured_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one replay per row of `replay_configs` and return its counts or its config validation error."""
    get_csv_folder = cache(partial(export_folder, spark, data_dir))
    configs = table(spark, data_dir, "replay_configs")
    delivery = dry_run(spark, failing=True)
    return run_configs(
        configs,
        get_csv_folder,
        purchases_query(data_dir),
        delivery,
        generate_folder_path(spark, "runs"),
        as_of,
    )


def replay_resume_after_stop(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stop an offline run halfway, restart it twice, and return its ledger with the request count per batch."""
    purchases = table(spark, data_dir, "purchases")
    folder = generate_folder_path(spark, "run")
    delivery = dry_run(spark, failing=True, recorded=True)
    initial_run = stage_purchases(
        Run(spark, folder, DATASET, delivery), purchases, ["row_seq"], as_of
    )
    initial_run.deliver(
        stop_after=(initial_run.batched_events.agg(F.max("batch_no")).first()[0] or 0)
        // 2
    )
    replay(purchases, DATASET, delivery, folder, ["row_seq"])
    ledger = replay(purchases, DATASET, delivery, folder, ["row_seq"]).ledger()
    request_counts = (
        get_dry_run_calls(spark, delivery.transport)
        .groupBy("batch_no")
        .agg(F.count("*").alias("posts"))
    )
    columns = [
        "batch_no",
        "n_events",
        "first_row_seq",
        "last_row_seq",
        "outcome",
        "start_no",
    ]
    return ledger.select(*columns).join(request_counts, "batch_no", "left")


def resend_failed_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resend and return undelivered orders from failed batches that are still within the replay window."""
    purchases, response_log = Warehouse.in_folder(spark, data_dir).require(
        "purchases", "batch_replies"
    )

    def resend(destination: Destination) -> DataFrame:
        run = resend_failed(
            purchases,
            response_log,
            destination,
            dry_run(spark),
            generate_folder_path(spark, "resend"),
            as_of,
        )
        event_columns = [
            "order_id",
            "row_seq",
            "event_id",
            "event_time",
            destination.field("value"),
        ]
        namespace = F.lit(destination.namespace).alias("namespace")
        return run.batched_events.select(
            namespace, *event_columns, "failed_batches", "batch_no"
        )

    return reduce(DataFrame.unionByName, map(resend, (PIXEL, DATASET)))


def sharded_event_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a sharded offline replay and return each event's shard, batch and slot.

    Duplicates of an order are routed to the same sender.
    """
    purchases = table(spark, data_dir, "purchases")
    run = replay(
        purchases,
        DATASET,
        dry_run(spark),
        generate_folder_path(spark, "run"),
        ["row_seq"],
        as_of,
        shard_digits=1,
    )
    return run.batched_events.select("row_seq", "event_id", "shard", "batch_no", "slot")


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify previously sent batches as accepted or failed, with the failure reason."""
    classified_df = replies.classify_responses(table(spark, data_dir, "batch_replies"))
    return classified_df.select(
        "batch_id", "n_events", "outcome", "failure_kind", "error_code", "error_message"
    )


def response_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the warnings from responses to accepted batches."""
    warnings = replies.explode_warnings(
        replies.classify_responses(table(spark, data_dir, "batch_replies"))
    )
    return warnings.select("batch_id", "message_no", "run_id", "namespace", "message")


def past_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary counts of each past run from the response log."""
    return reports.summarize_runs(table(spark, data_dir, "batch_replies"))


def unsent_order_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize eligible orders that were never accepted, by the date their replay window expires."""
    purchases, response_log = Warehouse.in_folder(spark, data_dir).require(
        "purchases", "batch_replies"
    )
    return reports.summarize_unsent_backlog(
        purchases, response_log, (PIXEL, DATASET), as_of
    )


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of consecutive batch failures per destination, with their recovery times."""
    return reports.detect_outages(table(spark, data_dir, "batch_replies"))


def run_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each past run's batch failure reasons by failed event count, descending."""
    return reports.rank_failure_reasons(table(spark, data_dir, "batch_replies"))


def unreported_campaign_revenue(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report how much of each campaign's revenue reached the ad platform, and where the rest was dropped."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    attributed_payments = credited_payments(warehouse, ["utm_campaign"])
    return reports.compute_unreported_revenue(
        attributed_payments, *warehouse.require("purchases", "batch_replies"), as_of
    )


def _replay_csv(
    spark: SparkSession, data_dir: str, destination: Destination, as_of: datetime
) -> DataFrame:
    records = read_purchase_csv(spark, data_dir)
    delivery = dry_run(spark, failing=True)
    return replay(
        records,
        destination,
        delivery,
        generate_folder_path(spark, "run"),
        ["file_id", "record_no"],
        as_of,
    ).outcomes()


def _replay_sql(
    spark: SparkSession, data_dir: str, destination: Destination, as_of: datetime
) -> DataFrame:
    source = Source(sql=purchases_query(data_dir), free_form_times=False)
    delivery = dry_run(spark, failing=True)
    return backfill(
        spark, source, destination, delivery, generate_folder_path(spark, "run"), as_of
    ).outcomes()
