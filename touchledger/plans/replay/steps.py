"""Delivery ledgers and summaries produced by dry runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchledger.delivery.backfill import backfill_attributed
from touchledger.delivery.run import Run, replay
from touchledger.operators.attribution import AttributionOptions
from touchledger.operators.events import EVENT_FIELDS, Destination
from touchledger.plans.defaults import AS_OF, DATASET, PIXEL, dry_run, table
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import generate_folder_path

_OUTCOME_COLUMNS = ("batch_no", "n_events", "order_ids", "outcome", "failure_kind")


def deliver_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run an offline replay and return the raw response to each batch."""
    ledger = _run_replay(spark, data_dir, DATASET, as_of).ledger()
    return ledger.select("batch_no", "n_events", "status", "body", "transport_error")


def run_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run an offline replay and return its summary counts."""
    return _run_replay(spark, data_dir, DATASET, as_of).summary()


def replay_web(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a web replay and return each batch with its order IDs and outcome."""
    return _run_replay(spark, data_dir, PIXEL, as_of).ledger().select(*_OUTCOME_COLUMNS)


def replay_offline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run an offline replay and return each batch with its order IDs and outcome."""
    return (
        _run_replay(spark, data_dir, DATASET, as_of).ledger().select(*_OUTCOME_COLUMNS)
    )


def replay_attributed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay repeat buyers' attributed payments as offline events, which do not require a click signal."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    run = backfill_attributed(
        warehouse,
        AttributionOptions(as_of),
        DATASET,
        dry_run(spark),
        generate_folder_path(spark, "run"),
    )
    return run.outcomes().select(*EVENT_FIELDS[DATASET.mode])


def _run_replay(
    spark: SparkSession, data_dir: str, destination: Destination, as_of: datetime
) -> Run:
    purchases = table(spark, data_dir, "purchases")
    delivery = dry_run(spark, failing=True)
    return replay(
        purchases,
        destination,
        delivery,
        generate_folder_path(spark, "run"),
        ["row_seq"],
        as_of,
    )
