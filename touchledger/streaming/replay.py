"""Streaming delivery of purchases. Each micro-batch is a resumable run, and all runs share one ledger."""

import re
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.delivery.run import Run
from touchledger.delivery.sender import DeliveryOptions
from touchledger.operators import replies
from touchledger.operators.events import (
    EVENT_FIELDS,
    Destination,
    build_conversion_events,
    build_routed_events,
)
from touchledger.sources.csv_exports import scan_csv
from touchledger.storage.folders import checkpointed, stored
from touchledger.storage.tables import AppendTable, KeyedTable
from touchledger.streaming.job import StreamJob, get_state_partition_settings

_DEDUP_SALT_BUCKETS = 256
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
FILE_SCHEMA = "file string, processed bigint, sent bigint, skipped bigint, failed bigint, batches bigint, orders bigint"


class _ReplayJob(StreamJob):
    """Base class for replay jobs. Event age is relative to `as_of`, or to each micro-batch's timestamp if unset."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: Destination,
        delivery: DeliveryOptions,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, folder)
        self.destination = destination
        self.delivery = delivery
        self.as_of = as_of

    def run(self, name: str) -> Run:
        return Run(self.spark, self.folder, self.destination, self.delivery, name)


class PurchaseReplay(_ReplayJob):
    """Deduplicates a purchase stream and sends the first valid record per order, however late duplicates arrive."""

    def query_settings(self) -> dict[str, str]:
        """Use RocksDB to keep state on disk instead of on the executor heap, since it has an entry per order."""
        return get_state_partition_settings(self.spark) | {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def prepare(self, purchases: DataFrame) -> DataFrame:
        """Build conversion events and deduplicate them by event ID.

        Streaming `dropDuplicates` has no map-side aggregation, so a salted first pass reduces skew from hot keys.
        """
        events = build_conversion_events(
            purchases, self.destination, self.as_of, ["row_seq"]
        )
        salted_events = events.withColumn(
            "salt", F.pmod(F.hash("row_seq"), _DEDUP_SALT_BUCKETS)
        )
        return (
            salted_events.dropDuplicates(["event_id", "salt"])
            .drop("salt")
            .dropDuplicates(["event_id"])
        )

    def absorb(self, batch_df: DataFrame, name: str) -> None:
        # Materialize even if the run is already staged: Spark commits state only when the micro-batch is consumed.
        events = checkpointed(batch_df)
        run = self.run(name)
        if not run.is_staged:
            run.stage(events, ["row_seq"])
        run.deliver()

    def result(self) -> DataFrame:
        """Return the events staged for delivery."""
        events_table = AppendTable(self.spark, f"{self.folder}/events")
        if not events_table.loads():
            return build_conversion_events(
                self.spark.range(0).toDF("row_seq"),
                self.destination,
                self.as_of,
                ["row_seq"],
            )
        return events_table.read().select(
            "row_seq", *EVENT_FIELDS[self.destination.mode]
        )


class CsvFolderReplay(_ReplayJob):
    """Sends purchases from new CSV exports, batching each file separately and recording per-file counts."""

    def query_settings(self) -> dict[str, str]:
        """Cap file listing parallelism. Spark would otherwise start one task per new file just to look up its size."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)
        }

    def prepare(self, files: DataFrame) -> DataFrame:
        """Select paths from a `feeds.watch_files` stream, which limits the number of files per micro-batch."""
        return files.select("path")

    def absorb(self, batch_df: DataFrame, name: str) -> None:
        """Deliver the purchases in the micro-batch's files and upsert the per-file counts.

        Only the paths are collected, so that the batch reader can split large files across tasks.
        """
        paths = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for (path,) in batch_df.collect()
        ]
        if not paths or self._files.has_load(name):
            return
        purchases = scan_csv(batch_df.sparkSession, paths)
        records = stored(
            build_routed_events(
                purchases, self.destination, self.as_of, ["file", "record_no"]
            )
        )
        run = self.run(name)
        if not run.is_staged:
            run.stage(
                records.filter("kept").drop("kept"), ["record_no"], within=["file"]
            )
        run.deliver()
        self._files.upsert(_compute_file_counts(records, run), name)

    def result(self) -> DataFrame:
        return self._files.read()

    @cached_property
    def _files(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/files", FILE_SCHEMA, ["file"])


def _compute_file_counts(records: DataFrame, run: Run) -> DataFrame:
    ledger = run.ledger()
    delivery_counts = ledger.groupBy("file").agg(
        replies.count_events_where(replies.was_sent()).alias("sent"),
        replies.count_events_where(~replies.was_sent()).alias("failed"),
        F.count("*").alias("batches"),
    )
    order_counts = (
        ledger.select("file", F.explode("order_ids"))
        .distinct()
        .groupBy("file")
        .agg(F.count("*").alias("orders"))
    )
    return (
        records.groupBy("file")
        .agg(F.count("*").alias("processed"))
        .join(delivery_counts.join(order_counts, "file"), "file", "left")
        .fillna(0)
        .withColumn("skipped", F.col("processed") - F.col("sent") - F.col("failed"))
    )
