"""Persisted table of each order's delivery state per destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.identifiers import event_id
from touchledger.operators.replies import (
    FAILED,
    SENT,
    classify_responses,
    aggregate_order_outcomes,
)
from touchledger.storage.tables import AppendTable, KeyedTable

SCHEMA = """
    namespace string, order_id string, event_id string, attempts bigint, accepted bigint, state string,
    first_accepted_at timestamp_ntz, last_batch struct<sent_at: timestamp_ntz, batch_id: bigint>
"""
BATCH_COLUMNS = ("batch_id", "namespace", "sent_at", "order_ids", "outcome")


class DeliveryTable(KeyedTable):
    """Delivery state keyed by destination and order. A later failure never reverts an accepted delivery."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}/orders", SCHEMA, ["order_id", "namespace"])
        self._batches = AppendTable(spark, f"{path}/batches")

    def merge(self, reply_log: DataFrame) -> None:
        """Merge unprocessed batches into the totals. Idempotent, so loads may overlap or be replayed.

        New batches are persisted before they are aggregated, so the next call completes an interrupted merge.
        """
        if self._batches.loads():
            self._count_last_load()
            reply_log = reply_log.join(self._batches.read(), "batch_id", "left_anti")
        self._batches.append(classify_responses(reply_log).select(*BATCH_COLUMNS))
        self._count_last_load()

    def _count_last_load(self) -> None:
        load = self._batches.loads()[-1]
        if self.has_load(load.folder):
            return
        batches = self._batches.scan([load])
        new_outcomes = aggregate_order_outcomes(batches)
        existing = self.read(
            matching=batches.select(
                "namespace", F.explode("order_ids").alias("order_id")
            )
        )
        totals = (
            new_outcomes.unionByName(existing.select(*new_outcomes.columns))
            .groupBy(*self.keys)
            .agg(
                F.sum("attempts").alias("attempts"),
                F.sum("accepted").alias("accepted"),
                F.min("first_accepted_at").alias("first_accepted_at"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        derived_columns = {
            "event_id": event_id(F.col("namespace"), F.col("order_id")),
            "state": F.when(F.col("accepted") > 0, SENT).otherwise(FAILED),
        }
        self.upsert(totals.withColumns(derived_columns), load.folder)
