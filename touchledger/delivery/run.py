"""A backfill run that can be interrupted at any point and resumed.

The run folder contains `events` (staged before the first request, so every attempt builds the same batches),
`receipts`, the `ledger` of responses and the JSON `summaries`. Runs with different names may share a folder.
"""

import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchledger.delivery.sender import DeliveryOptions, deliver_batches, small_portions
from touchledger.delivery.transport import DryRunTransport
from touchledger.operators import batching, numbering, replies
from touchledger.operators.events import (
    Destination,
    InvalidOptionsError,
    build_routed_events,
)
from touchledger.storage import folders
from touchledger.storage.tables import AppendTable


class Run:
    """The persisted state of one run and the steps that advance it: `stage`, `deliver` and `finish`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: Destination,
        delivery: DeliveryOptions,
        name: str = "backfill",
    ):
        self.spark = spark
        self.folder = folder
        self.destination = destination
        self.delivery = delivery
        self.name = name
        self._events = AppendTable(spark, f"{folder}/events")
        self._ledger = AppendTable(spark, f"{folder}/ledger")

    @property
    def is_staged(self) -> bool:
        return bool(self._events.loads(self.name))

    @property
    def is_finished(self) -> bool:
        return f"{self.name}.json" in folders.list_names(
            self.spark, f"{self.folder}/summaries"
        )

    def stage(
        self,
        events: DataFrame,
        order_by: Sequence[str],
        within: Sequence[str] = (),
        **metadata: Any,
    ) -> None:
        """Write the events in delivery order, along with the run options and any extra `metadata`.

        Range partitioning samples its input first, so `events` should be cheap to read twice.
        """
        self._events.append(
            numbering.range_partition_and_sort(events, [*within, *order_by]),
            self.name,
            run_id=uuid.uuid4().int >> 65,
            started_at=time.time(),
            options=self._options(),
            order_by=list(order_by),
            within=list(within),
            **metadata,
        )

    @cached_property
    def notes(self) -> dict[str, Any]:
        """The metadata saved by `stage`. Raises if the options changed, as that would alter batching or routing."""
        metadata = self._events.loads(self.name)[0].notes
        if metadata["options"] != self._options():
            raise InvalidOptionsError(
                "folder",
                f"the run in {self.folder} was started with other options: {metadata['options']}",
            )
        return metadata

    @cached_property
    def batched_events(self) -> DataFrame:
        """The staged events with their `batch_no` and `slot`."""
        numbered = numbering.with_positions(
            self._events.read(self.name), self.notes["within"]
        )
        return batching.assign_batches(numbered, self.delivery.batch_size)

    def deliver(self, stop_after: int | None = None) -> None:
        """Send the batches not yet in the ledger, up to batch number `stop_after`. Failed batches are not retried."""
        within = self.notes["within"]
        previous_loads = self._ledger.loads(self.name)
        if any(load.notes["complete"] for load in previous_loads):
            return
        pending = self.batched_events
        if stop_after is not None:
            pending = pending.filter(F.col("batch_no") <= stop_after)
        if previous_loads:
            pending = pending.join(self.ledger(), [*within, "batch_no"], "left_anti")
        requests = batching.build_requests(
            pending, self.destination, within, self.notes["order_by"]
        )
        requests = requests.drop(
            "event_ids", *batching.build_envelope(self.destination)
        )
        responses = deliver_batches(
            requests, self.delivery, f"{self.folder}/receipts/{self.name}", within
        )
        run_id = F.lit(self.notes["run_id"]).cast("long")
        metadata_columns = {
            "batch_id": F.xxhash64(run_id, *within, "batch_no"),
            "run_id": run_id,
            "mode": F.lit(self.destination.mode),
            "namespace": F.lit(self.destination.namespace),
            "start_no": F.lit(len(previous_loads) + 1),
        }
        classified = replies.with_warnings(
            replies.classify_responses(responses.withColumns(metadata_columns))
        )
        with small_portions(self.spark):
            self._ledger.append(classified, self.name, complete=stop_after is None)

    def ledger(self) -> DataFrame:
        """Return one row per posted batch: the response log columns plus its outcome, error and warnings."""
        return self._ledger.read(self.name)

    def outcomes(self) -> DataFrame:
        """Return every posted event with its `batch_no` and that batch's `outcome`."""
        join_keys = [*self.notes["within"], "batch_no"]
        events = self.batched_events.drop("slot")
        return events.join(
            self.ledger().select(*join_keys, "outcome"), join_keys
        ).select(*events.columns, "outcome")

    def summary(self) -> DataFrame:
        """Return the run's counts across all attempts."""
        return summarize_run(
            self.ledger(), self.destination, self.notes.get("processed")
        )

    def finish(self) -> dict[str, Any]:
        """Send the remaining batches and write the JSON summary. A finished run just returns its saved summary."""
        self.deliver()
        path = f"{self.folder}/summaries/{self.name}.json"
        if not self.is_finished:
            counts = self.summary().first().asDict()
            folders.write_json_atomically(
                self.spark,
                path,
                counts | {"duration": int(time.time() - self.notes["started_at"])},
            )
        return folders.read_json(self.spark, path)

    def _options(self) -> dict[str, Any]:
        """A rehearsal counts as other options, or a real run in its folder would seem to be sent already."""
        is_dry_run = isinstance(self.delivery.transport, DryRunTransport)
        return asdict(self.destination) | {
            "batch_size": self.delivery.batch_size,
            "dry_run": is_dry_run,
        }


def stage_purchases(
    run: Run,
    purchases: DataFrame,
    order_by: Sequence[str],
    as_of: datetime | None = None,
    zone: str = "UTC",
    shard_digits: int = 0,
) -> Run:
    """Validate, hash and stage raw purchases, reading them once. An already staged run keeps its events and `as_of`.

    With `shard_digits`, events are sharded by event id and batched per shard instead of across the whole run.
    """
    if not run.is_staged:
        as_of = as_of or datetime.now(UTC)
        routed = build_routed_events(purchases, run.destination, as_of, order_by, zone)
        observation = Observation()
        # There is no shuffle between the observation and the write, so retried tasks are not double-counted.
        observed = routed.observe(observation, F.count("*").alias("purchases"))
        events = folders.stored(observed.filter("kept").drop("kept"))
        if shard_digits:
            events = batching.shard_events(events, shard_digits)
        within = ["shard"] if shard_digits else []
        run.stage(
            events,
            order_by,
            within,
            as_of=as_of.isoformat(),
            processed=observation.get["purchases"],
        )
    return run


def replay(
    purchases: DataFrame,
    destination: Destination,
    delivery: DeliveryOptions,
    folder: str,
    order_by: Sequence[str],
    as_of: datetime | None = None,
    zone: str = "UTC",
    shard_digits: int = 0,
) -> Run:
    """Stage and deliver raw purchases, writing the ledger and summary to `folder`. Call again to resume."""
    run = Run(purchases.sparkSession, folder, destination, delivery)
    stage_purchases(run, purchases, order_by, as_of, zone, shard_digits).finish()
    return run


def summarize_run(
    ledger: DataFrame, destination: Destination, processed: int | None = None
) -> DataFrame:
    """Return one row of counts, where processed = kept + skipped and kept = sent + failed."""
    totals = ledger.agg(
        replies.count_events_where(replies.was_sent()).alias("sent"),
        replies.count_events_where(~replies.was_sent()).alias("failed"),
    )
    kept_count = F.col("sent") + F.col("failed")
    processed_count = kept_count if processed is None else F.lit(processed).cast("long")
    return totals.select(
        F.lit(destination.mode).alias("mode"),
        processed_count.alias("processed"),
        kept_count.alias("kept"),
        "sent",
        (processed_count - kept_count).alias("skipped"),
        "failed",
        F.lit(destination.in_test_mode).alias("test"),
        (F.col("failed") == 0).alias("success"),
    )
