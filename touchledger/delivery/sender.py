"""Send requests from the executors under a global rate limit."""

import json
import time
import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchledger.delivery.transport import Request, Transport
from touchledger.operators.batching import BATCH_SIZE
from touchledger.operators.events import InvalidOptionsError
from touchledger.storage import folders
from touchledger.storage.task_files import TaskFolder

# A sender with no heartbeat for this long is considered lost.
_HEARTBEAT_TIMEOUT_S = 120
# Approximate Arrow batch size inside `small_portions`. A batch always holds at least one request, however large.
ARROW_BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_REQUEST_COLUMNS = ["receipt", "path", "body"]
_RESPONSE_SCHEMA = (
    "sent_at timestamp_ntz, status int, body string, transport_error string"
)
_RESPONSE_TYPES = {
    "sent_at": pa.timestamp("us"),
    "status": pa.int32(),
    "body": pa.string(),
    "transport_error": pa.string(),
}


@dataclass(frozen=True)
class DeliveryOptions:
    """Options for batching and sending events.

    `pause_s` is the interval between requests across all `senders`, so the default allows four batches
    per second regardless of the number of concurrent senders or available cores.
    """

    transport: Transport
    batch_size: int = BATCH_SIZE
    pause_s: float = 0.25
    senders: int = 8

    def __post_init__(self):
        if self.batch_size < 1 or self.senders < 1 or self.pause_s < 0:
            raise InvalidOptionsError(
                "delivery",
                "batch_size and senders must be at least 1, and pause_s must not be negative",
            )


@contextmanager
def small_portions(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size so that sender memory does not grow with the size of the run.

    A sender processes one request at a time but holds a whole Arrow batch in memory.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))
    try:
        yield
    finally:
        if previous_limit != str(ARROW_BATCH_BYTES):
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def deliver_batches(
    requests: DataFrame,
    delivery: DeliveryOptions,
    receipts_path: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Send each request once, replacing its `path` and `body` with the send time and the raw response.

    Each response is saved to `receipts_path` as soon as it arrives. A task retried after executor loss or a
    restart reuses the saved responses, so only an in-flight request can be sent twice.
    Batches in the same `shard` are sent in order by one sender; unsharded batches are distributed round-robin.
    Evaluate the result inside `small_portions`.
    """
    if requests.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        warnings.warn(
            "with spark.speculation on, two copies of a task may post the same batch",
            stacklevel=2,
        )
    receipts_path = folders.qualify_path(requests.sparkSession, receipts_path)
    if "shard" in within:
        partition_key = F.col("shard")
    else:
        partition_key = F.col("batch_no") - 1 + (F.hash(*within) if within else 0)
    num_senders = min(
        delivery.senders, requests.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_requests = (
        requests.withColumn("receipt", F.md5(F.to_json(F.struct(*within, "batch_no"))))
        .repartitionById(num_senders, F.pmod(partition_key, num_senders).cast("int"))
        .sortWithinPartitions("batch_no", *within)
    )

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rate_limiter = _RateLimiter(
            delivery.pause_s,
            num_senders,
            TaskContext.get().partitionId(),
            TaskFolder(f"{receipts_path}-senders"),
        )
        sender = _Sender(delivery.transport, TaskFolder(receipts_path), rate_limiter)
        for record_batch in record_batches:
            columns = record_batch.select([*_REQUEST_COLUMNS, "batch_no"]).columns
            responses = [
                sender.reply_to(*(field.as_py() for field in row))
                for row in zip(*columns)
            ]
            output_batch = record_batch.drop_columns(_REQUEST_COLUMNS)
            for name, arrow_type in _RESPONSE_TYPES.items():
                output_batch = output_batch.append_column(
                    name,
                    pa.array(
                        [response.get(name) for response in responses], arrow_type
                    ),
                )
            yield output_batch
        rate_limiter.leave()

    passthrough_schema = partitioned_requests.drop(*_REQUEST_COLUMNS).schema
    return partitioned_requests.mapInArrow(
        send_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]),
    )


class _RateLimiter:
    """Limits one sender to its share of the global rate by waiting `pause_s` per active sender between requests.

    A busy cluster may run only some senders at a time, so each writes an expiry time to a file in `heartbeats`.
    The count is conservative: a sender also counts as active just after it finishes and while it may be about to start.
    """

    def __init__(
        self, pause_s: float, senders: int, sender_id: int, heartbeats: TaskFolder
    ):
        self._pause_s = pause_s
        self._senders = senders
        self._turn = sender_id
        self._roster = heartbeats
        self._grace_s = max(senders * pause_s, 1)
        self._started_at = self._next_post_at = None

    def wait(self) -> int:
        """Block until the next request is due, then return the current time in epoch microseconds."""
        if not self._pause_s:
            return time.time_ns() // 1000
        self._announce(_HEARTBEAT_TIMEOUT_S + self._grace_s)
        if self._started_at is None:
            self._started_at = time.time()
            self._next_post_at = self._started_at + self._turn * self._pause_s
        active_senders = sum(map(self._is_at_work, range(self._senders)))
        time.sleep(max(self._next_post_at - time.time(), 0))
        now = time.time_ns() // 1000
        self._next_post_at = time.time() + active_senders * self._pause_s
        return now

    def leave(self) -> None:
        if self._pause_s:
            self._announce(0 if self._started_at is None else self._grace_s)

    def _announce(self, seconds: float) -> None:
        self._roster.write(str(self._turn), str(time.time() + seconds).encode())

    def _is_at_work(self, sender_id: int) -> bool:
        expires_at = float(self._roster.read(str(sender_id)) or 0)
        return (
            sender_id == self._turn
            or max(expires_at, self._started_at + self._grace_s) > time.time()
        )


class _Sender:
    def __init__(
        self, transport: Transport, receipts: TaskFolder, rate_limiter: _RateLimiter
    ):
        self._transport = transport
        self._receipts = receipts
        self._pace = rate_limiter

    def reply_to(self, receipt_key: str, path: str, body: str, batch_no: int) -> dict:
        if saved_response := self._receipts.read(receipt_key):
            return json.loads(saved_response)
        response = {"sent_at": self._pace.wait()}
        try:
            response["status"], response["body"] = self._transport(
                Request(path, body, batch_no)
            )
        except Exception as error:
            response["transport_error"] = f"{type(error).__name__}: {error}"
        self._receipts.write(receipt_key, json.dumps(response).encode())
        return response
