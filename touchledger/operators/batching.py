"""Split events into batches and serialise each batch as a JSON request."""

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.events import EVENT_FIELDS, Destination
from touchledger.operators.numbering import number_rows
from touchledger.operators.routing import OFFLINE

# The number of events in a full request.
BATCH_SIZE = 400


def batch_events(
    events: DataFrame,
    order_by: Sequence[str],
    size: int = BATCH_SIZE,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Split ordered events into batches of `size` per `partition_by` group. A group's last batch may be smaller."""
    return assign_batches(number_rows(events, order_by, partition_by), size)


def assign_batches(numbered: DataFrame, size: int) -> DataFrame:
    """Replace `position` with `batch_no` and `slot`, both 1-based."""
    if size < 1:
        raise ValueError("a batch holds at least one event")
    columns = {
        "batch_no": F.expr(f"position div {size:d} + 1"),
        "slot": (F.col("position") % size + 1).cast("int"),
    }
    return numbered.withColumns(columns).drop("position")


def shard_events(events: DataFrame, hex_digits: int = 1) -> DataFrame:
    """Add `shard` from the event id's leading hex digits, so duplicates of an order share a shard."""
    return events.withColumn(
        "shard", F.conv(F.substring("event_id", 1, hex_digits), 16, 10).cast("int")
    )


def build_envelope(destination: Destination) -> dict[str, str]:
    """Return the request-level fields: the offline upload tag, or the pixel's test code in test mode."""
    if destination.mode == OFFLINE:
        return {"upload_tag": destination.upload_tag}
    if destination.in_test_mode:
        return {
            "test_event_code": f"TEST_{zlib.crc32(destination.namespace.encode()):08x}"
        }
    return {}


def build_requests(
    batched: DataFrame,
    destination: Destination,
    partition_by: Sequence[str] = (),
    bounds: Sequence[str] = (),
) -> DataFrame:
    """Build one row per batch with its event ids, request `path` and JSON `body`. No access token is included.

    Each column in `bounds` is reported for the batch's first and last event. No group exceeds the batch size.
    """
    event_json = F.to_json(
        F.struct(*EVENT_FIELDS[destination.mode]), {"ignoreNullFields": "true"}
    ).alias("json")
    entry = F.struct(
        "slot",
        event_json,
        "event_id",
        destination.field("order_id"),
        F.struct(*bounds).alias("bounds"),
    )
    batches = batched.groupBy(*partition_by, "batch_no").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    envelope = build_envelope(destination)
    body_prefix = json.dumps(envelope | {"data": []}).removesuffix("]}")
    body = F.concat(F.lit(body_prefix), F.array_join("entries.json", ","), F.lit("]}"))
    boundaries = {
        "first": F.element_at("entries", 1),
        "last": F.element_at("entries", -1),
    }
    return batches.select(
        *partition_by,
        "batch_no",
        F.size("entries").cast("long").alias("n_events"),
        *(
            event["bounds"][name].alias(f"{prefix}_{name}")
            for name in bounds
            for prefix, event in boundaries.items()
        ),
        F.col("entries.event_id").alias("event_ids"),
        F.col("entries.order_id").alias("order_ids"),
        F.lit(f"{destination.api_version}/{destination.namespace}/events").alias(
            "path"
        ),
        *(F.lit(value).alias(name) for name, value in envelope.items()),
        body.alias("body"),
    )
