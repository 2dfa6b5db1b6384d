"""Entry points for backfilling from CSV or SQL, the attribution job, or the response log."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from itertools import count
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.delivery.run import Run, replay, stage_purchases
from touchledger.delivery.sender import DeliveryOptions
from touchledger.operators.attribution import AttributionOptions, attributed_purchases
from touchledger.operators.events import (
    Destination,
    InvalidOptionsError,
    build_conversion_events,
    deduplicate_orders,
)
from touchledger.operators.joins import skew_join
from touchledger.operators.replies import classify_responses, aggregate_order_outcomes
from touchledger.operators.time_recovery import recover_event_times
from touchledger.sources.csv_exports import scan_csv
from touchledger.sources.sql import scan_sql
from touchledger.sources.warehouse import REQUIRED_COLUMNS, Warehouse
from touchledger.storage.folders import checkpointed, stored


@dataclass(frozen=True)
class Source:
    """A source of purchases: a `csv` file or folder if set, otherwise a `sql` query, run remotely if `jdbc` is given.

    Timestamps without an offset are interpreted in `zone`. `free_form_times` also accepts English and relative times.
    """

    csv: str | None = None
    sql: str | None = None
    jdbc: Mapping[str, str] | None = field(default=None, repr=False)
    zone: str = "UTC"
    free_form_times: bool = True

    def __post_init__(self):
        if not (self.csv or self.sql):
            raise InvalidOptionsError(
                "source", "a backfill needs a CSV path or a SQL query"
            )

    def read(self, spark: SparkSession) -> tuple[DataFrame, list[str]]:
        """Return the purchases and their sort columns. A query without `row_seq` keeps its result order."""
        if self.csv:
            return scan_csv(spark, self.csv), ["file", "record_no"]
        purchases = scan_sql(spark, self.sql, self.jdbc)
        if "row_seq" not in purchases.columns:
            purchases = purchases.withColumn("row_seq", F.monotonically_increasing_id())
        if self.jdbc and "partitionColumn" not in self.jdbc:
            # An unpartitioned JDBC read uses one connection. Materialize it so cleaning and hashing run in parallel.
            purchases = stored(purchases)
        return purchases, ["row_seq"]


@dataclass(frozen=True)
class CachedSource(Source):
    """A source that materializes its CSV records on first read, for reuse by all sources sharing the `parsed` cache.

    SQL results are not cached across runs because they need no parsing.
    """

    parsed: dict[str, tuple[DataFrame, list[str]]] = field(
        default_factory=dict, repr=False, compare=False
    )

    def read(self, spark: SparkSession) -> tuple[DataFrame, list[str]]:
        if not self.csv:
            return super().read(spark)
        if self.csv not in self.parsed:
            records, order_by = super().read(spark)
            self.parsed[self.csv] = stored(records), order_by
        return self.parsed[self.csv]


def backfill(
    spark: SparkSession,
    source: Source,
    destination: Destination,
    delivery: DeliveryOptions,
    folder: str,
    as_of: datetime | None = None,
) -> Run:
    """Send recent purchases from a CSV or SQL source as web or offline events.

    Call again to resume. A staged run does not reread the source, so it is safe to move the source in between.
    """
    run = Run(spark, folder, destination, delivery)
    if not run.is_staged:
        purchases, order_by = source.read(spark)
        as_of = as_of or datetime.now(UTC)
        if source.free_form_times:
            purchases = recover_event_times(purchases, as_of, source.zone)
        stage_purchases(run, purchases, order_by, as_of, source.zone)
    run.finish()
    return run


def backfill_attributed(
    warehouse: Warehouse,
    options: AttributionOptions,
    destination: Destination,
    delivery: DeliveryOptions,
    folder: str,
    value_column: str = "amount",
    zone: str = "UTC",
) -> Run:
    """Send repeat buyers' attributed payments, oldest first. `zone` is the warehouse's time zone."""
    warehouse_tz = ZoneInfo(zone)
    as_of = (
        options.as_of.astimezone(warehouse_tz)
        if options.as_of.tzinfo
        else options.as_of.replace(tzinfo=warehouse_tz)
    )
    local_time_options = replace(options, as_of=as_of.replace(tzinfo=None))
    attributed = attributed_purchases(
        warehouse, local_time_options, [value_column], sort=False
    )
    purchases = attributed.withColumns(
        {
            "order_no": F.col("order_id"),
            "value": F.col(value_column),
            "event_time": F.col("payment_date"),
        }
    )
    return replay(
        purchases,
        destination,
        delivery,
        folder,
        ["payment_date", "order_no"],
        as_of,
        zone,
    )


def resend_failed(
    purchases: DataFrame,
    response_log: DataFrame,
    destination: Destination,
    delivery: DeliveryOptions,
    folder: str,
    as_of: datetime,
) -> Run:
    """Resend the first valid record of each order for which every delivery to this destination failed.

    Previous resends in `folder` are added to the response log, so orders they delivered are not sent again.
    An interrupted resend is resumed instead of starting a new one.
    """
    runs = (
        Run(purchases.sparkSession, folder, destination, delivery, f"resend-{number}")
        for number in count(1)
    )
    responses = response_log.select(*REQUIRED_COLUMNS["batch_replies"])
    while (run := next(runs)).is_finished:
        responses = responses.unionByName(run.ledger().select(*responses.columns))
    if not run.is_staged:
        outcomes = aggregate_order_outcomes(
            classify_responses(
                responses.filter(F.col("namespace") == destination.namespace)
            )
        )
        failed_orders = outcomes.filter("accepted = 0").select(
            "order_id", F.col("attempts").alias("failed_batches")
        )
        events = build_conversion_events(purchases, destination, as_of, ["row_seq"])
        retry_events = skew_join(
            events.withColumn("order_id", destination.field("order_id")),
            failed_orders,
            "order_id",
        )
        run.stage(
            checkpointed(deduplicate_orders(retry_events, "row_seq")),
            ["row_seq"],
            as_of=as_of.isoformat(),
        )
    run.finish()
    return run
