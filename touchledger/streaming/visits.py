"""Sessionize the streaming request log into visits.

Requests are bucketed into time slots as long as the inactivity gap, so a browser's requests in one slot always
belong to the same visit. The job stores one partial aggregate per browser and slot instead of raw requests.
A late-arriving request can still merge two visits, and each browser has at most 48 rows per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.times import epoch_seconds, seconds_between
from touchledger.operators.campaigns import (
    AD_TAGS,
    derive_attribution_id,
    extract_campaign_params,
)
from touchledger.storage.folders import checkpointed
from touchledger.storage.tables import KeyedTable
from touchledger.streaming.job import StreamJob

GAP_SECONDS = 30 * 60

# `visit` is populated only in the first slot of each visit.
SLOT_SCHEMA = """
    guest_id string, slot bigint, landing struct<at: timestamp_ntz, id: bigint>, last_at timestamp_ntz, hits bigint,
    first_ad struct<at: timestamp_ntz, id: bigint, ad: string>,
    visit struct<ended_at: timestamp_ntz, hits: bigint, ad: string>
"""


class Visits(StreamJob):
    """Tracks each browser's visits with their landing request, start and end times, hit count and first ad."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.slots = KeyedTable(
            spark, f"{folder}/slots", SLOT_SCHEMA, ["guest_id", "slot"]
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        requests = logs.filter("created_at_pt is not null and guest_id != ''")
        event_time = F.col("created_at_pt").alias("at")
        attribution_id = F.col("derived_attribution_id")
        return derive_attribution_id(extract_campaign_params(requests, AD_TAGS)).select(
            "guest_id",
            F.floor(epoch_seconds(F.col("created_at_pt")) / GAP_SECONDS).alias("slot"),
            F.struct(event_time, "id").alias("landing"),
            F.col("created_at_pt").alias("last_at"),
            F.lit(1).alias("hits"),
            F.when(
                attribution_id.isNotNull(),
                F.struct(event_time, "id", attribution_id.alias("ad")),
            ).alias("first_ad"),
            F.lit(True).alias("changed"),
        )

    def absorb(self, batch_df: DataFrame, name: str) -> None:
        if self.slots.has_load(name):
            return
        incoming_slots = checkpointed(_merge_slots(batch_df))
        existing_slots = (
            self.slots.read(matching=incoming_slots.select("guest_id"))
            .drop("visit")
            .withColumn("changed", F.lit(False))
        )
        self.slots.upsert(
            _recompute_changed_visits(
                _merge_slots(existing_slots.unionByName(incoming_slots))
            ),
            name,
        )

    def result(self) -> DataFrame:
        visit_starts = self.slots.read().filter("visit is not null")
        return visit_starts.select(
            F.col("landing.id").alias("landing_id"),
            "guest_id",
            F.col("landing.at").alias("started_at"),
            "visit.*",
        )


def _merge_slots(slots: DataFrame) -> DataFrame:
    agg_funcs = {
        "landing": F.min,
        "last_at": F.max,
        "hits": F.sum,
        "first_ad": F.min,
        "changed": F.bool_or,
    }
    return slots.groupBy("guest_id", "slot").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _recompute_changed_visits(slots: DataFrame) -> DataFrame:
    """Return all slots of each visit that contains a changed slot, with the visit's totals in its first slot."""
    guest_window = Window.partitionBy("guest_id").orderBy("slot")
    gap = seconds_between(F.lag("last_at").over(guest_window), F.col("landing.at"))
    visit_window = Window.partitionBy("guest_id", "visit_no")
    visit_totals = F.struct(
        F.max("last_at").over(visit_window).alias("ended_at"),
        F.sum("hits").over(visit_window).alias("hits"),
        F.min("first_ad").over(visit_window)["ad"].alias("ad"),
    )
    return (
        slots.withColumn("opens", gap.isNull() | (gap > GAP_SECONDS))
        .withColumn("visit_no", F.count_if("opens").over(guest_window))
        .withColumns(
            {
                "visit": F.when(F.col("opens"), visit_totals),
                "changed": F.bool_or("changed").over(visit_window),
            }
        )
        .filter("changed")
    )
