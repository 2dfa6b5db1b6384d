"""Estimate campaign reach (distinct browsers) using sketches whose size does not grow with the audience."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import week_start
from touchledger.operators.campaigns import extract_campaign_params
from touchledger.operators.numbering import number_rows

# 2^14 buckets give a standard error below 1%.
SKETCH_BITS = 14
CAMPAIGNS_PER_BLOCK = 64


def filter_campaign_hits(logs: DataFrame) -> DataFrame:
    """Return the requests that have both a `guest_id` and a `utm_campaign`."""
    browser_hits = logs.select("guest_id", "created_at_pt", "query_parameters").filter(
        "guest_id != ''"
    )
    return extract_campaign_params(browser_hits, ["utm_campaign"]).filter(
        "utm_campaign is not null"
    )


def build_daily_sketches(logs: DataFrame) -> DataFrame:
    """Aggregate `hits` and a HyperLogLog `sketch` of browsers per campaign and day, to store instead of the raw log."""
    return (
        filter_campaign_hits(logs)
        .filter("created_at_pt is not null")
        .groupBy("utm_campaign", F.col("created_at_pt").cast("date").alias("day"))
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_agg("guest_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_campaign_reach(sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_sketches` output into daily, weekly and overall hits and estimated reach per campaign."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start(F.col("day")),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("utm_campaign", "grain", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("hits").alias("hits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
        )
        .drop("start")
    )


def estimate_audience_overlap(logs: DataFrame) -> DataFrame:
    """Estimate the number of browsers in the union and intersection of each pair of campaigns.

    Each campaign is aggregated into one theta sketch, which avoids a self-join on browsers. Sketches are grouped
    into blocks and the blocks are joined, so each sketch is shuffled once per block rather than once per campaign.
    """
    sketch = F.theta_sketch_agg("guest_id", SKETCH_BITS).alias("sketch")
    numbered_sketches = number_rows(
        filter_campaign_hits(logs).groupBy("utm_campaign").agg(sketch), ["utm_campaign"]
    )
    last_block = max(numbered_sketches.count() - 1, 0) // CAMPAIGNS_PER_BLOCK
    block = F.col("block")
    blocks = numbered_sketches.groupBy(
        F.floor(F.col("position") / CAMPAIGNS_PER_BLOCK).alias("block")
    )
    blocks = blocks.agg(
        F.collect_list(F.struct("utm_campaign", "sketch")).alias("members")
    )
    num_partitions = (last_block + 1) * (last_block + 2)
    left_blocks = blocks.select(
        block, F.explode(F.sequence(block, F.lit(last_block))), "members"
    ).toDF("i", "j", "earlier")
    right_blocks = blocks.select(
        F.explode(F.sequence(F.lit(0), block)), block, "members"
    ).toDF("i", "j", "later")
    pairs = (
        left_blocks.repartition(num_partitions, "i", "j")
        .join(
            right_blocks.repartition(num_partitions, "i", "j").hint("merge"), ["i", "j"]
        )
        .select(F.inline("earlier").alias("campaign_a", "a"), "later")
        .select("campaign_a", "a", F.inline("later").alias("campaign_b", "b"))
        .filter("campaign_a < campaign_b")
    )
    estimates = pairs.select(
        "campaign_a",
        "campaign_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS)).alias(
            "in_either"
        ),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("in_both"),
    )
    return estimates.withColumn("in_both", F.least("in_both", "in_either"))
