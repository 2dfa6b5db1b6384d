"""Multi-touch attribution models. `touches` is the output of `journeys.build_journey_touches`."""

from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations
from math import comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.money import sum_money
from touchledger.functions.text import matching_condition_names
from touchledger.functions.times import SECONDS_PER_DAY, seconds_between
from touchledger.operators.joins import skew_join
from touchledger.operators.journeys import JOURNEY_KEYS
from touchledger.reports.markov import compute_removal_effects
from touchledger.storage.folders import checkpointed, stored

CHANNELS = ("social", "search", "video", "display", "email", "affiliate")
OTHER_CHANNELS = "other"
PATH_SEPARATOR = " > "
STEPS_PER_CHUNK = 10_000
# Shapley values are computed on the driver from one row per channel combination, so the channel count is capped.
MAX_SHAPLEY_CHANNELS = 12


def multi_touch_credit(
    touches: DataFrame, end_share: float = 0.4, half_life_days: float = 7
) -> DataFrame:
    """Compute revenue per ad under first-touch, last-touch, linear, position-based and time-decay attribution."""
    columns = [
        "payment_id",
        "amount",
        "ad_attribution_id",
        "touch_start",
        "step_no",
        "n_steps",
    ]
    converted = checkpointed(touches.filter("payment_id is not null").select(*columns))
    n = F.col("n_steps")
    is_first = F.col("step_no") == 1
    is_last = F.col("step_no") == F.col("n_steps")
    # Measure age from the last touch, not the payment: the shares are identical and old journeys cannot underflow.
    last_touches = converted.filter(is_last).select(
        "payment_id", F.col("touch_start").alias("last_start")
    )
    age_days = (
        seconds_between(F.col("touch_start"), F.col("last_start")).cast("double")
        / SECONDS_PER_DAY
    )
    weighted = skew_join(converted, last_touches, "payment_id").withColumn(
        "weight", F.pow(0.5, age_days / half_life_days)
    )
    total_weights = weighted.groupBy("payment_id").agg(
        F.sum("weight").alias("total_weight")
    )
    middle_share = (1 - 2 * end_share) / (n - 2)
    shares = {
        "first_credit": is_first.cast("double"),
        "last_credit": is_last.cast("double"),
        "linear_credit": 1 / n,
        "position_credit": F.when(n <= 2, 1 / n)
        .when(is_first | is_last, end_share)
        .otherwise(middle_share),
        "decay_credit": F.col("weight") / F.col("total_weight"),
    }
    credit_aggs = (
        F.sum(share * F.col("amount").cast("double")).alias(name)
        for name, share in shares.items()
    )
    steps = skew_join(weighted, total_weights, "payment_id")
    return steps.groupBy("ad_attribution_id").agg(
        F.count("*").alias("touches"), *credit_aggs
    )


def conversion_paths(touches: DataFrame) -> DataFrame:
    """Compute conversion metrics per channel path, collapsing consecutive duplicate channels.

    Paths are concatenated in chunks first, so a long journey collects a few strings instead of all its touches.
    """
    channel_changes = touches.filter("not prev_ad_channel <=> ad_channel")

    def concat_path(order_col: str, value_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col],
            PATH_SEPARATOR,
        ).alias("path")

    return (
        channel_changes.groupBy(
            *JOURNEY_KEYS,
            "amount",
            F.floor(F.col("step_no") / STEPS_PER_CHUNK).alias("piece"),
        )
        .agg(concat_path("step_no", "ad_channel"))
        .groupBy(*JOURNEY_KEYS, "amount")
        .agg(concat_path("piece", "path"))
        .groupBy("path")
        .agg(
            F.count("*").alias("journeys"),
            F.count("payment_id").alias("conversions"),
            sum_money("amount").alias("revenue"),
        )
        .withColumn("conversion_rate", F.col("conversions") / F.col("journeys"))
    )


def compute_markov_attribution(
    touches: DataFrame, tag: str = "utm_campaign"
) -> DataFrame:
    """Attribute revenue to the values of `tag`, at any cardinality, in proportion to their Markov removal effects."""
    prev_tag = f"prev_{tag}"
    is_last = F.col("step_no") == F.col("n_steps")
    steps = checkpointed(
        touches.select(
            *JOURNEY_KEYS,
            tag,
            prev_tag,
            F.when(is_last, F.col("amount")).alias("amount"),
        )
    )
    transitions = steps.groupBy(
        F.col(prev_tag).alias("source"), F.col(tag).alias("target")
    ).agg(
        F.count("*").alias("moves"),
        F.count("amount").alias("paid"),
        sum_money("amount").alias("revenue"),
    )
    transitions = stored(transitions)
    effects = stored(compute_removal_effects(transitions).toDF(tag, "removal_effect"))
    (revenue,), (total_effect,) = (
        transitions.agg(F.sum("revenue")).first(),
        effects.agg(F.sum("removal_effect")).first(),
    )
    journey_counts = (
        steps.select(tag, *JOURNEY_KEYS)
        .distinct()
        .groupBy(tag)
        .agg(F.count("*").alias("journeys"))
    )
    credit = F.col("removal_effect") * float(revenue or 0) / (total_effect or 1)
    return journey_counts.join(effects, tag).withColumn("credited_revenue", credit)


def compute_shapley_attribution(
    touches: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute each channel's mean marginal contribution to the conversion rate over all channel orderings.

    Spark aggregates journeys to one row per channel combination; the driver computes Shapley values from those few rows.
    """
    players = [*channels, OTHER_CHANNELS]
    if len(players) > MAX_SHAPLEY_CHANNELS:
        raise ValueError(
            f"name at most {MAX_SHAPLEY_CHANNELS - 1} channels; the rest play as {OTHER_CHANNELS!r}"
        )
    player = F.when(F.col("ad_channel").isin(*channels), F.col("ad_channel")).otherwise(
        OTHER_CHANNELS
    )
    coalition_stats = (
        touches.groupBy(*JOURNEY_KEYS)
        .agg(
            matching_condition_names(
                {name: F.bool_or(player == name) for name in players}
            ).alias("players")
        )
        .groupBy("players")
        .agg(F.count("*").alias("journeys"), F.count("payment_id").alias("conversions"))
        .collect()
    )

    @cache
    def compute_conversion_rate(coalition: frozenset[str]) -> float:
        subsets = [row for row in coalition_stats if coalition.issuperset(row.players)]
        return sum(row.conversions for row in subsets) / (
            sum(row.journeys for row in subsets) or 1
        )

    columns = {
        "ad_channel": players,
        "journeys": [
            sum(row.journeys for row in coalition_stats if name in row.players)
            for name in players
        ],
        "shapley_value": [
            shapley_value(name, players, compute_conversion_rate) for name in players
        ],
    }
    return touches.sparkSession.createDataFrame(pa.table(columns))


def shapley_value(
    player: str, players: Sequence[str], value_fn: Callable[[frozenset[str]], float]
) -> float:
    """Return the marginal contribution of `player`, averaged within and then across coalition sizes."""
    other_players = [name for name in players if name != player]
    weighted_contributions = (
        (value_fn(frozenset([player, *coalition])) - value_fn(frozenset(coalition)))
        / comb(len(other_players), size)
        for size in range(len(players))
        for coalition in combinations(other_players, size)
    )
    return sum(weighted_contributions) / len(players)
