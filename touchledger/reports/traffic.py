"""Reports on query parameters and IP addresses in the request log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.times import EPOCH, seconds_between, time_literal
from touchledger.operators.campaigns import CAMPAIGN_TAGS, parse_link_parameters
from touchledger.operators.hot_keys import find_heavy_hitters
from touchledger.operators.joins import skew_join
from touchledger.operators.touches import join_session_logs

MICROS_PER_SECOND = 1_000_000
SLICE_SECONDS = 3600
HAS_IP_ADDRESS = "ip_address != ''"


def profile_query_parameters(logs: DataFrame) -> DataFrame:
    """Count occurrences, empty values, non-string values and distinct strings per site and query parameter."""
    parsed = parse_link_parameters(
        logs.select("server_name", "query_parameters"), "map<string,variant>"
    )
    value_counts = (
        parsed.select("server_name", F.explode("parameters").alias("param", "value"))
        .groupBy("server_name", "param", F.to_json("value").alias("json"))
        .count()
    )
    is_string = F.col("json").startswith('"')
    is_null = F.col("json") == "null"

    def count_hits_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        value_counts.groupBy("server_name", "param")
        .agg(
            F.sum("count").alias("hits"),
            count_hits_where(is_null | (F.col("json") == '""')).alias("empty_values"),
            count_hits_where(~is_string & ~is_null).alias("non_text_values"),
            F.count_if(is_string).alias("distinct_texts"),
        )
        .withColumn("known", F.col("param").isin(*CAMPAIGN_TAGS))
    )


def detect_click_bursts(
    sessions: DataFrame, logs: DataFrame, window_seconds: int = 600, min_clicks: int = 5
) -> DataFrame:
    """Find IPs that started at least `min_clicks` ad sessions within `window_seconds`, with their peak burst."""
    ad_sessions = sessions.select(
        "root_session_id", "user_id", "ad_attribution_id", "created_at_pt"
    )
    clicks = join_session_logs(
        ad_sessions.dropna(subset=["ad_attribution_id", "created_at_pt"]),
        logs.select("id", "ip_address").filter(HAS_IP_ADDRESS),
    )
    peaks = (
        _count_trailing_clicks(clicks, window_seconds)
        .filter(F.col("burst") >= min_clicks)
        .groupBy("ip_address")
        .agg(
            F.max("burst").alias("peak_clicks"),
            F.min_by("created_at_pt", F.struct(-F.col("burst"), "created_at_pt")).alias(
                "peak_at"
            ),
        )
    )
    return (
        skew_join(clicks, peaks, "ip_address")
        .groupBy(*peaks.columns)
        .agg(
            F.count("*").alias("n_clicks"),
            F.count_distinct("ad_attribution_id").alias("ads"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def find_heavy_hitter_ips(logs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find IPs that account for approximately `min_share` or more of all requests, with estimated `hits`."""
    return find_heavy_hitters(logs.filter(HAS_IP_ADDRESS), "ip_address", min_share)


def _count_trailing_clicks(clicks: DataFrame, window_seconds: int) -> DataFrame:
    """Count clicks in the trailing `window_seconds` (bounds inclusive) per IP and click time, as `burst`.

    The window is partitioned by IP and time slice. Clicks near the end of a slice are replicated into the next.
    """
    lookback_micros = window_seconds * MICROS_PER_SECOND
    slice_micros = max(window_seconds, SLICE_SECONDS) * MICROS_PER_SECOND
    epoch_micros = (
        seconds_between(time_literal(EPOCH), F.col("created_at_pt")) * MICROS_PER_SECOND
    ).cast("long")
    current_slice = F.expr(f"micros div {slice_micros}")
    last_slice = F.expr(f"(micros + {lookback_micros}) div {slice_micros}")
    slice_window = Window.partitionBy("ip_address", "slice").orderBy("micros")
    running_count = F.sum("count").over(
        slice_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("count").over(
        slice_window.rangeBetween(Window.unboundedPreceding, -lookback_micros - 1)
    )
    return (
        clicks.groupBy("ip_address", "created_at_pt")
        .count()
        .withColumn("micros", epoch_micros)
        .withColumn("slice", F.explode(F.sequence(current_slice, last_slice)))
        .withColumn("burst", running_count - F.coalesce(expired_count, F.lit(0)))
        .filter(F.col("slice") == current_slice)
    )
