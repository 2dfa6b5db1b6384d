"""Data quality checks for the attribution source tables: referential integrity, freshness and drop-off per filter."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.money import sum_money
from touchledger.functions.times import whole_seconds_between
from touchledger.operators import payments, touches
from touchledger.operators.attribution import AttributionOptions, get_all_ad_sessions
from touchledger.operators.joins import skew_join
from touchledger.sources.warehouse import ATTRIBUTION_TABLES, Warehouse
from touchledger.storage.folders import checkpointed


class Key(NamedTuple):
    table: str
    column: str


# Foreign keys, each paired with the key it references.
FOREIGN_KEY_CHECKS = {
    "session_without_log": (
        Key("session_starts", "root_session_id"),
        Key("interaction_logs", "id"),
    ),
    "checkout_without_session": (
        Key("guest_payments", "root_session_id"),
        Key("session_starts", "root_session_id"),
    ),
    "order_without_lines": (Key("payments", "order_id"), Key("order_line", "order_id")),
    "buyer_without_account": (Key("payments", "user_id"), Key("dim_users", "user_id")),
    "customer_without_location": (
        Key("dim_users", "customer_identifier"),
        Key("dim_user_geolocation", "customer_identifier"),
    ),
}
# Keys that should be unique.
UNIQUENESS_CHECKS = {
    "repeated_payment": Key("payments", "payment_id"),
    "repeated_account": Key("dim_users", "user_id"),
    "repeated_location": Key("dim_user_geolocation", "customer_identifier"),
}
STOREFRONT_TABLES = ("payments", "order_line", "dim_users")
# Per table: the id column used for deduplication, the event time column, and the refresh interval in seconds.
REFRESH_SPECS = {
    "payments": ("payment_id", "payment_created_at_pt", 15 * 60),
    "session_starts": ("root_session_id", "created_at_pt", 30 * 60),
}


def audit_integrity(
    warehouse: Warehouse, platform: str = payments.PLATFORM
) -> DataFrame:
    """Count the distinct keys `checked` and `failing` per check. All checks share one pre-aggregated shuffle."""
    warehouse.require(*ATTRIBUTION_TABLES)

    def select_keys(check: str, key: Key, is_source: bool) -> DataFrame:
        df = warehouse[key.table].dropna(subset=[key.column])
        if key.table in STOREFRONT_TABLES:
            df = payments.filter_platform(df, platform)
        return df.select(
            F.lit(check), F.col(key.column).cast("string"), F.lit(is_source)
        ).toDF("check_name", "key", "own")

    key_dfs = [
        select_keys(check, key, True) for check, key in UNIQUENESS_CHECKS.items()
    ]
    for check, (key, referenced_key) in FOREIGN_KEY_CHECKS.items():
        key_dfs += [
            select_keys(check, key, True),
            select_keys(check, referenced_key, False),
        ]
    key_counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("check_name", "key")
        .agg(F.count_if("own").alias("rows"), F.bool_and("own").alias("unmatched"))
        .filter("rows > 0")
    )
    is_failing = F.when(
        F.col("check_name").isin(*FOREIGN_KEY_CHECKS), F.col("unmatched")
    ).otherwise(F.col("rows") > 1)
    return (
        _add_missing_groups(
            key_counts, "check_name", [*FOREIGN_KEY_CHECKS, *UNIQUENESS_CHECKS]
        )
        .groupBy("check_name")
        .agg(F.count("key").alias("checked"), F.count_if(is_failing).alias("failing"))
    )


def compute_freshness(warehouse: Warehouse) -> DataFrame:
    """Compute ingestion lag statistics per table and load day.

    The exact percentile comes from a histogram of whole seconds, whose size does not grow with the row count.
    """

    def compute_lags(table: str) -> DataFrame:
        key, event_time, refresh_seconds = REFRESH_SPECS[table]
        lag = whole_seconds_between(F.col(event_time), F.col("loaded_at"))
        df = warehouse[table].select(key, event_time, "loaded_at").distinct()
        return df.select(
            F.lit(table).alias("source_table"),
            F.col("loaded_at").cast("date").alias("load_day"),
            lag.alias("lag"),
            (lag > refresh_seconds).alias("is_late"),
        )

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    group_columns = ["source_table", "load_day"]
    day_window = Window.partitionBy(*group_columns)
    dated_count = count_rows_where(F.col("lag").isNotNull())
    return (
        reduce(DataFrame.unionByName, map(compute_lags, REFRESH_SPECS))
        .groupBy(*group_columns, "lag", "is_late")
        .count()
        .withColumn(
            "covers_95",
            dated_count.over(day_window.orderBy("lag")) * 100
            >= dated_count.over(day_window) * 95,
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(F.col("lag").isNull()).alias("undated"),
            count_rows_where(F.col("is_late")).alias("late"),
            F.min(F.when(F.col("covers_95"), F.col("lag"))).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def compute_attribution_dropoff(
    warehouse: Warehouse, options: AttributionOptions
) -> DataFrame:
    """Report the payments, buyers and amount removed by each attribution filter, and the attributed remainder."""
    cohort = (
        payments.repeat_buyer_cohort(warehouse["guest_payments"], options.min_orders)
        .select("user_id")
        .distinct()
    )
    rules = {
        "test": payments.is_non_test(),
        "status": payments.is_revenue(),
        "platform": payments.on_platform(options.platform),
        "window": payments.in_lookback(options.as_of, options.days),
        "cohort": F.col("in_cohort"),
    }
    first_failed_rule = F.coalesce(
        *(
            F.when(~predicate.eqNullSafe(True), name)
            for name, predicate in rules.items()
        )
    )
    evaluated = checkpointed(
        skew_join(
            warehouse["payments"],
            cohort.withColumn("in_cohort", F.lit(True)),
            "user_id",
            "left",
        )
        .select(
            "payment_id",
            "user_id",
            "amount",
            "payment_created_at_pt",
            first_failed_rule.alias("stage"),
        )
        .withColumnRenamed("payment_created_at_pt", "payment_date")
        .distinct()
    )
    sessions = get_all_ad_sessions(warehouse, options.ad_source)
    with_touches = touches.join_touch_asof(
        evaluated.filter("stage is null"), sessions, warehouse.hot_users
    )
    final_stage = F.when(F.col("touch_start").isNull(), "no_touch").otherwise(
        "attributed"
    )
    funnel = evaluated.filter("stage is not null").union(
        with_touches.withColumn("stage", final_stage).select(*evaluated.columns)
    )
    return (
        _add_missing_groups(funnel, "stage", [*rules, "no_touch", "attributed"])
        .groupBy("stage")
        .agg(
            F.count("payment_id").alias("n_payments"),
            F.count_distinct("user_id").alias("buyers"),
            sum_money("amount").alias("amount"),
        )
    )


def _add_missing_groups(
    df: DataFrame, column: str, group_names: list[str]
) -> DataFrame:
    """Add one otherwise null placeholder row per group, so that empty groups are reported too."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(group_names)).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
