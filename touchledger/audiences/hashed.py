"""Build and export a buyer audience for the ad platform, using hashed identifiers only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.money import sum_usd
from touchledger.operators.events import deduplicate_orders


def build_buyer_audience(offline_events: DataFrame) -> DataFrame:
    """Return one row per hashed email with its order count, USD value, and latest phone and postal code hashes."""
    hash_columns = ("match_keys.em", "match_keys.ph", "match_keys.zp")
    orders = offline_events.select(
        "order_id", "row_seq", "event_time", "value", "currency", *hash_columns
    )

    def latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct("event_time", "row_seq"))
        ).alias(name)

    return (
        deduplicate_orders(orders, "row_seq")
        .filter("em is not null")
        .groupBy("em")
        .agg(
            latest_non_null("ph"),
            latest_non_null("zp"),
            F.count("*").alias("orders"),
            sum_usd().alias("usd_value"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def export_audience(audience: DataFrame, path: str) -> DataFrame:
    """Write the audience as CSV to a new folder, sorted by descending value, and read it back."""
    audience.orderBy(F.desc("usd_value"), "em").write.csv(path, header=True)
    return audience.sparkSession.read.csv(path, audience.schema, header=True)
