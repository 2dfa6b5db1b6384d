"""Export attributed purchases partitioned by channel and day, so each ad platform can be given only its own data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.storage import folders


def channel_folder(channel: Column) -> Column:
    """Build a partition folder name that distinguishes 'social', 'Social', '' and null on any file system.

    The name is a readable slug plus a hash of the exact value. The original channel remains a column in the files.
    """
    slug = F.left(F.regexp_replace(channel, "[^A-Za-z0-9]+", "_"), F.lit(40))
    return F.coalesce(F.concat(slug, F.lit("~"), F.md5(channel)), F.lit("none"))


def export_by_channel(
    purchases: DataFrame, path: str, channel: str | None = None
) -> DataFrame:
    """Write the purchases, optionally filtered to one `channel`, and return the full contents of the export.

    Only partitions that receive rows are overwritten. Large partitions are written by multiple tasks.
    """
    if channel is not None:
        purchases = purchases.filter(F.col("ad_channel") == channel)
    partition_cols = {
        "channel": channel_folder(F.col("ad_channel")),
        "payment_day": F.col("payment_date").cast("date"),
    }
    export_df = purchases.withColumns(partition_cols)
    folders.make_folder(export_df.sparkSession, path)
    writer = export_df.hint("rebalance", *partition_cols).write.partitionBy(
        *partition_cols
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return export_df.sparkSession.read.schema(export_df.schema).parquet(path)


def build_manifest(export_df: DataFrame) -> DataFrame:
    """Count rows, distinct orders, distinct buyers and items per channel and day."""
    return export_df.groupBy("ad_channel", "payment_day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum(F.array_size("order_items")), F.lit(0)).alias("items"),
    )
