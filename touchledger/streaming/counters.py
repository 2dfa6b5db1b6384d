"""Stateful windowed aggregations. Each micro-batch upserts only the windows that it updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.text import null_if_blank
from touchledger.operators import replies
from touchledger.operators.campaigns import extract_campaign_params
from touchledger.storage.tables import KeyedTable
from touchledger.streaming.job import StreamJob, get_state_partition_settings


class _WindowedCounts(StreamJob):
    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = KeyedTable(spark, f"{folder}/counts", self.schema, self.keys)

    def query_settings(self) -> dict[str, str]:
        return get_state_partition_settings(self.spark)

    def absorb(self, batch_df: DataFrame, name: str) -> None:
        self.counts.upsert(batch_df, name)

    def result(self) -> DataFrame:
        return self.counts.read()


class CampaignTraffic(_WindowedCounts):
    """Counts UTM-tagged requests per hour, source and campaign: total, with a click ID, and with a signed-in user."""

    schema = """
        hour_start timestamp_ntz, utm_source string, utm_campaign string,
        hits bigint, with_click_id bigint, signed_in bigint
    """
    keys = ("hour_start", "utm_source", "utm_campaign")

    def prepare(self, logs: DataFrame) -> DataFrame:
        return (
            extract_campaign_params(logs, ["fbclid", "utm_source", "utm_campaign"])
            .filter("utm_source is not null or utm_campaign is not null")
            .groupBy(F.window("created_at_pt", "1 hour"), "utm_source", "utm_campaign")
            .agg(
                F.count("*").alias("hits"),
                F.count(null_if_blank(F.col("fbclid"))).alias("with_click_id"),
                F.count("user_id").alias("signed_in"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )


class DeliveryHealth(_WindowedCounts):
    """Counts batches per destination over a one-hour sliding window.

    Sets `alert` when at least two batches failed and the failure rate exceeds 50%.
    """

    schema = """
        namespace string, window_start timestamp_ntz,
        batches bigint, failed_batches bigint, n_events bigint, failed_events bigint, alert boolean
    """
    keys = ("namespace", "window_start")

    def prepare(self, responses: DataFrame) -> DataFrame:
        is_failed = ~replies.was_sent()
        should_alert = (F.col("failed_batches") >= 2) & (
            F.col("failed_batches") * 2 > F.col("batches")
        )
        return (
            replies.classify_responses(responses)
            .groupBy("namespace", F.window("sent_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("batches"),
                F.count_if(is_failed).alias("failed_batches"),
                F.sum("n_events").alias("n_events"),
                replies.count_events_where(is_failed).alias("failed_events"),
            )
            .withColumns({"window_start": F.col("window.start"), "alert": should_alert})
        )
