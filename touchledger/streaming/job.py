"""Base class for streaming jobs, providing a folder for the checkpoint and tables, and named micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into persisted tables.

    No watermark is set, since late data must never be dropped. After a failure Spark replays the last
    micro-batch under the same name, so `absorb` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, name: str) -> None:
        """Process one micro-batch of `prepare` output and persist the results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def query_settings(self) -> dict[str, str]:
        """Return Spark settings for this job's query only. Values set on the session take precedence."""
        return {}

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job. Trigger at interval `every` if given; otherwise process available data and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.absorb(batch_df, f"batch-{batch_id}")
            )
        )
        with _use_default_settings(self.spark, self.query_settings()):
            return writer.start()

    def drain(self, *streams: DataFrame) -> None:
        """Start the job and block until all available data is processed, as a scheduled task would."""
        with _use_default_settings(self.spark, self.query_settings()):
            self.start(*streams).awaitTermination()


def get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one state store partition per core. Adaptive execution cannot resize a stateful shuffle."""
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` for unset keys. A query started in this context keeps its own copy of them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
