"""Streaming sources for landing folders, and incremental backfills of historical data."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchledger.sources.csv_exports import PURCHASE_COLUMNS, unpack_exports
from touchledger.storage import folders
from touchledger.streaming.job import StreamJob

FILES_PER_BATCH = 10_000
INCREMENTS = 3
# By default Spark ignores files that are a week older than the newest, and a moved file keeps its modification time.
_READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "1000000d"}

# The columns that the streaming jobs read from each table. The first column is the row key.
SCHEMAS = {
    "interaction_logs": """
        id bigint, user_id bigint, guest_id string, query_parameters string, created_at_pt timestamp_ntz
    """,
    "session_starts": "root_session_id bigint, user_id bigint, ad_attribution_id string, created_at_pt timestamp_ntz",
    "payments": """
        payment_id bigint, user_id bigint, order_id bigint, payment_created_at_pt timestamp_ntz, amount decimal(18,2),
        is_test_flag int, payment_status_inclusion_flag int, platform string
    """,
    "guest_payments": "order_id bigint, user_id bigint, root_session_id bigint, created_at_pt timestamp_ntz",
    "purchases": ", ".join(
        ["row_seq bigint", *(f"{name} string" for name in PURCHASE_COLUMNS)]
    ),
    "batch_replies": """
        batch_id bigint, namespace string, sent_at timestamp_ntz, n_events int,
        status int, body string, transport_error string
    """,
}


def watch_table(
    spark: SparkSession, name: str, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream, using the schema of table `name`."""
    return spark.readStream.load(
        folder,
        "parquet",
        SCHEMAS[name],
        maxFilesPerTrigger=files_per_batch,
        **_READ_ALL_FILES_OPTIONS,
    )


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read `folder` as a stream of binary files. Move files into it only after they are fully written."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.load(
        folder,
        "binaryFile",
        schema,
        maxFilesPerTrigger=files_per_batch,
        **_READ_ALL_FILES_OPTIONS,
    )


@dataclass(frozen=True)
class Backlog:
    """A full table staged for an incremental backfill.

    `waiting` is the staging folder, with one subfolder per increment. `watch` reads a landing folder as a stream.
    """

    waiting: str
    watch: Callable[[str], DataFrame]

    @classmethod
    def of_table(
        cls, name: str, df: DataFrame, num_increments: int = INCREMENTS
    ) -> "Backlog":
        staging_path = folders.generate_folder_path(df.sparkSession, "backlog")
        conformed_df = df.to(StructType.fromDDL(SCHEMAS[name]))
        increments_df = conformed_df.withColumn(
            "increment", _assign_increment(conformed_df.columns[0], num_increments)
        )
        increments_df.write.parquet(staging_path, partitionBy="increment")
        return cls(staging_path, partial(watch_table, df.sparkSession, name))

    @classmethod
    def of_exports(
        cls, exports: DataFrame, num_increments: int = INCREMENTS
    ) -> "Backlog":
        staging_path = folders.generate_folder_path(exports.sparkSession, "backlog")
        unpack_exports(
            exports,
            staging_path,
            subfolder=_assign_increment("file_id", num_increments),
        )
        return cls(staging_path, partial(watch_files, exports.sparkSession))

    def land_next(self, spark: SparkSession, landing_path: str) -> bool:
        """Move the next pending increment into `landing_path`. Return False if there was none."""
        folders.make_folder(spark, landing_path)
        pending = [
            name
            for name in folders.list_names(spark, self.waiting)
            if not name.startswith(("_", "."))
        ]
        if pending:
            folders.move(
                spark, f"{self.waiting}/{pending[0]}", f"{landing_path}/{pending[0]}"
            )
        return bool(pending)


def run_backfill(job: StreamJob, *backlogs: Backlog) -> DataFrame:
    """Process the backlogs one increment at a time, restarting the job from its checkpoint for each."""
    backlogs_by_path = {
        f"{job.folder}/landing-{index}": backlog
        for index, backlog in enumerate(backlogs)
    }
    while sum(
        backlog.land_next(job.spark, landing_path)
        for landing_path, backlog in backlogs_by_path.items()
    ):
        job.drain(
            *(
                backlog.watch(landing_path)
                for landing_path, backlog in backlogs_by_path.items()
            )
        )
    return job.result()


def _assign_increment(key_col: str, num_increments: int) -> Column:
    """Assign each row to an increment by key hash. This ignores event time, so many rows arrive late."""
    return F.pmod(F.hash(key_col), num_increments).cast("string")
