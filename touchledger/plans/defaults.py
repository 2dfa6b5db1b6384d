"""Default as-of timestamp, destinations and shared helpers for the built-in jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchledger.delivery.sender import DeliveryOptions
from touchledger.delivery.transport import DryRunTransport
from touchledger.operators.batching import BATCH_SIZE
from touchledger.operators.events import Destination
from touchledger.operators.routing import OFFLINE, WEB
from touchledger.sources.csv_exports import PURCHASE_COLUMNS, unpack_exports
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import generate_folder_path

AS_OF = datetime(2024, 1, 29)
PIXEL = Destination(WEB, "123456")
DATASET = Destination(OFFLINE, "789")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse.in_folder(spark, data_dir)[name]


def dry_run(
    spark: SparkSession,
    failing: bool = False,
    recorded: bool = False,
    batch_size: int = BATCH_SIZE,
) -> DeliveryOptions:
    """Build options for unthrottled in-process delivery with one sender per core.

    The built-in jobs never send real requests.
    """
    transport = DryRunTransport(
        failing, generate_folder_path(spark, "inbox") if recorded else None
    )
    return DeliveryOptions(
        transport, batch_size, pause_s=0, senders=spark.sparkContext.defaultParallelism
    )


def export_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived exports in `purchase_files` to CSV files in a new folder and return its path."""
    folder = generate_folder_path(spark, "exports")
    unpack_exports(table(spark, data_dir, "purchase_files"), folder)
    return folder


def purchases_query(data_dir: str) -> str:
    """Build a SQL query for all purchases, with the uppercase column names that many warehouses return."""
    columns = ", ".join(
        f"{name} AS {name.upper()}"
        for name in ("row_seq", *PURCHASE_COLUMNS, "loaded_at")
    )
    return f"SELECT {columns} FROM parquet.`{data_dir}/purchases.parquet`"
