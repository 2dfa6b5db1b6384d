"""Access to warehouse tables by logical name, with validation of required columns."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from touchledger.operators.columns import lowercase_column_names
from touchledger.operators.hot_keys import HotKeys

REQUIRED_COLUMNS = {
    "payments": (
        "user_id",
        "order_id",
        "email",
        "payment_created_at_pt",
        "is_test_flag",
        "payment_status_inclusion_flag",
        "platform",
    ),
    "guest_payments": ("order_id", "user_id", "root_session_id"),
    "session_starts": (
        "root_session_id",
        "guest_id",
        "user_id",
        "ad_attribution_id",
        "created_at_pt",
    ),
    "interaction_logs": ("id", "ip_address", "server_name", "url", "query_parameters"),
    "order_line": (
        "order_id",
        "user_id",
        "order_item_sku",
        "order_item_name",
        "order_line_quantity",
        "order_line_amount",
        "platform",
    ),
    "dim_users": ("user_id", "phone", "customer_identifier", "platform"),
    "dim_user_geolocation": ("customer_identifier", "final_postal_code"),
    "purchases": ("row_seq",),
    "purchase_files": ("file_id", "content"),
    "batch_replies": (
        "batch_id",
        "run_id",
        "mode",
        "namespace",
        "sent_at",
        "n_events",
        "order_ids",
        "status",
        "body",
        "transport_error",
    ),
    "replay_configs": (
        "config_id",
        "mode",
        "pixel_id",
        "dataset_id",
        "csv_given",
        "sql_given",
        "batch_size",
        "test_flag",
        "strict_attr",
    ),
}
ATTRIBUTION_TABLES = (
    "payments",
    "guest_payments",
    "session_starts",
    "interaction_logs",
    "order_line",
    "dim_users",
    "dim_user_geolocation",
)


def scan_table(spark: SparkSession, name: str, source: str | DataFrame) -> DataFrame:
    """Read a logical table from a DataFrame, a Parquet path (any string containing a slash) or a catalog table.

    Column names are lowercased, and timezone-aware timestamps are cast to `timestamp_ntz` in the session time zone.
    """
    if isinstance(source, str):
        source = spark.read.parquet(source) if "/" in source else spark.table(source)
    df = lowercase_column_names(source)
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    tz_columns = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return (
        df.withColumns(
            {column: F.col(column).cast("timestamp_ntz") for column in tz_columns}
        )
        if tz_columns
        else df
    )


class Warehouse:
    """Tables by logical name, such as `warehouse["payments"]`. Each is loaded and validated on first access."""

    def __init__(self, spark: SparkSession, locations: Mapping[str, str | DataFrame]):
        self.spark = spark
        self._locations = locations
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Create a warehouse from a folder that stores each table as `<name>.parquet`."""
        return cls(
            spark, {name: f"{folder}/{name}.parquet" for name in REQUIRED_COLUMNS}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = scan_table(self.spark, name, self._locations[name])
        return self._tables[name]

    def require(self, *names: str) -> list[DataFrame]:
        """Load and validate several tables up front, so that a job fails fast on a missing column."""
        return [self[name] for name in names]

    @cached_property
    def hot_users(self) -> HotKeys:
        """The skewed user ids, which have too many sessions or payments for a single task."""
        return HotKeys.find(
            "user_id",
            self["session_starts"].filter("user_id is not null"),
            self["payments"],
        )
