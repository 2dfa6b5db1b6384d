"""Payment attribution table, refreshed over overlapping lookback windows to pick up late-arriving sessions."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from touchledger.functions.times import time_literal
from touchledger.operators import payments
from touchledger.operators.attribution import attribute_recent_payments
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import checkpointed
from touchledger.storage.tables import KeyedTable

SCHEMA = """
    payment_id bigint, user_id bigint, order_id bigint, payment_date timestamp_ntz, amount decimal(18,2),
    root_session_id bigint, ad_attribution_id string,
    first_as_of timestamp_ntz, last_as_of timestamp_ntz, revised boolean
"""


class AttributionTable(KeyedTable):
    """One row per payment. `revised` is true if its attributed touchpoint has ever changed between refreshes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCHEMA, ["payment_id"])

    def refresh(
        self,
        warehouse: Warehouse,
        as_of: datetime,
        lookback_days: int = payments.LOOKBACK_DAYS,
        platform: str = payments.PLATFORM,
    ) -> None:
        """Attribute and upsert the last `lookback_days` of payments using data loaded before `as_of`. Idempotent."""
        as_of_ts = time_literal(as_of)
        is_loaded = F.col("loaded_at") < as_of_ts
        recent_payments = payments.filter_payment_lookback(
            warehouse["payments"].filter(is_loaded), as_of, lookback_days
        )
        valid_payments = checkpointed(
            payments.get_distinct_valid_payments(recent_payments, platform)
        )
        attributed = attribute_recent_payments(
            valid_payments,
            warehouse["session_starts"].filter(is_loaded),
            warehouse["interaction_logs"],
        )
        existing = self.read(matching=valid_payments.select("payment_id"))
        previous = existing.select(
            "payment_id",
            F.struct("root_session_id", "first_as_of", "revised").alias("known"),
        )
        session_changed = ~F.col("known.root_session_id").eqNullSafe(
            F.col("root_session_id")
        )
        audit_cols = {
            "first_as_of": F.coalesce("known.first_as_of", as_of_ts),
            "last_as_of": as_of_ts,
            "revised": F.col("known").isNotNull()
            & (F.col("known.revised") | session_changed),
        }
        self.upsert(
            attributed.join(previous, "payment_id", "left").withColumns(audit_cols)
        )
