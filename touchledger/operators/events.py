"""Build conversion events in the web and offline schemas of ad platforms. Null fields are omitted when sent."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.identifiers import EVENT_NAME, event_id
from touchledger.functions.text import BLANKS
from touchledger.operators.cleaning import (
    HASHED_FIELDS,
    clean_purchases,
    hash_identifiers,
)
from touchledger.operators.columns import with_columns_no_pushdown
from touchledger.operators.routing import (
    OFFLINE,
    REQUIRED_FIELDS,
    WEB,
    WINDOW_DAYS,
    sendable,
    skip_reason,
)

# Event fields for each mode, and the field that holds the buyer's identity.
EVENT_FIELDS = {
    WEB: (
        "event_name",
        "event_time",
        "action_source",
        "event_source_url",
        "event_id",
        "user_data",
        "custom_data",
    ),
    OFFLINE: (
        "event_name",
        "event_time",
        "value",
        "currency",
        "order_id",
        "match_keys",
        "event_id",
        "action_source",
    ),
}
IDENTITY_FIELD = {WEB: "user_data", OFFLINE: "match_keys"}
_PAYLOAD_COLUMNS = (
    *REQUIRED_FIELDS,
    *HASHED_FIELDS,
    "currency",
    "ip",
    "user_agent",
    "event_source_url",
    "fbc",
    "fbp",
)


class InvalidOptionsError(ValueError):
    """Raised when invalid options prevent a run from starting. `reason` identifies the invalid option."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


@dataclass(frozen=True)
class Destination:
    """Configuration for an event destination. `namespace` is the pixel id (web) or dataset id (offline).

    `strict` (require a click signal) and `test` (keep events out of live reports) only apply to web events.
    """

    mode: str
    namespace: str
    strict: bool = True
    test: bool = True
    api_version: str = "v20.0"
    upload_tag: str = "offline_backfill"

    def __post_init__(self):
        if self.mode not in WINDOW_DAYS:
            raise InvalidOptionsError(
                "mode", f"the mode must be {WEB} or {OFFLINE}, not {self.mode!r}"
            )
        if self.namespace is None or self.namespace in BLANKS:
            raise InvalidOptionsError(
                "id",
                f"{self.mode} needs a {'pixel' if self.mode == WEB else 'dataset'} id",
            )

    @property
    def in_test_mode(self) -> bool:
        return self.test and self.mode == WEB

    def field(self, name: str) -> Column:
        """Return the `order_id`, `value` or `currency` column in this destination's event schema."""
        return F.col(f"custom_data.{name}" if self.mode == WEB else name)


def build_conversion_events(
    purchases: DataFrame,
    destination: Destination,
    as_of: datetime | None,
    keep: Sequence[str] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Build one event per sendable raw purchase, with the `keep` columns first. Orders are not deduplicated."""
    sendable_df = sendable(
        clean_purchases(purchases, zone), destination.mode, as_of, destination.strict
    )
    return build_events(sendable_df, destination, keep)


def build_routed_events(
    purchases: DataFrame,
    destination: Destination,
    as_of: datetime | None,
    keep: Sequence[str] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Like `build_conversion_events`, but retains skipped purchases with a null payload and `kept` set to false.

    This yields both the events and the purchase count in a single pass over the source.
    """
    is_sendable = skip_reason(destination.mode, as_of, destination.strict).isNull()
    routed = with_columns_no_pushdown(
        clean_purchases(purchases, zone), kept=is_sendable
    )
    masked = routed.withColumns(
        {name: F.when(F.col("kept"), F.col(name)) for name in _PAYLOAD_COLUMNS}
    )
    return build_events(masked, destination, [*keep, "kept"])


def build_events(
    sendable_df: DataFrame, destination: Destination, keep: Sequence[str] = ()
) -> DataFrame:
    """Hash identifiers and map cleaned, sendable purchases to the destination's event schema."""
    builder = build_web_events if destination.mode == WEB else build_offline_events
    return builder(hash_identifiers(sendable_df), destination.namespace).select(
        *keep, *EVENT_FIELDS[destination.mode]
    )


def build_web_events(hashed: DataFrame, pixel_id: str) -> DataFrame:
    """Add the web event fields, with order details nested under `custom_data`."""
    return build_identity(add_event_ids(hashed, pixel_id), WEB).withColumns(
        {
            "event_name": F.lit(EVENT_NAME),
            "action_source": F.lit("website"),
            "custom_data": F.struct("currency", "value", "order_id"),
        }
    )


def build_offline_events(hashed: DataFrame, dataset_id: str) -> DataFrame:
    """Add the offline event fields, with order details at the top level."""
    with_identity = build_identity(add_event_ids(hashed, dataset_id), OFFLINE)
    return with_identity.withColumns(
        {"event_name": F.lit(EVENT_NAME), "action_source": F.lit("other")}
    )


def add_event_ids(cleaned: DataFrame, namespace: str) -> DataFrame:
    """Add a deterministic `event_id` derived from the destination namespace and order id."""
    return cleaned.withColumn("event_id", event_id(F.lit(namespace), F.col("order_id")))


def build_identity(hashed: DataFrame, mode: str) -> DataFrame:
    """Add the buyer identity struct: `user_data` with hash arrays and cookies, or `match_keys` with scalar hashes."""
    client_columns = [
        F.col("ip").alias("client_ip_address"),
        F.col("user_agent").alias("client_user_agent"),
    ]
    if mode == OFFLINE:
        return hashed.withColumn(
            IDENTITY_FIELD[mode], F.struct(*HASHED_FIELDS.values(), *client_columns)
        )
    hash_arrays = (
        F.when(F.col(name).isNotNull(), F.array(name)).alias(name)
        for name in HASHED_FIELDS.values()
    )
    return hashed.withColumn(
        IDENTITY_FIELD[mode], F.struct(*hash_arrays, *client_columns, "fbc", "fbp")
    )


def deduplicate_orders(
    df: DataFrame, order_by: str, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Keep the first row per order by `order_by`. Partial aggregation combines duplicates before the shuffle."""
    first_row = F.min_by(
        F.struct(*(name for name in df.columns if name not in keys)), order_by
    )
    return (
        df.groupBy(*keys)
        .agg(first_row.alias("_first"))
        .select(*keys, "_first.*")
        .select(*df.columns)
    )
