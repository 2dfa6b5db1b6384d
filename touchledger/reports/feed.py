"""Data quality checks that find skipped, duplicate or incorrect records in a raw purchase feed before delivery."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.identifiers import event_id
from touchledger.functions.money import sum_money, sum_usd
from touchledger.functions.text import matching_condition_names, null_if_blank
from touchledger.operators import routing
from touchledger.operators.cleaning import (
    FALLBACK_COLUMNS,
    HASHED_FIELDS,
    clean_purchases,
    hash_identifiers,
)
from touchledger.operators.events import (
    IDENTITY_FIELD,
    Destination,
    add_event_ids,
    build_conversion_events,
)
from touchledger.operators.joins import skew_join
from touchledger.operators.payments import filter_valid_payments
from touchledger.sources.csv_exports import PURCHASE_COLUMNS, with_purchase_columns

# Fields checked for conflicts between duplicates of an order.
COMPARED_FIELDS = ("value", "currency", "event_time", *HASHED_FIELDS.values())
NO_ROUTE = "none"


def get_skipped_rows(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw purchase rows each mode would skip, with the `mode` and `reason`."""
    routed = routing.route_rows(
        clean_purchases(purchases.withColumn("_raw", F.struct("*"))), as_of
    )
    return routed.filter("not kept").select(
        "_raw.*", "mode", F.col("skip_reason").alias("reason")
    )


def summarize_skip_reasons(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate row counts and USD value by mode, load date and skip reason (`kept` for sendable rows)."""
    load_day = F.col("loaded_at").cast("date").alias("load_day")
    reasons = (
        routing.route_rows(clean_purchases(purchases), as_of)
        .groupBy(
            "mode", load_day, F.coalesce("skip_reason", F.lit("kept")).alias("reason")
        )
        .agg(F.count("*").alias("n_rows"), sum_usd().alias("usd_value"))
    )
    share = F.col("n_rows") / F.sum("n_rows").over(
        Window.partitionBy("mode", "load_day")
    )
    return reasons.select(
        "mode", "load_day", "reason", "n_rows", share.alias("share"), "usd_value"
    )


def compute_match_key_coverage(
    purchases: DataFrame, destinations: Sequence[Destination], as_of: datetime
) -> DataFrame:
    """Count events by mode and combination of populated match keys."""

    def get_key_sets(destination: Destination) -> DataFrame:
        events = build_conversion_events(purchases, destination, as_of)
        identity_col = IDENTITY_FIELD[destination.mode]
        key_presence = {
            key: F.col(identity_col)[key].isNotNull()
            for key in events.schema[identity_col].dataType.names
        }
        key_set = F.concat_ws(
            "+", *(F.when(is_present, key) for key, is_present in key_presence.items())
        )
        return events.select(
            F.lit(destination.mode).alias("mode"),
            key_set.alias("key_set"),
            destination.field("order_id"),
        )

    coverage = (
        reduce(DataFrame.unionByName, map(get_key_sets, destinations))
        .groupBy("mode", "key_set")
        .agg(
            F.count("*").alias("n_events"), F.count_distinct("order_id").alias("orders")
        )
    )
    share = F.col("n_events") / F.sum("n_events").over(Window.partitionBy("mode"))
    return coverage.withColumn("share", share).replace("", "none", ["key_set"])


def find_order_conflicts(
    purchases: DataFrame, destination: Destination, as_of: datetime
) -> DataFrame:
    """Find duplicate orders that would be sent with the same event ID, and list their conflicting fields."""
    sendable_rows = routing.sendable(
        clean_purchases(purchases), destination.mode, as_of, destination.strict
    )
    row_count = F.count("*")
    conflict_checks = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, row_count - 1)
        for name in COMPARED_FIELDS
    }
    orders = (
        hash_identifiers(sendable_rows)
        .groupBy("order_id")
        .agg(
            row_count.alias("copies"),
            F.min("row_seq").alias("first_row_seq"),
            F.max("row_seq").alias("last_row_seq"),
            matching_condition_names(conflict_checks).alias("conflicts"),
        )
    )
    return add_event_ids(orders.filter("copies > 1"), destination.namespace).select(
        "event_id", *orders.columns
    )


def assign_order_routes(
    purchases: DataFrame, web: Destination, offline: Destination, as_of: datetime
) -> DataFrame:
    """Assign one route per order: web if any of its rows is eligible, otherwise offline, otherwise none.

    `skip_reason` explains why the order is ineligible for the next higher-priority route.
    """
    web_reason = routing.skip_reason(web.mode, as_of, web.strict)
    offline_reason = routing.skip_reason(offline.mode, as_of)
    route_candidate = F.struct(
        F.when(web_reason.isNull(), 0)
        .when(offline_reason.isNull(), 1)
        .otherwise(2)
        .alias("rank"),
        "row_seq",
        F.coalesce(offline_reason, web_reason).alias("skip_reason"),
    )
    orders = (
        clean_purchases(purchases)
        .filter("order_id is not null")
        .select("order_id", route_candidate.alias("choice"))
        .groupBy("order_id")
        .agg(F.min("choice").alias("best"), F.count("*").alias("copies"))
    )
    namespace = F.get(F.lit([web.namespace, offline.namespace]), "best.rank")
    return orders.select(
        "order_id",
        F.get(F.lit([web.mode, offline.mode, NO_ROUTE]), "best.rank").alias("route"),
        "best.row_seq",
        "copies",
        event_id(namespace, F.col("order_id")).alias("event_id"),
        "best.skip_reason",
    )


def recover_click_signals(
    purchases: DataFrame, attributed_payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Look up missing click signals for otherwise valid web purchases, using the touch of the order's first payment."""
    missing_signals = clean_purchases(purchases).filter(
        routing.skip_reason(routing.WEB, as_of) == "attribution"
    )
    first_payment = F.min(
        F.struct("payment_date", "payment_id", "fbclid", "utm_source")
    ).alias("first")
    orders = attributed_payments.groupBy(
        F.col("order_id").cast("string").alias("order_id")
    ).agg(first_payment)
    signal_cols = (
        null_if_blank(F.col("first")[name]).alias(name)
        for name in ("fbclid", "utm_source")
    )
    return (
        skew_join(
            missing_signals.select("row_seq", "order_id"), orders, "order_id", "left"
        )
        .select("row_seq", "order_id", "first.payment_id", *signal_cols)
        .withColumn("recovered", F.coalesce("fbclid", "utm_source").isNotNull())
    )


def reconcile_orders(
    purchases: DataFrame, payments: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile each order's latest feed value against the sum of its valid payments."""
    feed_orders = (
        clean_purchases(purchases)
        .dropna(subset=["order_id", "value"])
        .groupBy("order_id")
        .agg(
            F.max_by("value", "row_seq").alias("feed_value"),
            F.max_by("currency", "row_seq").alias("feed_currency"),
        )
    )
    payment_totals = (
        filter_valid_payments(payments)
        .filter("order_id is not null")
        .select("payment_id", "order_id", "amount")
        .distinct()
        .groupBy(F.col("order_id").cast("string").alias("order_id"))
        .agg(F.count("*").alias("n_payments"), sum_money("amount").alias("paid"))
    )
    abs_diff = F.abs(F.col("feed_value") - F.col("paid").cast("double"))
    status = (
        F.when(F.col("n_payments").isNull(), "feed_only")
        .when(F.col("feed_value").isNull(), "payments_only")
        .when(F.col("feed_currency") != "USD", "other_currency")
        .when(abs_diff <= tolerance, "agrees")
        .otherwise("differs")
    )
    return feed_orders.join(payment_totals, "order_id", "full").withColumn(
        "status", status
    )


def audit_csv_files(files: DataFrame, records: DataFrame, as_of: datetime) -> DataFrame:
    """Count ragged and sendable records per file, and report missing or unknown header columns.

    `records` is the output of `scan_records`. `files` has only the file identifier column and ensures that
    empty files are included.
    """
    is_data_row = F.col("record_no") > 0
    extra_cells = F.size("cells") - F.size("header")
    count_conditions = {
        "n_records": is_data_row,
        "short_records": extra_cells < 0,
        "long_records": extra_cells > 0,
        "sendable": is_data_row & routing.skip_reason(routing.OFFLINE, as_of).isNull(),
    }
    (file_col,) = files.columns
    header = F.coalesce(F.max("header"), F.array()).alias("header")
    file_stats = (
        clean_purchases(with_purchase_columns(records))
        .withColumns(
            count_conditions | {"header": F.when(~is_data_row, F.col("header"))}
        )
        .select(file_col, "header", *count_conditions)
        .unionByName(files, allowMissingColumns=True)
        .groupBy(file_col)
        .agg(*(F.count_if(name).alias(name) for name in count_conditions), header)
    )
    missing_checks = {
        name: ~F.arrays_overlap("header", F.lit([name, FALLBACK_COLUMNS[name]]))
        for name in routing.REQUIRED_FIELDS
    }
    unknown_cols = F.sort_array(F.array_except("header", F.lit(list(PURCHASE_COLUMNS))))
    return file_stats.withColumns(
        {
            "missing_required": matching_condition_names(missing_checks),
            "unknown_columns": unknown_cols,
        }
    ).drop("header")
