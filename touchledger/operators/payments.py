"""Filter and deduplicate payments, and identify repeat buyers."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import time_literal
from touchledger.operators.joins import semi_join

# Defaults for the storefront, the payment lookback window and a repeat buyer's minimum orders in one session.
PLATFORM = "Laravel"
LOOKBACK_DAYS = 7
MIN_ORDERS = 2


def is_non_test() -> Column:
    return F.col("is_test_flag") == 0


def is_revenue() -> Column:
    return F.col("payment_status_inclusion_flag") == 1


def on_platform(platform: str) -> Column:
    return F.col("platform") == platform


def in_lookback(as_of: datetime, days: int) -> Column:
    paid_at = F.col("payment_created_at_pt")
    return (paid_at >= time_literal(as_of - timedelta(days=days))) & (
        paid_at < time_literal(as_of)
    )


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep the non-test payments that count as revenue."""
    return payments.filter(is_non_test() & is_revenue())


def filter_platform(rows: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Filter payments, accounts or order lines to one storefront."""
    return rows.filter(on_platform(platform))


def filter_payment_lookback(
    payments: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the payments from `days` before `as_of` up to, but not including, `as_of`."""
    return payments.filter(in_lookback(as_of, days))


def repeat_buyer_cohort(
    checkouts: DataFrame, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return (user, session) pairs with at least `min_orders` distinct orders. Null counts as one session per user."""
    order_counts = checkouts.groupBy("user_id", "root_session_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    return order_counts.filter(F.col("orders") >= min_orders)


def join_cohort_payments(payments: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep all payments by cohort users, without fanning out when a user has multiple qualifying sessions."""
    return semi_join(payments, cohort, "user_id")


def distinct_payments(
    payments: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct combinations of user, email, order, `payment_date` and any `extra_columns`."""
    payment_date = F.col("payment_created_at_pt").alias("payment_date")
    return payments.select(
        "user_id", "email", "order_id", payment_date, *extra_columns
    ).distinct()


def add_order_keys(payments: DataFrame) -> DataFrame:
    """Prepend `pk_user_orders`, the MD5 of the concatenated user and order ids. (1, 23) and (12, 3) collide."""
    key = F.md5(
        F.concat(F.col("user_id").cast("string"), F.col("order_id").cast("string"))
    )
    return payments.select(key.alias("pk_user_orders"), "*")


def filter_dated_payments(payments: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Keep the storefront's valid payments that have a timestamp, without deduplicating. Supports streaming."""
    valid_df = filter_platform(filter_valid_payments(payments), platform).dropna(
        subset=["payment_created_at_pt"]
    )
    payment_date = F.col("payment_created_at_pt").alias("payment_date")
    return valid_df.select("payment_id", "user_id", "order_id", payment_date, "amount")


def get_distinct_valid_payments(
    payments: DataFrame, platform: str = PLATFORM
) -> DataFrame:
    """Return the deduplicated output of `filter_dated_payments`."""
    return filter_dated_payments(payments, platform).distinct()


def conversions(payments: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Return the distinct valid payments with a known user and a positive amount."""
    return get_distinct_valid_payments(payments, platform).filter(
        "user_id is not null and amount > 0"
    )
