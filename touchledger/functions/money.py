"""Exact aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts, treating nulls and empty groups as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_usd() -> Column:
    """Sum the purchase `value` where `currency` is USD. Other currencies are excluded, not converted."""
    return F.coalesce(
        F.sum(F.when(F.col("currency") == "USD", F.col("value"))), F.lit(0.0)
    )
