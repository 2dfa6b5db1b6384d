from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import make_dataframe, to_sorted_tuples
from touchledger.operators.cleaning import clean_purchases
from touchledger.sources.sql import jdbc_options, scan_sql
from touchledger.sources.warehouse import Warehouse


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(
        ValueError, match="guest_payments lacks the columns user_id, root_session_id"
    ):
        Warehouse(spark, {"guest_payments": spark.sql("SELECT 1 AS order_id")}).require(
            "guest_payments"
        )


def test_catalog_tables_are_normalized_to_lowercase_columns_and_naive_timestamps(spark):
    columns = "1 AS ORDER_ID, 2 AS User_Id, 3 AS root_session_id, TIMESTAMP '2024-01-25 10:00:00' AS created_at_pt"
    spark.sql(f"SELECT {columns}").createOrReplaceTempView("checkouts")
    checkouts = Warehouse(spark, {"guest_payments": "checkouts"})["guest_payments"]
    assert checkouts.columns[:2] == ["order_id", "user_id"]
    assert to_sorted_tuples(checkouts, "created_at_pt") == [
        (datetime(2024, 1, 25, 10),)
    ]


def test_scan_sql_keeps_last_duplicate_column(spark):
    purchases = scan_sql(spark, "SELECT 'first' AS ID, '{5}' AS Amount, 'last' AS id")
    assert (purchases.columns, to_sorted_tuples(purchases)) == (
        ["amount", "id"],
        [("{5}", "last")],
    )


def test_typed_sql_columns_are_cleaned_like_strings(spark):
    row = (17, Decimal("19.90"), datetime(2024, 1, 25, 10, 0, 0, 900_000, UTC))
    cleaned = clean_purchases(
        make_dataframe(
            spark, "ID long, AMOUNT decimal(9,2), CREATED_AT timestamp", [row]
        )
    )
    assert to_sorted_tuples(
        cleaned, "order_id", "value", "event_time", "currency", "email"
    ) == [
        ("17", 19.9, 1706176800, "USD", None),
    ]


def test_jdbc_options_support_partitioned_reads():
    # Dummy URL; no connection is opened.
    connection = {
        "url": "jdbc:postgresql://warehouse.example/shop",
        "partitionColumn": "id",
        "fetchsize": "5",
    }
    options = jdbc_options(" SELECT * FROM purchases; ", connection)
    assert options == connection | {
        "dbtable": "(SELECT * FROM purchases\n) purchase_source"
    }
    with pytest.raises(ValueError, match="url"):
        jdbc_options("SELECT 1", {})
