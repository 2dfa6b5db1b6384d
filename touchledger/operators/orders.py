"""Enrich attributed payments with order items and contact data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.joins import semi_join, skew_join

# Maps item struct fields to their source order line columns. `unit_price` holds the line total.
ITEM_FIELDS = {
    "order_item_sku": "order_item_sku",
    "order_item_name": "order_item_name",
    "quantity": "order_line_quantity",
    "unit_price": "order_line_amount",
}


def semi_join_order_lines(order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Keep the order lines whose `user_id` occurs in `payments`, regardless of which order they belong to."""
    return semi_join(order_lines, payments, "user_id")


def build_line_items(order_lines: DataFrame) -> DataFrame:
    """Return the `order_id` and an `item` struct for each order line."""
    item = F.struct(
        *(F.col(column).alias(field) for field, column in ITEM_FIELDS.items())
    )
    return order_lines.select("order_id", item.alias("item"))


def collect_order_items(order_lines: DataFrame) -> DataFrame:
    """Collect one `order_items` array per order, sorted ascending by SKU and then the other fields, nulls last."""
    item = F.col("item")
    sort_key = F.struct(
        *(
            expr
            for field in ITEM_FIELDS
            for expr in (item[field].isNull(), item[field].alias(field))
        )
    )
    sorted_items = F.sort_array(F.collect_list(sort_key))
    items = F.transform(
        sorted_items,
        lambda entry: F.struct(*(entry[field].alias(field) for field in ITEM_FIELDS)),
    )
    return (
        build_line_items(order_lines)
        .groupBy("order_id")
        .agg(items.alias("order_items"))
    )


def join_order_items(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's `order_items` array. Orders without lines get null rather than an empty array."""
    return skew_join(payments, items, "order_id", "left").select(
        *payments.columns, "order_items"
    )


def join_customer_contact(
    payments: DataFrame, accounts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add `phone` and `zipcode`. The join fans out for users with multiple account or location rows."""
    zipcodes = locations.select(
        "customer_identifier", F.col("final_postal_code").alias("zipcode")
    )
    return (
        payments.join(
            accounts.select("user_id", "phone", "customer_identifier"),
            "user_id",
            "left",
        )
        .join(zipcodes, "customer_identifier", "left")
        .select(*payments.columns, "phone", "zipcode")
    )
