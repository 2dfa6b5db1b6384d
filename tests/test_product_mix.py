"""Tests for the product mix report. All requests are synthetic, and malformed query parameters are intentional."""

from decimal import Decimal

from tests.awkward import MALFORMED_PARAMETERS, write_tables
from tests.support import (
    at,
    make_dataframe,
    get_plan_metrics,
    count_shuffled_rows,
    to_sorted_tuples,
)
from touchledger.operators import campaigns
from touchledger.reports.revenue import compute_product_mix
from touchledger.sources.warehouse import Warehouse

SPRING_CAMPAIGN_PARAMS = '{"fbclid":"k1","utm_campaign":"spring"}'


def shop(
    spark,
    data_dir,
    requests: list[tuple],
    user_by_order: dict,
    order_lines: list[tuple],
) -> Warehouse:
    """Build a warehouse with one ad session per request, using the request ID as the user ID, and one payment per order."""
    valid_payment_fields = {
        "is_test_flag": 0,
        "payment_status_inclusion_flag": 1,
        "platform": "Laravel",
    }
    line_columns = (
        "order_id",
        "order_item_sku",
        "order_line_quantity",
        "order_line_amount",
    )
    tables = {
        "interaction_logs": [
            {"id": user_id, "query_parameters": params} for user_id, params in requests
        ],
        "session_starts": [
            {
                "root_session_id": user_id,
                "user_id": user_id,
                "ad_attribution_id": "A",
                "created_at_pt": at("09:00"),
            }
            for user_id, _ in requests
        ],
        "payments": [
            {
                "payment_id": payment_id,
                "user_id": user_id,
                "order_id": order_id,
                "payment_created_at_pt": at("10:00"),
            }
            | valid_payment_fields
            for payment_id, (order_id, user_id) in enumerate(user_by_order.items())
        ],
        "order_line": [
            dict(zip(line_columns, line), platform="Laravel") for line in order_lines
        ],
    }
    return Warehouse.in_folder(spark, write_tables(data_dir, **tables))


def test_keeps_null_groups_and_counts_distinct_orders(spark, tmp_path):
    requests = [
        (1, SPRING_CAMPAIGN_PARAMS),
        (2, SPRING_CAMPAIGN_PARAMS),
        (2, SPRING_CAMPAIGN_PARAMS),
        (3, None),
        (4, SPRING_CAMPAIGN_PARAMS + "}"),
    ]
    user_by_order = {10: 1, 20: 2, 30: 3, 40: 4, 50: None, 60: 1, None: 1}
    order_lines = [
        (order_id, "tea", 1, Decimal(5)) for order_id in (10, 10, 20, 30, 40, 50)
    ] + [(10, None, None, None)]
    assert to_sorted_tuples(
        compute_product_mix(shop(spark, tmp_path, requests, user_by_order, order_lines))
    ) == [
        (None, "tea", 2, 2, 10, 1.0),
        ("spring", None, 1, 0, 0, 0.5),
        ("spring", "tea", 2, 4, 20, 1.0),
    ]


def test_empty_tables_return_no_rows(spark, empty_dir):
    assert (
        to_sorted_tuples(compute_product_mix(Warehouse.in_folder(spark, empty_dir)))
        == []
    )


def test_shuffles_only_required_rows_and_columns(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    requests = [
        (user_id, SPRING_CAMPAIGN_PARAMS if user_id < 100 else '{"page":"2"}')
        for user_id in range(200)
    ]
    order_lines = [
        (order_id, sku, 1, Decimal(5)) for order_id in range(100) for sku in "abc"
    ]
    product_mix = compute_product_mix(
        shop(
            spark,
            tmp_path,
            requests,
            {order_id: order_id for order_id in range(100)},
            order_lines,
        )
    )
    assert [row.orders for row in product_mix.collect()] == [100] * 3
    assert (
        count_shuffled_rows(product_mix, "query_parameters"),
        count_shuffled_rows(product_mix, "_touch"),
    ) == (100, 0)
    campaign_metrics = (
        metrics
        for name, metrics in get_plan_metrics(product_mix)
        if " utm_campaign#" in name
    )
    assert (
        max(metrics.get("shuffleRecordsWritten", 0) for metrics in campaign_metrics)
        < 150
    )


def test_tag_prefilter_has_no_false_negatives(spark):
    query_params = [
        *MALFORMED_PARAMETERS,
        SPRING_CAMPAIGN_PARAMS,
        '{"utm_c\\u0061mpaign":"escaped"}',
        '{ "utm_campaign" : 7 }',
    ]
    logs = make_dataframe(spark, "query_parameters string", zip(query_params)).filter(
        campaigns.may_have_tag("utm_campaign")
    )
    tagged_logs = campaigns.extract_campaign_params(logs, ["utm_campaign"]).filter(
        "utm_campaign is not null"
    )
    assert to_sorted_tuples(tagged_logs, "utm_campaign") == [
        ("7",),
        ("escaped",),
        ("spring",),
    ]
