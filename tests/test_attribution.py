"""Tests for the attribution job, with hand-computed expected results."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.awkward import write_tables
from tests.support import assert_matches_reference_sql, at, records, to_sorted_tuples
from touchledger.delivery.backfill import backfill_attributed
from touchledger.functions.times import to_epoch
from touchledger.operators.attribution import AttributionOptions, attributed_purchases
from touchledger.operators.hot_keys import HotKeys
from touchledger.plans.catalogue import discover_jobs
from touchledger.plans.defaults import AS_OF, DATASET, dry_run
from touchledger.sources.warehouse import Warehouse

OPTIONS = AttributionOptions(AS_OF)
# (session ID, time, stored ad, ad ID in the URL). Sessions 6 and 7 share a timestamp, and session 8 has no log row.
SESSIONS = [
    (1, "09:00", "A", "x"),
    (2, "09:30", None, "y"),
    (3, "10:00", "A", "y"),
    (4, "11:00", "B", None),
    (5, "12:00", "A", "y"),
    (6, "20:00", "B", "y"),
    (7, "20:00", "C", "y"),
    (8, "21:00", "D", "z"),
]
PAYMENTS = [
    (10, "08:00"),
    (11, "10:30"),
    (None, "11:00"),
    (12, "11:00"),
    (13, "19:00"),
    (14, "23:00"),
    (15, "2024-01-29"),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    base_payment = {
        "user_id": 1,
        "platform": "Laravel",
        "is_test_flag": 0,
        "payment_status_inclusion_flag": 1,
    }
    base_payment["amount"] = Decimal(5)
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        session_starts=[
            (session_id, "g", 1, stored_ad, at(time), at(time))
            for session_id, time, stored_ad, _ in SESSIONS
        ],
        interaction_logs=[
            {
                "id": session_id,
                "query_parameters": json.dumps(
                    {"ad_id": url_ad_id, "ad_channel": stored_ad}
                ),
            }
            for session_id, _, stored_ad, url_ad_id in SESSIONS[:-1]
        ],
        payments=[
            base_payment | {"order_id": order_id, "payment_created_at_pt": at(time)}
            for order_id, time in PAYMENTS * 2
        ],
        guest_payments=[
            (order_id, 1, session_id, None)
            for order_id in (1, 2)
            for session_id in (7, None)
        ],
        order_line=[
            (11, 1, sku, "Tea", 2, Decimal("8.00"), "Laravel")
            for sku in ("b", None, "a", "b")
        ],
        dim_users=[
            (1, "202-555-0100", "c1", "Laravel", at("00:00")),
            (1, "other", "c1", "Outlet", at("00:00")),
        ],
    )
    return Warehouse.in_folder(spark, data_dir)


def credits(warehouse: Warehouse, **overrides) -> list[tuple]:
    rows = records(attributed_purchases(warehouse, replace(OPTIONS, **overrides)))
    return [
        (row["order_id"], f"{row['first_interaction_at_pt']:%H:%M}", row["ad_channel"])
        for row in rows
    ]


def test_payments_are_attributed_to_active_touch_interval_start_and_sorted(warehouse):
    expected = [
        (11, "09:00", "A"),
        (12, "11:00", "B"),
        (None, "11:00", "B"),
        (13, "12:00", "A"),
        (14, "20:00", "C"),
    ]
    assert credits(warehouse) == expected


def test_derived_ad_source_defines_its_own_touch_intervals(warehouse):
    assert {start for _, start, _ in credits(warehouse, ad_source="derived")} == {
        "09:30"
    }


@pytest.mark.parametrize(
    ("changes", "orders"),
    [
        ({"channel": "A"}, [11, 13]),
        ({"as_of": at("2024-01-30"), "days": 1}, [15]),
        ({"min_orders": 3}, []),
        ({"platform": "Outlet"}, []),
    ],
)
def test_options_filter_attributed_orders(warehouse, changes, orders):
    assert [order_id for order_id, *_ in credits(warehouse, **changes)] == orders


def test_items_are_sorted_and_missing_matches_are_null(warehouse):
    purchases_df = attributed_purchases(warehouse, OPTIONS).filter(
        "order_id in (11, 12)"
    )
    assert to_sorted_tuples(
        purchases_df, "order_id", "phone", "zipcode", "order_items.order_item_sku"
    ) == [
        (11, "202-555-0100", None, ["a", "b", "b", None]),
        (12, "202-555-0100", None, None),
    ]


def test_backfill_interprets_payment_times_in_warehouse_timezone(
    spark, warehouse, tmp_path
):
    options = replace(OPTIONS, as_of=at("2024-01-25 18:45+00:00"))
    run = backfill_attributed(
        warehouse,
        options,
        DATASET,
        dry_run(spark),
        str(tmp_path),
        zone="America/Los_Angeles",
    )
    assert to_sorted_tuples(run.outcomes(), "order_id", "event_time") == [
        ("11", to_epoch(at("18:30")))
    ]


def test_edge_case_tables_contain_one_hot_user(spark, awkward_dir):
    assert len(Warehouse.in_folder(spark, awkward_dir).hot_users.hashes) == 1


@pytest.mark.parametrize(
    "name", ["touch_intervals", "attribute_all_payments", "purchase_journeys"]
)
@pytest.mark.parametrize(
    "hot", [None, HotKeys("user_id", ())], ids=["all sliced", "none sliced"]
)
def test_hot_key_splitting_does_not_change_results(
    spark, awkward_dir, monkeypatch, many_partitions, name, hot
):
    monkeypatch.setattr(Warehouse, "hot_users", hot)
    assert_matches_reference_sql(
        discover_jobs()[name](spark, awkward_dir), awkward_dir, name
    )
