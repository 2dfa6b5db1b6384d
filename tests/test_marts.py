"""Test how mart tables and exports handle repeated and out-of-order loads."""

import csv
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    get_reference_rows,
    make_dataframe,
    records,
    to_sorted_tuples,
)
from touchledger.audiences.hashed import build_buyer_audience, export_audience
from touchledger.marts.channel_export import export_by_channel
from touchledger.marts.contacts import ContactTable
from touchledger.marts.credits import AttributionTable
from touchledger.marts.deliveries import DeliveryTable
from touchledger.operators.payments import filter_platform
from touchledger.plans.defaults import AS_OF, table
from touchledger.plans.purchases.jobs import offline_events
from touchledger.reports.feed import get_skipped_rows
from touchledger.sources.warehouse import Warehouse


def test_attribution_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    warehouse = Warehouse.in_folder(spark, awkward_dir)
    attribution_table = AttributionTable(spark, str(tmp_path))
    attribution_table.refresh(warehouse, AS_OF - timedelta(days=3))
    attribution_table.refresh(warehouse, AS_OF)
    rows_before = to_sorted_tuples(attribution_table.read())
    attribution_table.refresh(warehouse, AS_OF)
    assert to_sorted_tuples(attribution_table.read()) == rows_before and any(
        revised for *_, revised in rows_before
    )


def test_contact_merge_handles_overlapping_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    accounts_df, locations_df = Warehouse.in_folder(spark, awkward_dir).require(
        "dim_users", "dim_user_geolocation"
    )
    accounts_df = filter_platform(accounts_df)
    is_recent = F.dayofmonth("loaded_at") > 23
    contact_table = ContactTable(spark, str(tmp_path))
    contact_table.merge(accounts_df.filter(is_recent), locations_df.filter(~is_recent))
    contact_table.merge(accounts_df.filter(~is_recent), locations_df.filter(~is_recent))
    contact_table.merge(accounts_df.limit(0), locations_df.filter(is_recent))
    assert_matches_reference_sql(
        contact_table.read(), awkward_dir, "latest_contacts_upsert"
    )


def test_overlapping_and_interrupted_loads_do_not_double_count_attempts(
    spark, awkward_dir, tmp_path
):
    response_log_df = table(spark, awkward_dir, "batch_replies")
    with patch.object(
        DeliveryTable, "upsert", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        DeliveryTable(spark, str(tmp_path)).merge(response_log_df.filter("run_id < 2"))
    for batch_df in (response_log_df.filter("run_id > 0"), response_log_df):
        DeliveryTable(spark, str(tmp_path)).merge(batch_df)
    deliveries_df = DeliveryTable(spark, str(tmp_path)).read()
    expected = [
        (row["namespace"], row["order_id"], row["attempts"])
        for row in get_reference_rows(awkward_dir, "order_attempts")
    ]
    assert to_sorted_tuples(
        deliveries_df, "namespace", "order_id", "attempts"
    ) == sorted(expected)


def test_export_overwrites_only_target_partitions(spark, tmp_path):
    channels = [None, "", "Social", "none", "social", "social "]

    def export(order_id: int, channel_filter: str | None = None) -> list[tuple]:
        rows = [(channel, at("10:00"), order_id) for channel in channels]
        purchases_df = make_dataframe(
            spark, "ad_channel string, payment_date timestamp_ntz, order_id long", rows
        )
        return to_sorted_tuples(
            export_by_channel(purchases_df, str(tmp_path), channel_filter),
            "ad_channel",
            "order_id",
        )

    assert export(1) == export(1) == [(channel, 1) for channel in channels]
    assert export(2, channel_filter="social") == [
        (channel, 2 if channel == "social" else 1) for channel in channels
    ]
    assert (
        len(
            {
                path.parent.name.lower()
                for path in tmp_path.glob("channel=*/payment_day=2024-01-25")
            }
        )
        == 6
    )


def test_audience_export_is_sorted_by_value_with_hashed_pii(
    spark, awkward_dir, tmp_path, many_partitions
):
    export_audience(
        build_buyer_audience(offline_events(spark, awkward_dir)),
        str(tmp_path / "audience"),
    )
    files = sorted(Path(tmp_path, "audience").glob("part-*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    values = [float(row["usd_value"]) for row in rows]
    assert len(rows) > 1 and values == sorted(values, reverse=True)
    assert {len(row[name]) for row in rows for name in ("em", "ph", "zp")} <= {0, 64}


def test_quarantined_rows_are_unchanged(spark, awkward_dir):
    purchases_df = table(spark, awkward_dir, "purchases")
    raw_rows_by_seq = {row["row_seq"]: row for row in records(purchases_df)}
    skipped_routes = [
        route
        for route in get_reference_rows(awkward_dir, "route_purchases")
        if not route["kept"]
    ]
    expected = [
        raw_rows_by_seq[route["row_seq"]]
        | {"mode": route["mode"], "reason": route["skip_reason"]}
        for route in skipped_routes
    ]
    assert_same_rows(records(get_skipped_rows(purchases_df, AS_OF)), expected)
