"""Tests for late-arriving data and for crashes between a job's writes and Spark's micro-batch commit."""

import json
import os
import time
import uuid
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    at,
    get_reference_rows,
    make_dataframe,
    get_plan_metrics,
    to_sorted_tuples,
)
from touchledger.delivery.transport import get_dry_run_calls
from touchledger.plans.defaults import AS_OF, DATASET, PIXEL, dry_run
from touchledger.plans.streams.jobs import stream_web_replay
from touchledger.streaming.attribution import (
    CurrentTouch,
    PaymentAttribution,
    RepeatBuyers,
)
from touchledger.streaming.counters import CampaignTraffic
from touchledger.streaming.feeds import SCHEMAS, watch_files, watch_table
from touchledger.streaming.job import StreamJob
from touchledger.streaming.replay import CsvFolderReplay, PurchaseReplay
from touchledger.streaming.visits import Visits


@pytest.fixture
def logs(spark):
    return spark.range(100).selectExpr("id", "'{}' as query_parameters")


def run(job: StreamJob, streams: list, crash: bool = False):
    """Drain the streams and return the job's result. With `crash`, the first attempt fails after writing its micro-batch."""
    if crash:

        def process_batch_then_fail(batch, name):
            type(job).absorb(job, batch, name)
            raise RuntimeError("crashed on purpose")

        job.absorb = process_batch_then_fail
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            job.drain(*streams)
        del job.absorb
    job.drain(*streams)
    return job.result()


def feed(job: StreamJob, crash: bool = False, **tables: list):
    for name, rows in tables.items():
        Path(job.folder, name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows),
            f"{job.folder}/{name}/{uuid.uuid4().hex}.parquet",
        )
    return run(
        job,
        [watch_table(job.spark, name, f"{job.folder}/{name}") for name in tables],
        crash,
    )


def test_late_sessions_move_current_touch_earlier_or_later(spark, tmp_path, logs):
    job = CurrentTouch(spark, str(tmp_path), logs)

    def ingest(*sessions, crash=False) -> list[tuple]:
        rows = [
            (session_id, 1, ad_id, at(timestamp))
            for session_id, ad_id, timestamp in sessions
        ]
        return to_sorted_tuples(
            feed(job, crash, session_starts=rows),
            "ad_attribution_id",
            "root_session_id",
            "sessions",
        )

    assert ingest((1, "B", "08:00"), (2, "A", "10:00"), (3, "A", "12:00")) == [
        ("A", 2, 2)
    ]
    assert ingest(
        (4, "A", "09:00"), (5, "A", "07:00"), (3, "A", "12:00"), crash=True
    ) == [("A", 4, 3)]
    assert ingest((6, "C", "11:00"), (100, "D", "13:00")) == [("A", 3, 1)]


def test_late_session_updates_payment_attribution(spark, tmp_path, logs):
    job = PaymentAttribution(spark, str(tmp_path), logs)
    payment = (1, 1, 1, at("12:00"), None, 0, 1, "Laravel")

    def ingest(payments, sessions, crash=False) -> list[tuple]:
        return to_sorted_tuples(
            feed(job, crash, payments=payments, session_starts=sessions),
            "payment_id",
            "root_session_id",
        )

    assert ingest([payment], []) == [(1, None)]
    assert ingest(
        [], [(5, 1, "A", at("10:00")), (6, 1, "B", at("13:00"))], crash=True
    ) == [(1, 5)]
    assert ingest([payment], [(7, 1, "A", at("09:00"))]) == [(1, 7)]


def test_late_request_merges_two_visits(spark, tmp_path):
    job = Visits(spark, str(tmp_path))
    separate_visits = feed(
        job,
        interaction_logs=[
            (1, None, "g", "[]", at("10:00")),
            (3, None, "g", '{"ad_id":9}', at("11:00")),
        ],
    )
    assert to_sorted_tuples(separate_visits, "landing_id", "hits", "ad") == [
        (1, 1, None),
        (3, 1, "9"),
    ]
    merged_visits = feed(
        job, crash=True, interaction_logs=[(2, None, "g", None, at("10:30"))]
    )
    assert to_sorted_tuples(merged_visits) == [
        (1, "g", at("10:00"), at("11:00"), 3, "9")
    ]


def test_replayed_micro_batch_is_counted_once(spark, tmp_path):
    job = CampaignTraffic(spark, str(tmp_path))
    params = '{"utm_campaign":"c"}'
    feed(
        job,
        interaction_logs=[
            (1, None, "g", params, at("10:00")),
            (2, None, "g", params, at("2024-02-20")),
        ],
    )
    counts = feed(
        job, crash=True, interaction_logs=[(3, 7, "g", params, at("10:59:59.5"))]
    )
    assert to_sorted_tuples(counts, "hour_start", "hits", "signed_in") == [
        (at("10:00"), 2, 1),
        (at("2024-02-20"), 1, 0),
    ]


def test_running_query_processes_new_files(spark, tmp_path):
    job = RepeatBuyers(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = job.start(
        watch_table(spark, "guest_payments", str(landing_dir)), every="100 milliseconds"
    )
    try:
        for order_id, expected in [(1, []), (2, [(7, 1, 2, at("10:02"))])]:
            checkout = (order_id, 7, None, at(f"10:0{order_id}"))
            pq.write_table(
                make_arrow_table(SCHEMAS["guest_payments"], [checkout]),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(landing_dir / f"{order_id}.parquet")
            # The first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert to_sorted_tuples(job.result()) == expected
    finally:
        query.stop()


def test_each_order_is_posted_once_after_crash_recovery(spark, tmp_path):
    job = PurchaseReplay(
        spark, str(tmp_path), PIXEL, dry_run(spark, recorded=True), AS_OF
    )

    def make_purchases(*rows) -> list[dict]:
        return [
            {
                "row_seq": row_seq,
                "id": order_id,
                "value": value,
                "event_time": "1/25/2024",
                "fbp": "p",
            }
            for row_seq, order_id, value in rows
        ]

    feed(
        job,
        crash=True,
        purchases=make_purchases((1, "A", "5"), (2, "A", "5"), (3, "B", "unreadable")),
    )
    feed(job, purchases=make_purchases((4, "A", "6"), (5, "B", "7")))
    bodies = [
        json.loads(body)
        for (body,) in to_sorted_tuples(
            get_dry_run_calls(spark, job.delivery.transport), "body"
        )
    ]
    posted = [
        (event["custom_data"]["order_id"], event["custom_data"]["value"])
        for body in bodies
        for event in body["data"]
    ]
    assert sorted(posted) == [("A", 5), ("B", 7)]


def test_each_file_is_posted_once_after_crash_recovery(spark, tmp_path):
    job = CsvFolderReplay(
        spark,
        str(tmp_path / "job"),
        DATASET,
        dry_run(spark, recorded=True, batch_size=2),
        AS_OF,
    )
    (input_dir := tmp_path / "exports").mkdir()
    for filename in ("shop [1] {a,b}.csv", "100% été.csv"):
        (input_dir / filename).write_text(
            "id,amount,created_at\n"
            + "A,5,1/25/2024\n" * 2
            + "B,5,1/25/2024\nC,0,1/25/2024\n"
        )
    counts = run(job, [watch_files(spark, str(input_dir))], crash=True)
    assert (
        to_sorted_tuples(counts, "processed", "sent", "skipped", "batches", "orders")
        == [(4, 3, 1, 2, 2)] * 2
    )
    assert get_dry_run_calls(spark, job.delivery.transport).count() == 4


def test_backdated_files_are_processed_once(spark, tmp_path):
    replay_job = CsvFolderReplay(
        spark, str(tmp_path / "replay"), DATASET, dry_run(spark, recorded=True), AS_OF
    )
    buyers_job = RepeatBuyers(spark, str(tmp_path / "buyers"))
    csv_dir = tmp_path / "csv"
    parquet_dir = tmp_path / "parquet"
    csv_dir.mkdir()
    parquet_dir.mkdir()
    for age_days in (0, 30, None):
        if age_days is not None:
            csv_path = csv_dir / f"{age_days}.csv"
            parquet_path = parquet_dir / f"{age_days}.parquet"
            csv_path.write_text("id,amount,created_at\nA,5,1/25/2024\n")
            pq.write_table(
                make_arrow_table(
                    SCHEMAS["guest_payments"], [(age_days, 7, 1, at("10:00"))]
                ),
                parquet_path,
            )
            for path in (csv_path, parquet_path):
                os.utime(path, (time.time() - age_days * 86_400,) * 2)
        replay_job.drain(watch_files(spark, str(csv_dir)))
        buyers_job.drain(watch_table(spark, "guest_payments", str(parquet_dir)))
    assert (
        to_sorted_tuples(replay_job.result(), "sent") == [(1,), (1,)]
        and get_dry_run_calls(spark, replay_job.delivery.transport).count() == 2
    )
    assert to_sorted_tuples(buyers_job.result(), "user_id", "most_orders") == [(7, 2)]


def test_single_user_lookup_scans_small_fraction_of_history(spark, tmp_path, logs):
    job = CurrentTouch(spark, str(tmp_path), logs)
    job.history.append(
        spark.range(0, 2_000_000, numPartitions=2).selectExpr(
            "id", "id % 200000 as user_id"
        )
    )
    user_history = job.related(make_dataframe(spark, "user_id long", [(5,)]))
    assert len(user_history.collect()) == 10
    scan_row_counts = [
        metrics["numOutputRows"]
        for name, metrics in get_plan_metrics(user_history)
        if name.startswith("Scan parquet")
    ]
    assert 0 < sum(scan_row_counts) < 0.03 * 2_000_000


def test_empty_stream_posts_nothing(spark, empty_dir):
    assert stream_web_replay(spark, empty_dir).count() == 0


def test_transport_receives_one_intact_event_per_web_order(spark, awkward_dir):
    events = get_reference_rows(awkward_dir, "web_events")
    candidate_rows = {
        (
            event["event_id"],
            event["custom_data"]["order_id"],
            1,
            event["row_seq"],
            event["event_time"],
            event["custom_data"]["value"],
        )
        for event in events
    }
    posted = to_sorted_tuples(stream_web_replay(spark, awkward_dir))
    assert set(posted) < candidate_rows
    assert Counter(row[0] for row in posted) == Counter(
        {event["event_id"] for event in events}
    )
