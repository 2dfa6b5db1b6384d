import io
import json
import os
import tracemalloc
import urllib.error
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise, product
from pathlib import Path
from types import SimpleNamespace
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.awkward import SCHEMAS, write_tables
from tests.support import (
    at,
    get_reference_rows,
    make_dataframe,
    records,
    to_sorted_tuples,
)
from touchledger.delivery import sender
from touchledger.delivery.backfill import Source, backfill, resend_failed
from touchledger.delivery.run import Run, replay, stage_purchases
from touchledger.delivery.sender import DeliveryOptions
from touchledger.delivery.transport import (
    DryRunTransport,
    HttpTransport,
    Response,
    Request,
    get_dry_run_calls,
)
from touchledger.operators.events import Destination, InvalidOptionsError
from touchledger.plans.catalogue import discover_jobs
from touchledger.plans.defaults import AS_OF, DATASET, PIXEL
from touchledger.reports.delivery import summarize_runs
from touchledger.sources.csv_exports import scan_csv
from touchledger.storage import folders
from touchledger.storage.task_files import TaskFolder

# Dummy token for tests; not a real credential.
TOKEN = "not-a-real-token"


@pytest.fixture
def purchases(spark):
    """Return 1,000 purchases, 150 of which have a value of zero."""
    return spark.range(1000).selectExpr(
        "id as row_seq",
        "concat('A-', id) as order_id",
        "if(id < 150, 0, 5) as value",
        "1706176800 as event_time",
        "'p' as fbp",
    )


@pytest.fixture
def recording(tmp_path) -> DryRunTransport:
    return DryRunTransport(inbox=f"file:{tmp_path}/the inbox")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "the run")


def make_unthrottled_delivery(transport, **options) -> DeliveryOptions:
    return DeliveryOptions(transport, **{"pause_s": 0, "senders": 2} | options)


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            key: drop_nulls(child) for key, child in value.items() if child is not None
        }
    return value


@pytest.mark.parametrize(
    ("kind", "path", "label"),
    [
        ("web", "v20.0/123456/events", {"test_event_code": "TEST_0972d361"}),
        ("offline", "v20.0/789/events", {"upload_tag": "offline_backfill"}),
    ],
)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_request_payloads_match_reference_events(
    spark, request, tables, kind, path, label
):
    data_dir = request.getfixturevalue(tables)
    events = sorted(
        get_reference_rows(data_dir, f"{kind}_events"),
        key=lambda event: event["row_seq"],
    )
    expected = [
        {
            "batch_no": batch_no,
            "n_events": len(batch),
            "first_row_seq": batch[0]["row_seq"],
            "last_row_seq": batch[-1]["row_seq"],
            "event_ids": [event["event_id"] for event in batch],
            "path": path,
            **label,
            "body": label
            | {"data": [drop_nulls(event | {"row_seq": None}) for event in batch]},
        }
        for batch_no, batch in enumerate(
            (events[start : start + 400] for start in range(0, len(events), 400)),
            start=1,
        )
    ]
    requests = records(
        discover_jobs()[f"{kind}_requests"](spark, data_dir).orderBy("batch_no")
    )
    assert (
        expected
        and [row | {"body": json.loads(row["body"])} for row in requests] == expected
    )


def test_run_records_failed_batch_and_continues(purchases, folder):
    def transport(request):
        if request.batch_no == 2:
            raise TimeoutError("no answer")
        return Response(
            200,
            '{"messages": [{"type": "info"}, {"type": "warning", "message": "few keys"}]}',
        )

    run = replay(
        purchases,
        PIXEL,
        make_unthrottled_delivery(transport),
        folder,
        ["row_seq"],
        AS_OF,
    )
    assert to_sorted_tuples(
        run.ledger(),
        "batch_no",
        "n_events",
        "outcome",
        "transport_error",
        "warnings.message",
    ) == [
        (1, 400, "sent", None, ["few keys"]),
        (2, 400, "failed", "TimeoutError: no answer", []),
        (3, 50, "sent", None, ["few keys"]),
    ]
    summary = json.loads(Path(folder, "summaries", "backfill.json").read_text())
    assert summary.pop("duration") >= 0
    expected_counts = {
        "processed": 1000,
        "kept": 850,
        "sent": 450,
        "skipped": 150,
        "failed": 400,
    }
    assert summary == {
        "mode": "web7d",
        **expected_counts,
        "test": True,
        "success": False,
    }
    assert to_sorted_tuples(
        summarize_runs(run.ledger()), "sent", "failed", "warnings"
    ) == [(450, 400, 2)]


def test_live_web_run_omits_test_event_code(spark, purchases, folder, recording):
    run = replay(
        purchases,
        replace(PIXEL, test=False),
        make_unthrottled_delivery(recording),
        folder,
        ["row_seq"],
        AS_OF,
    )
    assert [
        list(json.loads(body))
        for (body,) in to_sorted_tuples(get_dry_run_calls(spark, recording), "body")
    ] == [["data"]] * 3
    assert run.finish()["test"] is False


def test_replay_parses_free_form_timestamps(spark, tmp_path):
    raw_times = [
        "2024-01-25 10:00",
        "Jan 25, 2024 10:00 AM",
        "yesterday",
        "tomorrow",
        "3 months ago",
        "pending",
        None,
    ]
    rows = [
        {"row_seq": row_seq, "id": "A", "value": "5", "created_at": raw_time}
        for row_seq, raw_time in enumerate(raw_times)
    ]
    sent_df = discover_jobs()["replay_with_free_form_times"](
        spark, write_tables(tmp_path, purchases=rows)
    )
    assert to_sorted_tuples(sent_df, "row_seq", "event_time") == [
        (0, 1706176800),
        (1, 1706176800),
        (2, 1706400000),
    ]


def test_task_retry_does_not_send_duplicate_batches(
    spark, purchases, folder, recording
):
    def crashing_transport(request):
        if request.batch_no == 5 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return recording(request)

    run = replay(
        purchases,
        DATASET,
        make_unthrottled_delivery(crashing_transport, batch_size=100),
        folder,
        ["row_seq"],
        AS_OF,
    )
    assert (
        to_sorted_tuples(get_dry_run_calls(spark, recording), "batch_no")
        == to_sorted_tuples(run.ledger(), "batch_no")
        == list(zip(range(1, 10)))
    )


def test_restart_reuses_staged_events_and_rejects_changed_options(
    spark, purchases, folder, recording
):
    delivery = make_unthrottled_delivery(recording)
    stage_purchases(
        Run(spark, folder, DATASET, delivery), purchases, ["row_seq"], AS_OF
    ).deliver(stop_after=1)
    for changed_delivery in (
        replace(delivery, batch_size=7),
        replace(delivery, transport=lambda request: Response(200, "")),
    ):
        with pytest.raises(InvalidOptionsError, match="other options"):
            replay(purchases, DATASET, changed_delivery, folder, ["row_seq"], AS_OF)
    run = replay(
        purchases.limit(0),
        DATASET,
        delivery,
        folder,
        ["row_seq"],
        AS_OF + timedelta(days=365),
    )
    assert to_sorted_tuples(run.ledger(), "batch_no", "start_no") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert (
        run.finish()["processed"],
        run.finish()["sent"],
        get_dry_run_calls(spark, recording).count(),
    ) == (1000, 850, 3)


def test_backfill_resumes_when_source_is_missing(spark, purchases, folder):
    delivery = make_unthrottled_delivery(DryRunTransport())
    stage_purchases(
        Run(spark, folder, DATASET, delivery), purchases, ["row_seq"], AS_OF
    )
    assert (
        backfill(
            spark, Source(csv=f"{folder}/gone.csv"), DATASET, delivery, folder
        ).finish()["sent"]
        == 850
    )


def test_skipped_purchases_are_counted_but_not_stored(
    spark, purchases, folder, monkeypatch
):
    stored_dfs, original_stored = [], folders.stored
    monkeypatch.setattr(
        folders,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    run = stage_purchases(
        Run(spark, folder, DATASET, make_unthrottled_delivery(DryRunTransport())),
        purchases,
        ["row_seq"],
        AS_OF,
    )
    assert (run.notes["processed"], [df.count() for df in stored_dfs]) == (1000, [850])


def test_task_retry_does_not_double_count_purchases(spark, purchases, folder):
    @F.udf("long")
    def fail_on_first_attempt(row_seq):
        if row_seq == 999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the source went away")
        return row_seq

    flaky_df = purchases.coalesce(1).withColumn(
        "row_seq", fail_on_first_attempt("row_seq")
    )
    run = stage_purchases(
        Run(spark, folder, DATASET, make_unthrottled_delivery(DryRunTransport())),
        flaky_df,
        ["row_seq"],
        AS_OF,
    )
    assert run.notes["processed"] == 1000


@pytest.mark.parametrize("condition", ["false", "row_seq < 0"])
def test_empty_source_reports_zero_processed_rows(spark, purchases, folder, condition):
    empty_df = purchases.filter(condition).distinct()
    run = stage_purchases(
        Run(spark, folder, DATASET, make_unthrottled_delivery(DryRunTransport())),
        empty_df,
        ["row_seq"],
        AS_OF,
    )
    assert run.notes["processed"] == 0


def test_configured_runs_parse_their_exports_once(spark, tmp_path, monkeypatch):
    scan_calls = []
    monkeypatch.setattr(
        "touchledger.delivery.backfill.scan_csv",
        lambda *args: scan_calls.append(args) or scan_csv(*args),
    )
    # Synthetic data: a duplicate order, a missing fbp, a missing order ID, a truncated record and a multiline record.
    lines = [
        *["A,5,1706176800,p"] * 2,
        "B,5,1706176800,",
        ",5,1706176800,p",
        "",
        "C",
        '"D\nE",5,1702000000,p',
    ]
    contents = [
        "\n".join(["order_id,value,event_time,fbp", *lines]),
        "id,amount,created_at\nF,5,1706176800",
        "",
    ]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    both_sources = {"csv_given": True, "sql_given": True}
    configs = [
        {"config_id": 1, "mode": "web7d", "pixel_id": "1", "csv_given": True},
        {"config_id": 2, "mode": "web7d", "pixel_id": "2", "sql_given": True},
        {"config_id": 3, "mode": "web7d", "csv_given": True},
        {"config_id": 4, "mode": "offline62d", "dataset_id": "4", "batch_size": 2}
        | both_sources,
    ]
    data_dir = write_tables(tmp_path, purchase_files=files, replay_configs=configs)
    reports_df = discover_jobs()["replay_configured_runs"](spark, data_dir)
    assert to_sorted_tuples(
        reports_df, "config_id", "refusal", "processed", "kept", "failed"
    ) == [
        (1, None, 7, 2, 0),
        (2, None, 0, 0, 0),
        (3, "id", None, None, None),
        (4, None, 7, 5, 2),
    ]
    assert len(scan_calls) == 1


def test_per_sender_interval_scales_with_sender_count(purchases, folder):
    delivery = DeliveryOptions(
        DryRunTransport(), batch_size=100, pause_s=0.1, senders=3
    )
    ledger_df = replay(
        purchases, DATASET, delivery, folder, ["row_seq"], AS_OF
    ).ledger()
    timestamps = [
        sent_at for _, sent_at in to_sorted_tuples(ledger_df, "batch_no", "sent_at")
    ]
    assert all(
        later - earlier >= timedelta(seconds=0.3)
        for earlier, later in zip(timestamps, timestamps[3:], strict=False)
    )


def posts_per_second(timestamps: list) -> float:
    return (len(timestamps) - 1) / (max(timestamps) - min(timestamps)).total_seconds()


def test_eight_senders_sustain_target_rate_on_four_cores(purchases, folder):
    ledger_df = replay(
        purchases,
        DATASET,
        DeliveryOptions(DryRunTransport(), batch_size=34),
        folder,
        ["row_seq"],
        AS_OF,
    ).ledger()
    assert (
        3.5
        <= posts_per_second(
            [sent_at for (sent_at,) in to_sorted_tuples(ledger_df, "sent_at")]
        )
        <= 4
    )


def test_single_active_sender_uses_full_rate_limit(tmp_path, monkeypatch):
    clock = SimpleNamespace(
        now=1000.0, time=lambda: clock.now, time_ns=lambda: round(clock.now * 1e9)
    )
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(sender, "time", clock)
    first_limiter, second_limiter = (
        sender._RateLimiter(0.25, 8, slot, TaskFolder(f"file:{tmp_path}"))
        for slot in (0, 1)
    )

    def measure_intervals(count: int) -> list[float]:
        return [
            (later - earlier) / 1e6
            for earlier, later in pairwise(
                first_limiter.wait() for _ in range(count + 1)
            )
        ]

    assert measure_intervals(4) == [2, 2, 0.25, 0.25]
    second_limiter.wait()
    assert measure_intervals(2) == [0.5, 0.5]
    second_limiter.leave()
    assert measure_intervals(6)[-1] == 0.25


@pytest.mark.parametrize(
    ("destination", "absent"),
    [*product([PIXEL, DATASET], ["order_id", "value", "event_time"]), (PIXEL, "fbp")],
)
def test_missing_required_column_skips_all_rows(spark, folder, destination, absent):
    columns = {
        "order_id": "'A'",
        "value": "5",
        "event_time": "1706176800",
        "fbp": "'p'",
    }
    select_list = ", ".join(
        f"{value} AS {name}" for name, value in columns.items() if name != absent
    )
    source = Source(
        sql=f"SELECT {select_list} FROM range(6)",
        free_form_times=absent == "event_time",
    )
    backfill(
        spark,
        source,
        destination,
        make_unthrottled_delivery(DryRunTransport()),
        folder,
        AS_OF,
    )
    summary = json.loads(Path(folder, "summaries", "backfill.json").read_text())
    assert (summary["processed"], summary["skipped"], summary["success"]) == (
        6,
        6,
        True,
    )


def test_batch_order_within_shards_is_independent_of_sender_count(purchases, folder):
    deliveries = [
        make_unthrottled_delivery(DryRunTransport(), batch_size=20, senders=num_senders)
        for num_senders in (1, 3)
    ]
    serial_run, parallel_run = (
        replay(
            purchases,
            DATASET,
            delivery,
            f"{folder}/{delivery.senders}",
            ["row_seq"],
            AS_OF,
            shard_digits=1,
        )
        for delivery in deliveries
    )
    assert to_sorted_tuples(serial_run.batched_events) == to_sorted_tuples(
        parallel_run.batched_events
    )
    send_order = [
        (shard, batch_no)
        for shard, _, batch_no in to_sorted_tuples(
            parallel_run.ledger(), "shard", "sent_at", "batch_no"
        )
    ]
    assert send_order == sorted(send_order)


def test_resend_skips_delivered_orders(spark, purchases, folder):
    batches = [(["A-1", "A-200", "A-201", "A-202"], 500), (["A-201"], 200)]
    rows = [
        (run_id, 1, "", "789", at("10:00"), 1, order_ids, status, "", None)
        for run_id, (order_ids, status) in enumerate(batches)
    ]
    response_log_df = make_dataframe(spark, SCHEMAS["batch_replies"], rows)

    def resend(transport) -> list[tuple]:
        run = resend_failed(
            purchases,
            response_log_df,
            DATASET,
            make_unthrottled_delivery(transport),
            folder,
            AS_OF,
        )
        return to_sorted_tuples(run.ledger(), "order_ids", "outcome")

    assert resend(lambda request: Response(503, "")) == [(["A-200", "A-202"], "failed")]
    assert resend(DryRunTransport()) == [(["A-200", "A-202"], "sent")]
    assert resend(DryRunTransport()) == []


@pytest.mark.parametrize(
    ("build", "reason"),
    [
        (lambda: Destination("web", "1"), "mode"),
        (lambda: Destination("web7d", "0"), "id"),
        (Source, "source"),
    ],
)
def test_rejects_invalid_options(build, reason):
    with pytest.raises(InvalidOptionsError) as exc_info:
        build()
    assert exc_info.value.reason == reason


class TestHttpTransport:
    """These tests mock urlopen, so they make no network calls."""

    transport = HttpTransport("https://ads.example/", TOKEN, timeout_s=5)
    request = Request("v20.0/789/events", '{"data": []}', 1)

    def test_sends_token_in_request_body(self, monkeypatch):
        def fake_urlopen(http_request, timeout):
            assert (http_request.full_url, http_request.get_method(), timeout) == (
                "https://ads.example/v20.0/789/events",
                "POST",
                5,
            )
            assert json.loads(http_request.data) == {"access_token": TOKEN, "data": []}
            return addinfourl(io.BytesIO(b"{}"), {}, http_request.full_url, 200)

        monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
        assert self.transport(self.request) == (200, "{}")
        assert TOKEN not in repr(self.transport)

    def test_http_error_returns_body_with_token_redacted(self, monkeypatch):
        def raise_http_error(http_request, timeout):
            raise urllib.error.HTTPError(
                http_request.full_url,
                400,
                "Bad",
                {},
                io.BytesIO(f"{TOKEN} ran out".encode()),
            )

        monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
        assert self.transport(self.request) == (400, "[token] ran out")


def test_sender_memory_stays_bounded_on_large_run(spark, folder):
    def report_memory(request: Request) -> Response:
        if not tracemalloc.is_tracing():
            # Warm up Arrow: its first array loads extra libraries that should not count toward the run's memory.
            pa.array([0])
            tracemalloc.start()
        allocated_bytes = (
            tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        )
        if request.batch_no == 300:
            tracemalloc.stop()
        return Response(200, str(allocated_bytes))

    # Synthetic 30 kB browser IDs produce 90 MB of requests from a small number of purchases.
    purchases_df = spark.range(3000).selectExpr(
        "id as row_seq",
        "concat('A-', id) as order_id",
        "5 as value",
        "1706176800 as event_time",
        "repeat('p', 30000) as fbp",
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    run = replay(
        purchases_df,
        PIXEL,
        make_unthrottled_delivery(report_memory, batch_size=10, senders=1),
        folder,
        ["row_seq"],
        AS_OF,
    )
    memory_samples = [int(body) for (body,) in to_sorted_tuples(run.ledger(), "body")]
    assert len(memory_samples) == 300 and max(memory_samples) < 12 << 20
    assert spark.conf.get(conf_key) == original_value
