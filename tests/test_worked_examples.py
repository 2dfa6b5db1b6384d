"""Check reports against hand-calculated results on a small warehouse. All users and orders are synthetic.

Users 1 and 2 share a phone number, and user 3 clicked an ad before signing in. 2024-01-22 is a Monday.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    records,
    to_sorted_tuples,
)
from touchledger.operators.campaigns import extract_campaign_params
from touchledger.plans.catalogue import discover_jobs

ADS = {"A": ("social", "spring"), "B": ("social", "winter"), "C": ("search", "winter")}
# session ID, guest ID, user ID, ad ID, time, ingestion lag in seconds
SESSIONS = [
    (1, "g1", 1, "A", "08:00", 1800),
    (2, "g1", 1, "B", "09:00", 1801),
    (3, "g1", 1, "C", "10:00", 0),
    (4, "g2", 2, "A", "11:00", 0),
    (5, "g3", None, "B", "07:00", 0),
    (6, "g3", 3, None, "07:30", 0),
]
# payment ID, user ID, order ID, time, amount, ingestion lag in seconds
PAYMENTS = [
    (1, 1, 101, "12:00", "10.00", 901),
    (2, 1, 102, "2024-01-29 12:00", "30.00", -5),
    (3, 2, 103, "10:30", "5.00", 900),
    (4, 3, 104, "12:00", "7.00", 0),
    (5, 3, 105, "06:00", "8.00", 0),
]
PURCHASES = [
    {"row_seq": 1, "order_id": "101", "value": "9", "event_time": "1/25/2024"},
    {
        "row_seq": 2,
        "order_id": " 101",
        "value": "10.004",
        "event_time": "1/25/2024",
        "fbp": "p",
    },
    {
        "row_seq": 3,
        "id": "103",
        "value": "5",
        "currency": "eur",
        "event_time": "1/1/2024",
        "fbp": "p",
    },
    {"row_seq": 4, "order_id": "104", "value": "7.01", "event_time": "1/1/2020"},
    {"row_seq": 5, "order_id": "S-1", "value": "1"},
]
EXPIRED_TOKEN_BODY = '{"error": {"code": 190, "message": "expired"}}'
# batch ID, time, order IDs, HTTP status, body, transport error
RESPONSES = [
    (1, "10:00", ["101", "102"], 400, EXPIRED_TOKEN_BODY, None),
    (2, "10:14", ["102"], 400, EXPIRED_TOKEN_BODY, None),
    (3, "10:15", ["101"], 200, "{}", None),
    (4, "10:16", ["x", "y", "z"], 200, '{"error": "denied"}', None),
    (5, "10:17", ["x"], None, EXPIRED_TOKEN_BODY, ""),
]


def event_id(namespace: str, order_id: str) -> str:
    return sha256(f"{namespace}|Purchase|{order_id}".encode()).hexdigest()


EXPECTED = {
    "campaign_revenue_rollup": [
        (
            depth,
            *("search", "winter", "C")[:depth],
            *[None] * (3 - depth),
            2,
            2,
            1,
            Decimal(40),
        )
        for depth in range(4)
    ],
    "conversion_paths": [
        ("social > search", 1, 1, Decimal(10), 1.0),
        ("social", 1, 0, Decimal(0), 0.0),
    ],
    "acquisition_cohort_value": [
        (date(2024, 1, 22), "search", 0, 1, 1, Decimal(10), 10.0),
        (date(2024, 1, 22), "search", 1, 1, 1, Decimal(30), 40.0),
        (date(2024, 1, 22), None, 0, 2, 2, Decimal(20), 10.0),
    ],
    "cross_account_attribution": [
        (1, 1, 1, 4, "A", 2, "moved"),
        (2, 1, 1, 4, "A", 2, "moved"),
        (3, 2, 1, 3, "C", 1, "gained"),
        (4, 3, 3, None, None, None, "none"),
        (5, 3, 3, None, None, None, "none"),
    ],
    "stitched_session_attribution": [
        (1, 1, 3, "C", "same"),
        (2, 1, 3, "C", "same"),
        (3, 2, None, None, "none"),
        (4, 3, 5, "B", "gained"),
        (5, 3, None, None, "none"),
    ],
    "source_freshness": [
        ("payments", date(2024, 1, 25), 4, 0, 1, 901, 901),
        ("payments", date(2024, 1, 29), 1, 0, 0, -5, -5),
        ("session_starts", date(2024, 1, 25), 6, 0, 1, 1801, 1801),
    ],
    "split_web_offline": [
        ("101", "web7d", 2, 2, event_id("123456", "101"), None),
        ("103", "offline62d", 3, 1, event_id("789", "103"), "window"),
        ("104", "none", 4, 1, None, "window"),
        ("S-1", "none", 5, 1, None, "event_time"),
    ],
    "reconcile_purchases_payments": [
        ("101", 10.004, "USD", 1, Decimal(10), "agrees"),
        ("102", None, None, 1, Decimal(30), "payments_only"),
        ("103", 5.0, "EUR", 1, Decimal(5), "other_currency"),
        ("104", 7.01, "USD", 1, Decimal(7), "differs"),
        ("105", None, None, 1, Decimal(8), "payments_only"),
        ("S-1", 1.0, "USD", None, None, "feed_only"),
    ],
    "replay_configured_runs": [
        (1, "web7d", None, 5, 1, 1, 4, 0, True, True),
        (2, "web7d", None, 5, 2, 2, 3, 0, False, True),
        (3, "offline62d", None, 5, 3, 2, 2, 1, False, False),
        (4, "offline62d", "id", *[None] * 7),
    ],
    "delivery_outages": [
        (1, "789", at("10:00"), at("10:14"), 2, 3, at("10:15")),
        (4, "789", at("10:16"), at("10:17"), 2, 4, None),
    ],
    "stream_delivery_health": [
        ("789", at("09:15"), 2, 2, 3, 3, True),
        *(
            ("789", at(start), 5, 4, 8, 7, True)
            for start in ("09:30", "09:45", "10:00")
        ),
        ("789", at("10:15"), 3, 2, 5, 4, True),
    ],
    "run_failure_reasons": [
        (1, 1, "http", 400, 190, "expired", 2, 3, 1, at("10:00"), at("10:14")),
        (1, 2, "api", 200, None, "denied", 1, 3, 4, at("10:16"), at("10:16")),
        (1, 3, "transport", None, 190, "", 1, 1, 5, at("10:17"), at("10:17")),
    ],
    "unreported_campaign_revenue": [
        ("winter", "accepted", 1, Decimal(10), 0.25),
        ("winter", "failed", 1, Decimal(30), 0.75),
        (None, "waiting", 1, Decimal(5), 0.25),
        (None, "skipped", 1, Decimal(7), 0.35),
        (None, "not_exported", 1, Decimal(8), 0.4),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since a single job leaves most cores idle."""

    def get_load_time(time: str, lag_seconds: int):
        return at(time) + timedelta(seconds=lag_seconds)

    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        interaction_logs=[
            {
                "id": session_id,
                "query_parameters": json.dumps(
                    dict(zip(("ad_channel", "utm_campaign"), ADS.get(ad_id, ())))
                ),
            }
            for session_id, _, _, ad_id, *_ in SESSIONS
        ],
        session_starts=[
            (*session, at(time), get_load_time(time, lag))
            for *session, time, lag in SESSIONS + SESSIONS[:1]
        ],
        payments=[
            (
                *ids,
                None,
                at(time),
                Decimal(amount),
                0,
                1,
                "Laravel",
                get_load_time(time, lag),
            )
            for *ids, time, amount, lag in PAYMENTS + PAYMENTS[:1]
        ],
        dim_users=[
            (user_id, "202-555-0100", None, "Laravel", at("00:00"))
            for user_id in (1, 2)
        ],
        purchases=PURCHASES,
        batch_replies=[
            (
                batch_id,
                1,
                "offline62d",
                "789",
                at(time),
                len(order_ids),
                order_ids,
                *response,
            )
            for batch_id, time, order_ids, *response in RESPONSES
        ],
        replay_configs=[
            (1, "web7d", "5", None, None, True, None, None, None),
            (2, "web7d", "5", None, None, True, None, 0, 0),
            (3, "offline62d", None, "6", None, True, 0, None, None),
            (4, "offline62d", "5", None, None, True, None, None, None),
        ],
    )
    pool = ThreadPoolExecutor(max_workers=4)
    jobs = discover_jobs()
    yield {
        name: pool.submit(lambda job: records(job(spark, data_dir)), jobs[name])
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(
        [list(row.values()) for row in results[name].result()],
        list(map(list, EXPECTED[name])),
    )


def test_json_with_spoofed_end_sentinel_is_rejected(spark):
    query_params = [
        '{"ad_id":"x"}',
        '{"ad_id":"x"},"end of the JSON text"',
        '{"ad_id":"x"},"end of the JSON text"]',
    ]
    parsed = extract_campaign_params(
        make_dataframe(
            spark, "id int, query_parameters string", enumerate(query_params)
        )
    )
    assert to_sorted_tuples(parsed, "id", "parsed") == [
        (0, True),
        (1, False),
        (2, False),
    ]
