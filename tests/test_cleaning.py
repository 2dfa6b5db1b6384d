"""Tests for the purchase cleaning rules, with hand-computed expected results. All personal data is synthetic."""

from datetime import datetime
from hashlib import sha256

import pytest

from tests.support import make_dataframe, records, to_sorted_tuples
from touchledger.functions.times import to_epoch
from touchledger.operators.cleaning import clean_purchases, hash_identifiers
from touchledger.operators.events import build_conversion_events
from touchledger.operators.routing import route_rows
from touchledger.operators.time_recovery import recover_event_times
from touchledger.plans.defaults import AS_OF, DATASET, PIXEL

TEN_AM = 1706176800
LONGEST_EMAIL = "a" * 64 + "@" + "b" * 63 + "." + "c" * 63 + "." + "d" * 61


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expect_nulls(*texts: str | None) -> dict:
    return dict.fromkeys(texts)


CASES = {
    ("order_id", "order_id"): {
        " A-1\t": "A-1",
        "00": "00",
        "\x00\x0b7\r\n": "7",
        "\xa07\x0c": "\xa07\x0c",
    }
    | expect_nulls("0", " 0 ", "", None),
    ("value", "value"): {
        "19.99": 19.99,
        "1e2": 100.0,
        ".5": 0.5,
        "5.": 5.0,
        "\x0c 7\n": 7.0,
        "+3": 3.0,
    }
    | expect_nulls(
        "0.00",
        "-5",
        "$5",
        "1,000",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "1e-999",
        "7\x00",
        "٧",
        ".",
    ),
    ("currency", "currency"): {
        None: "USD",
        "": "",
        " eur ": "EUR",
        "zł": "Zł",
        "0": "0",
    },
    ("email", "em"): {
        " User1@Example.com ": digest("user1@example.com"),
        LONGEST_EMAIL: digest(LONGEST_EMAIL),
    }
    | expect_nulls(
        "nobody@",
        "a@b",
        "a..b@example.com",
        ".a@example.com",
        "a@-x.com",
        "a@x-.com",
        "a@x.1a",
        "é@x.com",
    )
    | expect_nulls(
        LONGEST_EMAIL + "d",
        "a" * 65 + "@x.com",
        "a@" + "b" * 64 + ".com",
        "a@x.com\x0c",
        "a@b@x.com",
    ),
    ("phone", "ph"): {
        "+1 (202) 555-0100": digest("+12025550100"),
        "202.555.0100": digest("+2025550100"),
    }
    | expect_nulls("555-0100", "202-555-010", "٢٠٢٥٥٥٠١٠٠", ""),
    ("zip", "zp"): {
        " SW1A 1AA ": digest("sw1a 1aa"),
        "02134-1234": digest("02134-1234"),
        "ÅX": digest("åx"),
    }
    | expect_nulls("0", " ", None),
    ("event_time", "event_time"): dict.fromkeys(
        [
            "1706176800.9",
            "1.7061768e9",
            " 2024-01-25 10:00\n",
            "2024-01-25T02:00:00-08:00",
            "01/25/2024 10:00:00",
        ],
        TEN_AM,
    )
    | {
        "2024-01-25T15:30:00.999999999999+05:30": TEN_AM,
        "2024-01-25T10:00Z": TEN_AM,
        "1/25/2024": TEN_AM - 36_000,
    }
    | {
        "20240125": 20240125,
        "1706176800000": 1706176800000,
        "-1.9": -1,
        "1969-12-31 23:59:59.5": -1,
    }
    | expect_nulls(
        "0",
        "0.9",
        "",
        "1e15",
        "1970-01-01",
        "2023-02-29",
        "2024-01-25 24:00",
        "2024-01-25 10:00:60",
    )
    | expect_nulls(
        "2024-1-25",
        "2024-01-25Z",
        "2024-01-25 10:00.5",
        "13/1/2024",
        "10:00:00",
        "not a date",
    ),
}

# The reference time (AS_OF) is Monday, 2024-01-29 00:00.
FREE_FORM_CASES = {
    "2024-01-25 10:00": ("2024-01-25 10:00", "regular"),
    "Jan 25, 2024 10:00 AM": ("2024-01-25 10:00", "calendar"),
    "January 5th 2024 at 12:30 a.m.": ("2024-01-05 00:30", "calendar"),
    "Nov 01, 2023 01:26 PM": ("2023-11-01 13:26", "calendar"),
    "Fri, 10 Nov 2023 18:30:10 GMT": ("2023-11-10 18:30:10", "calendar"),
    "Thursday, 25-Jan-2024 2pm PST": ("2024-01-25 22:00", "calendar"),
    "Thu Jan 25 10:00:00 +0530 2024": ("2024-01-25 04:30", "calendar"),
    " 1st of Sept. 2023 ": ("2023-09-01", "calendar"),
    "25.01.2024 9:05": ("2024-01-25 09:05", "calendar"),
    "2024/1/25": ("2024-01-25", "calendar"),
    "1/25/2024 12:00 PM": ("2024-01-25 12:00", "calendar"),
    "2024-01-25T10:00:00-0800": ("2024-01-25 18:00", "calendar"),
    "2024-01-25 10:00:00+00": ("2024-01-25 10:00", "calendar"),
    "2024-01-25 10:00:00.731-05": ("2024-01-25 15:00", "calendar"),
    "1/25/24": ("2024-01-25", "calendar"),
    "12/31/99 0:27": ("1999-12-31 00:27", "calendar"),
    "25-JAN-24": ("2024-01-25", "calendar"),
    "20240125T100000": ("2024-01-25 10:00", "calendar"),
    " @1706176800\t": ("2024-01-25 10:00", "calendar"),
    "2024-01-25 10:00:00 America/Los_Angeles": ("2024-01-25 18:00", "calendar"),
    "10 Jul 2023 04:31 EUROPE/BERLIN": ("2023-07-10 02:31", "calendar"),
    "Jan 25": ("2024-01-25", "calendar"),
    "1 week 2 days ago": ("2024-01-20", "relative"),
    "+1 week -9 days -60 seconds": ("2024-01-26 23:59", "relative"),
    "now": ("2024-01-29", "relative"),
    "Yesterday": ("2024-01-28", "relative"),
    "yesterday noon": ("2024-01-28 12:00", "relative"),
    "22:30:47": ("2024-01-29 22:30:47", "relative"),
    "3 days ago": ("2024-01-26", "relative"),
    "an hour ago": ("2024-01-28 23:00", "relative"),
    "-2 weeks": ("2024-01-15", "relative"),
    "last month": ("2023-12-29", "relative"),
    "last friday 5pm": ("2024-01-26 17:00", "relative"),
    "last monday": ("2024-01-22", "relative"),
    "next monday": ("2024-02-05", "relative"),
}
UNPARSEABLE_TIMES = [
    None,
    "",
    " ",
    "0",
    "pending",
    "25/01/2024",
    "Feb 30, 2024",
    "Jan 25 2024 13:00 PM",
    "today 25:00",
    "may",
]
UNPARSEABLE_TIMES += [
    "2024-01-25 10:00 Atlantis/Capital",
    "9999999 years",
    "9999999 fortnights ago",
    "1 week and",
    "@",
    "@0",
]


@pytest.mark.parametrize(("source", "target"), CASES)
def test_field_cleaning_rules(spark, source, target):
    cases = CASES[source, target]
    purchases_df = make_dataframe(
        spark, f"given string, {source} string", [(text, text) for text in cases]
    )
    assert (
        dict(
            to_sorted_tuples(
                hash_identifiers(clean_purchases(purchases_df)), "given", target
            )
        )
        == cases
    )


def test_order_id_falls_back_to_id_only_when_null(spark):
    purchases_df = make_dataframe(
        spark,
        "row_seq long, order_id string, id string",
        [(1, "", "B"), (2, None, "B"), (3, "A", "B")],
    )
    assert to_sorted_tuples(clean_purchases(purchases_df), "row_seq", "order_id") == [
        (1, None),
        (2, "B"),
        (3, "A"),
    ]


def test_timezone_applies_only_to_timestamps_without_offset(spark):
    texts = [
        "2024-01-25 02:00",
        "1/25/2024 2:00",
        "2024-01-25T10:00Z",
        "2024-01-25T11:00+01:00",
        str(TEN_AM),
    ]
    cleaned_df = clean_purchases(
        make_dataframe(spark, "event_time string", zip(texts)),
        zone="America/Los_Angeles",
    )
    assert to_sorted_tuples(cleaned_df, "event_time") == [(TEN_AM,)] * len(texts)


def test_parses_free_form_timestamps(spark):
    purchases_df = make_dataframe(
        spark, "created_at string", zip([*FREE_FORM_CASES, *UNPARSEABLE_TIMES])
    )
    actual = {
        row["raw_time"]: (row["event_time"], row["time_form"])
        for row in records(recover_event_times(purchases_df, AS_OF))
    }
    expected = {
        text: (to_epoch(datetime.fromisoformat(time)), time_form)
        for text, (time, time_form) in FREE_FORM_CASES.items()
    }
    assert actual == expected | dict.fromkeys(UNPARSEABLE_TIMES, (None, None))


def test_hand_entered_timestamps_with_digits_parse_unless_date_is_invalid(
    spark, sample_dir
):
    recovered_df = recover_event_times(
        spark.read.parquet(f"{sample_dir}/typed_purchases.parquet"), AS_OF
    )
    unparsed_df = (
        recovered_df.filter("event_time is null and raw_time rlike '[1-9]'")
        .select("raw_time")
        .distinct()
    )
    assert to_sorted_tuples(unparsed_df) == [("13/13/24",), ("25/01/2024",)]


def test_relative_times_resolve_in_given_timezone(spark):
    recovered_df = recover_event_times(
        make_dataframe(spark, "event_time string", [("yesterday",)]),
        AS_OF,
        "America/Los_Angeles",
    )
    assert to_sorted_tuples(recovered_df, "event_time") == [
        (to_epoch(datetime(2024, 1, 27, 8)),)
    ]


def test_routing_checks_window_boundaries_and_click_signals(spark):
    cases = [
        ({"event_time": "1706486400", "fbp": "p"}, None, None),
        ({"event_time": "1706486401", "fbp": "p"}, "window", "window"),
        ({"event_time": "1705881600", "utm_source": " "}, None, None),
        ({"event_time": "1705881599", "fbp": "p"}, None, "window"),
        ({"event_time": "1701129600"}, None, "window"),
        ({"event_time": "1701129599"}, "window", "window"),
        ({"event_time": "1706486400", "fbc": " ", "fbclid": "0"}, None, "attribution"),
        ({"event_time": "soon", "value": "0"}, "value", "value"),
    ]
    columns_ddl = ", ".join(
        f"{name} string"
        for name in ("id", "value", "event_time", "fbc", "fbp", "fbclid", "utm_source")
    )
    rows = [
        {"row_seq": row_seq, "id": "A", "value": "1"} | case[0]
        for row_seq, case in enumerate(cases)
    ]
    routed_df = route_rows(
        clean_purchases(make_dataframe(spark, f"row_seq long, {columns_ddl}", rows)),
        AS_OF,
    )
    skip_reasons = [
        reason
        for *_, reason in to_sorted_tuples(routed_df, "row_seq", "mode", "skip_reason")
    ]
    assert skip_reasons == [
        reason
        for _, offline_reason, web_reason in cases
        for reason in (offline_reason, web_reason)
    ]


def test_as_of_defaults_to_current_time(spark):
    rows = [
        (age_days, "A", "1", str(int(datetime.now().timestamp()) - age_days * 86_400))
        for age_days in (-1, 1, 63)
    ]
    purchases_df = make_dataframe(
        spark, "age int, id string, value string, event_time string", rows
    )
    assert to_sorted_tuples(
        build_conversion_events(purchases_df, DATASET, None, ["age"]), "age"
    ) == [(1,)]


def test_duplicate_orders_share_deterministic_event_id(spark):
    duplicate_rows = [
        (order_id, "5", str(TEN_AM), "feed") for order_id in ("A-1", " A-1 ")
    ]
    purchases_df = make_dataframe(
        spark,
        "order_id string, value string, event_time string, utm_source string",
        duplicate_rows,
    )
    expected_id = "ffd81300a5eaf215409aeee791e04fb01ac3eb520802b41627a0c63f7b222cca"
    assert to_sorted_tuples(
        build_conversion_events(purchases_df, PIXEL, AS_OF), "event_id"
    ) == [(expected_id,), (expected_id,)]
