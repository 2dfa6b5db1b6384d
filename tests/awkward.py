"""Generate a small test warehouse from a few edge-case values, so ties, nulls and duplicates are common.

All people, addresses and malformed strings are synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from touchledger.sources.csv_exports import PURCHASE_COLUMNS

SCHEMAS = {
    "interaction_logs": """id long, user_id long, guest_id string, ip_address string, server_name string, url string,
        query_parameters string, created_at_pt timestamp_ntz""",
    "session_starts": """root_session_id long, guest_id string, user_id long, ad_attribution_id string,
        created_at_pt timestamp_ntz, loaded_at timestamp_ntz""",
    "payments": """payment_id long, user_id long, order_id long, email string, payment_created_at_pt timestamp_ntz,
        amount decimal(18,2), is_test_flag int, payment_status_inclusion_flag int, platform string,
        loaded_at timestamp_ntz""",
    "guest_payments": "order_id long, user_id long, root_session_id long, created_at_pt timestamp_ntz",
    "order_line": """order_id long, user_id long, order_item_sku string, order_item_name string,
        order_line_quantity long, order_line_amount decimal(18,2), platform string""",
    "dim_users": "user_id long, phone string, customer_identifier string, platform string, loaded_at timestamp_ntz",
    "dim_user_geolocation": "customer_identifier string, final_postal_code string, loaded_at timestamp_ntz",
    "purchases": f"row_seq long, {', '.join(f'{name} string' for name in PURCHASE_COLUMNS)}, loaded_at timestamp_ntz",
    "purchase_files": "file_id long, file_name string, content string, loaded_at timestamp_ntz",
    "batch_replies": """batch_id long, run_id long, mode string, namespace string, sent_at timestamp_ntz, n_events int,
        order_ids array<string>, status int, body string, transport_error string""",
    "replay_configs": """config_id long, mode string, pixel_id string, dataset_id string, csv_given boolean,
        sql_given boolean, batch_size int, test_flag int, strict_attr int""",
}

# Covers window boundaries, a month end, a DST gap in the test time zone, and sentinel dates.
COMMON_TIMESTAMPS = [
    datetime(2024, 1, day) for day in (1, 16, 20, 22, 23, 24, 25, 26, 27, 29)
] + [datetime(2023, 11, 20)]
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(1969, 7, 1),
    datetime(2100, 10, 24),
    datetime(2200, 1, 1),
]
TIME_OFFSETS_S = (
    0,
    0,
    0,
    0.5,
    -0.25,
    1,
    300,
    600,
    601,
    1800,
    1800.5,
    3600,
    -1800,
    40_000,
)

EMAILS = [
    "ann@example.com",
    " Ann@Example.COM\t",
    "o'bo+1@mail.example",
    "a..b@example.com",
    "é@example.com",
    "",
    None,
]
PHONES = [
    "+1 (202) 555-0100",
    "12025550100",
    "202.555.0101",
    "555-0100",
    "000-000-0000",
    "٢٠٢٥٥٥٠١٠٠",
    "0",
    None,
]
PLATFORMS = ["Laravel"] * 10 + ["laravel", None]
AMOUNTS = [
    Decimal(text)
    for text in ("19.99", "5.00", "5.00", "120.50", "0.01", "0.00", "-5.00")
] + [None]
BLANK_LIKE_VALUES = [None, None, "", "0", " ", " 0\x00"]
TAG_VALUES = {
    "fbclid": ["k1", "", "0", None],
    "utm_source": ["feed", "0", " ", True],
    "utm_campaign": ["spring", "Spring", "été", "", "\U0001f600", "\uff5e", None],
    "utm_content": ["banner", ["a", 1], {"x": None}],
    "ad_id": ["7", 7, 8, "", None],
    "ad_channel": [
        "social",
        "social",
        "search",
        "video",
        "Social",
        "social ",
        "",
        "a/b=c",
        "x" * 300,
        None,
    ],
    "UTM_source": ['say "hi"\n'],
}
MALFORMED_PARAMETERS = [
    None,
    "",
    "[]",
    "{}",
    "null",
    '[{"ad_id":"1"}]',
    '{"ad_id":"1"',
    "{'ad_id':'1'}",
    '"{\\"ad_id\\":\\"1\\"}"',
    '{"ad_id":"1","ad_id":"2"}',
    '{"ad_id":"1","ad_\\u0069d":"2"}',
    '{"ad_id":"1","x":[{"y":1,"y":2}]}',
    '{"ad_id":"1"} and more',
    '{"ad_id":"1"},{"ad_id":"2"}',
    '{"ad_id":"1",}',
    '{"ad_id":NaN}',
    '{"ad_id":01}',
    '{"ad_id":"a\tb"}',
    ' { "ad_\\u0069d" : "9", "ref": {"utm_source": "inner"} }\n',
]
PURCHASE_VALUES = {
    "value": ["19.99", "5", "5.00", " 1e2 ", ".5", "5.", "+7"] * 4
    + ["0", "-5", "$5", "1,50", "NaN", "1e999", "1d", ""],
    "event_time": [
        "1706176800.9",
        "2024-01-25T02:00:00.5-08:00",
        "1/25/2024 9:05",
        " 2024-01-22\n",
        "1706486400",
    ]
    * 5
    + [
        "1706486401",
        "1705881599",
        "1701129600",
        "2023-12-25T10:00Z",
        "1706176800000",
        "1e15",
        "0.5",
        "1970-01-01",
    ]
    + [
        "2024-02-30",
        "2024-01-25 24:00",
        "2024-01-25 10:00:60",
        "25/01/2024",
        "yesterday",
        "10:00:00",
        "",
    ],
    "email": EMAILS,
    "phone": PHONES,
    "zip": ["02134", " SW1A 1AA ", "ÅX-1", "\xa002134", *BLANK_LIKE_VALUES],
    "currency": ["USD", "usd", " eur ", "zł", "", None, None],
    "ip": ["192.0.2.1", *BLANK_LIKE_VALUES],
    "user_agent": ['Agent/1.0 (a, "b")', "two\r\nlines\n", *BLANK_LIKE_VALUES],
    "event_source_url": ["https://shop.example/done", *BLANK_LIKE_VALUES],
    "fbc": [" c.1 ", *BLANK_LIKE_VALUES],
    "fbp": ["p.1", *BLANK_LIKE_VALUES],
    "fbclid": ["k1", *BLANK_LIKE_VALUES],
    "utm_source": ["feed", *BLANK_LIKE_VALUES],
}
EMPTY_EXPORTS = ["", "\ufeff\r\n\n", "ID,Amount"]
HEADER_ALIASES = {
    "amount": "value",
    "created_at": "event_time",
    "zipcode": "zip",
    "ip_address": "ip",
}
RESPONSE_BODIES = [
    "{}",
    "",
    None,
    "<html>error</html>",
    '{"error":null}',
    '{"Error":1}',
    '[{"error":1}]',
    '{"error":1} x',
] + [
    '{"error":false}',
    '{"\\u0065rror":"denied"}',
    '{"error":"{\\"code\\":1}"}',
    '{"error":{"code":1},"error":null}',
    '{"error":{"code":1},"error":"later"}',
    '{"error":null,"error":{"code":190,"message":"a \\"b\\"\\n"}}',
    '{"error":{"code":"190","message":7}}',
    '{"error":{"code":1.0,"message":""}}',
    '{"messages":["warning",null,{"type":"warning","message":"zł"},{"type":"Warning"},{"type":"warning","message":1}]}',
    '{"messages":{"type":"warning","message":"not listed"}}',
    '{"messages":["{\\"type\\":\\"warning\\"}",[{"type":"warning"}],{"type":"w\\u0061rning"}]}',
]
CONFIGS = [
    (1, "web7d", "246810", None, True, True, 7, 0, 0),
    (2, "offline62d", None, "789", None, True, -3, None, None),
    (3, "WEB7D", "123456", None, True, None, None, None, None),
    (4, "web7d", "0", "789", None, None, None, None, None),
    (5, "web7d", "123456", None, False, None, None, None, None),
]


def write_tables(folder: Path, **rows_by_table: list) -> str:
    """Write every table as a Parquet file. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_random_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return pick(COMMON_TIMESTAMPS) + timedelta(seconds=pick(TIME_OFFSETS_S))

    def random_event_time() -> datetime | None:
        return pick(
            [random_timestamp()] * 12
            + [
                pick(EDGE_CASE_TIMESTAMPS) + timedelta(seconds=pick(TIME_OFFSETS_S)),
                None,
            ]
        )

    def random_user_id() -> int | None:
        return pick([1, 1, 1, None, *rng.sample(range(-2, 60), 5)])

    def random_guest_id(user_id: int | None) -> str | None:
        return pick(
            [f"g{user_id if user_id is not None else rng.randrange(9)}"] * 30
            + ["", None, f"g{rng.randrange(60)}"]
        )

    def random_order_id() -> int | None:
        return pick([rng.randrange(80)] * 9 + [None])

    def pick_mostly_null(values: list):
        return pick(values) if rng.random() < 0.1 else None

    def random_query_parameters() -> str | None:
        tags = {
            key: pick(values)
            for key, values in TAG_VALUES.items()
            if rng.random() < 0.7
        }
        return (
            json.dumps(tags, ensure_ascii=pick([True, False]))
            if rng.random() < 0.75
            else pick(MALFORMED_PARAMETERS)
        )

    def random_raw_order_id() -> str | None:
        return pick(
            [str(rng.randrange(400))] * 12
            + [f" {rng.randrange(80)}\t", "007", "HOT", "HOT", "0", "", None]
        )

    def random_field_value(column: str) -> str | None:
        if column in ("order_id", "id"):
            return random_raw_order_id()
        return pick(
            [*PURCHASE_VALUES.get(HEADER_ALIASES.get(column, column), ["note"]), None]
        )

    def make_csv_export() -> str:
        columns = rng.sample(
            [*PURCHASE_COLUMNS, "phone", "Note", " email", "É", ""], pick([3, 20, 25])
        )
        rows = [
            [
                random_field_value(name)
                for name in [*columns, "extra"][
                    : len(columns) + pick([0] * 8 + [1, -2])
                ]
            ]
            for _ in range(70)
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=pick(["\n", "\r\n", "\n\r\n"]),
            quoting=pick([0, csv.QUOTE_ALL]),
        )
        writer.writerows([[pick([name, name.upper()]) for name in columns], *rows])
        return pick(["", "\ufeff"]) + pick(
            [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
        )

    def make_interaction_log(log_id: int) -> tuple:
        ip_address = pick(["192.0.2.1"] * 4 + ["192.0.2.2", "192.0.2.1 ", "", None])
        server_name = pick(["shop.example", "m.shop.example", None])
        url = pick(
            [
                "https://shop.example/offer/a?x=1",
                "https://shop.example/blog/b",
                "",
                None,
            ]
        )
        return (
            log_id,
            random_user_id(),
            random_guest_id(random_user_id()),
            ip_address,
            server_name,
            url,
            random_query_parameters(),
            random_event_time(),
        )

    def make_session(session_id: int) -> tuple:
        user_id = random_user_id()
        return (
            session_id,
            random_guest_id(user_id),
            user_id,
            pick(["A", "A", "A", "B", "a", "", None]),
            random_event_time(),
            random_timestamp(),
        )

    def make_payment(payment_id: int) -> tuple:
        flags = pick([0] * 12 + [1, None]), pick([1] * 12 + [0, None])
        return (
            payment_id,
            random_user_id(),
            random_order_id(),
            pick_mostly_null(EMAILS),
            random_event_time(),
            pick(AMOUNTS),
            *flags,
            pick(PLATFORMS),
            random_timestamp(),
        )

    def make_order_line() -> tuple:
        item = (
            pick(["a", "B", "", "é", None]),
            pick(["Tea", "Thé", None]),
            pick([1, 2, -1, None]),
            pick(AMOUNTS),
        )
        return rng.randrange(70), random_user_id(), *item, pick(PLATFORMS)

    def make_user() -> tuple:
        return (
            rng.randrange(50),
            pick_mostly_null(PHONES),
            pick([*customer_ids, None]),
            pick(PLATFORMS),
            random_timestamp(),
        )

    def make_batch_reply(batch_id: int) -> tuple:
        run_fields = (
            rng.randrange(4),
            pick(["web7d", "offline62d"]),
            pick(["123456", "789", "789 "]),
        )
        order_ids = [random_raw_order_id() for _ in range(rng.randrange(8))]
        response_fields = (
            pick([200] * 10 + [399, 400, None]),
            pick(RESPONSE_BODIES),
            pick_mostly_null(["", "timeout"]),
        )
        return (
            batch_id,
            *run_fields,
            random_timestamp(),
            len(order_ids),
            order_ids,
            *response_fields,
        )

    def add_duplicates(rows: list) -> list:
        rows += rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    customer_ids = [f"c{i}" for i in range(30)]
    return {
        "interaction_logs": [
            make_interaction_log(i) for i in range(900) if rng.random() < 0.95
        ],
        "session_starts": add_duplicates([make_session(i) for i in range(700)]),
        "payments": add_duplicates([make_payment(i) for i in range(300)]),
        "guest_payments": add_duplicates(
            [
                (
                    random_order_id(),
                    random_user_id(),
                    pick([1, 2, 999, None]),
                    random_event_time(),
                )
                for _ in range(200)
            ]
        ),
        "order_line": add_duplicates([make_order_line() for _ in range(250)]),
        "dim_users": add_duplicates([make_user() for _ in range(90)]),
        "dim_user_geolocation": add_duplicates(
            [
                (pick(customer_ids), random_field_value("zip"), random_timestamp())
                for _ in range(45)
            ]
        ),
        "purchases": [
            (i**3, *map(random_field_value, PURCHASE_COLUMNS), random_timestamp())
            for i in rng.sample(range(-9, 1300), 1200)
        ],
        "purchase_files": [
            (file_id, "same name.csv", content, random_timestamp())
            for file_id, content in enumerate(
                [*EMPTY_EXPORTS, *(make_csv_export() for _ in range(18))], start=-1
            )
        ],
        "batch_replies": [make_batch_reply(i) for i in range(250)],
        "replay_configs": CONFIGS,
    }
