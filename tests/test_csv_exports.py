"""Test the CSV reader against Python's csv module. All exports are synthetic, and malformed data is intentional."""

import csv
import gzip
import io
import random

import pytest

from tests.support import get_plan_metrics, records, to_sorted_tuples
from touchledger.sources.csv_exports import (
    PURCHASE_COLUMNS,
    scan_csv,
    scan_records,
    with_file_ids,
)

HANDWRITTEN_EXPORTS = [
    '\ufeffID,Amount,ZipCode\r\n007,"1,50",02134\r\n\r\n8,,\r\n9\r\n10,1,2,3',
    '\n\n"Order_Id",PHONE,note, zip,phone\n"a ""b""",1,"x\r\n\n",9,2\n""\n \nb,1\n',
    'order_id,user_agent,value\n1,a 5" screen,7\n2,"ends with a break\n",8\n3,back\\slash,9\n',
    "order_id,user_agent,value\n"
    + '1,size 5",7\n2,"two\n",8\n3,"three\nlines\nlong",9\n4,x,6"\n' * 60,
    '"odd\nname",id\nx,1\n',
    "order_id\n" + '"' + 'long ""cell"", ' * 5000 + '"\n',
    "order_id,value",
    "",
]


def random_export(rng: random.Random) -> str:
    header = rng.sample(PURCHASE_COLUMNS, 4)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "0", "\x00"]
    rows = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(5)))
            for _ in range(rng.randrange(6))
        ]
        for _ in range(150)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
        [header, *rows]
    )
    return buffer.getvalue()


def parse_csv_reference(file_id: int, content: str) -> list[dict]:
    header, *rows = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ] or [[]]
    column_indices = {name.lower(): index for index, name in enumerate(header)}
    return [
        {"file_id": file_id, "record_no": record_no}
        | {
            name: dict(enumerate(row)).get(column_indices.get(name))
            for name in PURCHASE_COLUMNS
        }
        for record_no, row in enumerate(rows, start=1)
    ]


@pytest.fixture(params=[1 << 27, 700, 61], ids=["whole", "blocks", "tiny blocks"])
def any_block_size(request, settings):
    limits = {
        "spark.sql.files.maxPartitionNum": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    settings({"spark.sql.files.maxPartitionBytes": str(request.param), **limits})


def split_records_reference(content: str) -> list[str]:
    """Split arbitrary text into CSV records with a character-level state machine."""
    raw_records, state = [""], "cell start"
    for char in content:
        if state == "quoted":
            state = "cell start" if char == '"' else state
        elif char == '"' and state == "cell start":
            state = "quoted"
        else:
            state = "cell start" if char in ",\n" else "plain"
        raw_records += (
            [""] if char == "\n" and state != "quoted" else [raw_records.pop() + char]
        )
    raw_records += raw_records.pop().split("\n") if state == "quoted" else []
    return [
        record.removesuffix("\r") for record in raw_records if record not in ("", "\r")
    ]


def test_records_match_the_csv_module(spark, any_block_size, tmp_path):
    rng = random.Random(5)
    exports = [*HANDWRITTEN_EXPORTS, *(random_export(rng) for _ in range(6))]
    for file_id, content in enumerate(exports):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    scanned_df = with_file_ids(scan_csv(spark, str(tmp_path))).orderBy(
        "file_id", "record_no"
    )
    assert records(scanned_df) == [
        row for export in enumerate(exports) for row in parse_csv_reference(*export)
    ]


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text('order_id,value\n"never closed,1\n2,2\n')
    (tmp_path / "2.csv").write_text('order_id,value\n"3",\n4\n')
    valid_df = with_file_ids(scan_csv(spark, str(tmp_path))).filter("file_id = 2")
    assert to_sorted_tuples(valid_df, "order_id", "value") == [("3", ""), ("4", None)]


def test_malformed_files_parse_consistently_across_block_sizes(
    spark, any_block_size, tmp_path
):
    rng = random.Random(8)
    tokens = ["a", "b,", ",", '"', '""', ',"', "\n", "\n", "\r\n", "plain,line\n" * 9]
    exports = ["".join(rng.choices(tokens, k=rng.randrange(200))) for _ in range(25)]
    for file_id, content in enumerate(exports):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    actual = to_sorted_tuples(
        with_file_ids(scan_records(spark, str(tmp_path))),
        "file_id",
        "record_no",
        "cells",
    )
    expected = [
        (file_id, *row)
        for file_id, text in enumerate(exports)
        for row in enumerate(split_records_reference(text))
    ]
    assert [
        (file_id, record_no, ",".join(cells)) for file_id, record_no, cells in actual
    ] == expected


def test_preserves_records_with_malformed_quotes_or_gzip(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    first_records = [
        '1,"two\nlines",5" screen,7',
        '1,5" screen,"two\nlines",7',
        '1,"never closed,x,7',
        "1,x,y,7",
    ]
    for file_id, first_record in enumerate(first_records):
        content = (f"id,zip,fbc,value\n{first_record}\n" + "2,x,y,8\n" * 500).encode()
        filename, content = (
            ("3.csv.gz", gzip.compress(content))
            if file_id == 3
            else (f"{file_id}.csv", content)
        )
        (tmp_path / filename).write_bytes(content)
    scanned_df = with_file_ids(scan_csv(spark, str(tmp_path))).select(
        "file_id", "record_no", "value"
    )
    expected = [
        (file_id, record_no, "8" if record_no > 1 else "7")
        for file_id in range(4)
        for record_no in range(1, 502)
    ]
    assert sorted(map(tuple, scanned_df.collect())) == expected
    assert (
        sum(
            metrics.get("shuffleRecordsWritten", 0)
            for _, metrics in get_plan_metrics(scanned_df)
        )
        == 2
    )
