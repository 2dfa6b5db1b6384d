"""Check sliced, unsliced and mixed timelines against a pure-Python reference implementation."""

import random
from datetime import datetime, timedelta
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, records, to_sorted_tuples
from touchledger.operators import timeline as ops
from touchledger.operators.hot_keys import HotKeys

TIMELINE = ops.Timeline(["key"], "at", ["id"])


def make_rows() -> list[dict]:
    """Generate rows with a hot key, a null key, many timestamp ties and pre-epoch timestamps."""
    rng = random.Random(7)
    start_times = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 5),
        datetime(1969, 12, 31, 20),
    ]
    return [
        {
            "id": row_id,
            "key": rng.choice([1, 1, 1, 1, None, *rng.sample(range(2, 30), 3)]),
            "at": rng.choice(start_times) + timedelta(minutes=20 * rng.randrange(40)),
            "label": rng.choice("AAAAAB"),
            "mark": row_id if rng.random() < 0.1 else None,
        }
        for row_id in rng.sample(range(5000), 600)
    ]


ROWS = make_rows()
SORTED_PARTITIONS = [
    sorted(
        (row for row in ROWS if row["key"] == key),
        key=lambda row: (row["at"], row["id"]),
    )
    for key in {row["key"] for row in ROWS}
]


def runs_of(line: list[dict]) -> list[list[dict]]:
    return [list(run) for _, run in groupby(line, key=lambda row: row["label"])]


@pytest.fixture(params=["all sliced", "none sliced", "hot sliced"])
def along(request, spark, many_partitions):
    df = make_dataframe(
        spark, "id long, key long, at timestamp_ntz, label string, mark long", ROWS
    )
    hot_keys_by_mode = {
        "all sliced": None,
        "none sliced": HotKeys("key", ()),
        "hot sliced": HotKeys.find("key", df),
    }
    return partial(ops.along, df, TIMELINE, hot_keys_by_mode[request.param])


def test_with_previous_preserves_nulls(along):
    result = along(partial(ops.with_previous, column="mark", name="before"))
    expected = [
        (row["id"], partition[i - 1]["mark"] if i else None)
        for partition in SORTED_PARTITIONS
        for i, row in enumerate(partition)
    ]
    assert to_sorted_tuples(result, "id", "before") == sorted(expected)


def test_label_runs_returns_length_previous_label_and_next_start(along):
    expected = []
    for runs in map(runs_of, SORTED_PARTITIONS):
        for prev_run, run, next_run in zip(
            [None, *runs], runs, [*runs[1:], None], strict=False
        ):
            adjacent_values = (
                prev_run and prev_run[0]["label"],
                next_run and next_run[0]["at"],
            )
            expected.append((run[0]["id"], len(run), run[-1]["at"], *adjacent_values))
    result = along(partial(ops.label_runs, label="label"))
    assert to_sorted_tuples(
        result, "id", "run_length", "last_at", "prev_label", "next_at"
    ) == sorted(expected)


@pytest.mark.parametrize("every", [1, 3])
def test_running_aggregates_include_filtered_out_rows(along, every):
    aggregates = {
        "place": ops.running_count(),
        "upcoming": ops.next_non_null(F.col("mark")),
        "record": ops.running_max(F.col("mark")),
        "run": ops.run_start(F.col("label"), F.col("id")),
    }
    expected = []
    for partition in SORTED_PARTITIONS:
        for row_number, row in enumerate(partition, start=1):
            next_mark = next(
                (
                    following["mark"]
                    for following in partition[row_number - 1 :]
                    if following["mark"] is not None
                ),
                None,
            )
            max_mark = max(
                (
                    preceding["mark"]
                    for preceding in partition[:row_number]
                    if preceding["mark"] is not None
                ),
                default=None,
            )
            run_start_ids = (
                runs_of(partition[:row_number])[-1][0]["id"],
                runs_of(partition)[-1][0]["id"],
            )
            expected.append(
                (
                    row["id"],
                    row_number,
                    len(partition),
                    next_mark,
                    max_mark,
                    *run_start_ids,
                )
            )
    result = along(partial(ops.running, keep=F.col("id") % every == 0, **aggregates))
    result = result.withColumns(
        {"start": F.col("run.value"), "last_start": F.col("run_overall.value")}
    )
    actual = to_sorted_tuples(
        result,
        "id",
        "place",
        "place_overall",
        "upcoming",
        "record",
        "start",
        "last_start",
    )
    assert actual == sorted(row for row in expected if row[0] % every == 0)


def test_hot_keys_are_detected_per_table_including_null(spark):
    large_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) as key")
    small_df = spark.range(90).selectExpr("if(id % 3 = 0, null, id) as key")
    hot_keys = HotKeys.find("key", large_df, small_df, small_df.limit(0))
    assert {
        row["key"]
        for row in records(
            large_df.union(small_df).filter(hot_keys.is_hot()).distinct()
        )
    } == {-1, None}
