import random
from collections import Counter

from tests.support import make_dataframe, to_sorted_tuples
from touchledger.operators.batching import batch_events
from touchledger.operators.numbering import number_rows


def test_row_numbers_follow_sparse_key_order_with_nulls_last(spark, many_partitions):
    keys = random.Random(1).sample(range(-(10**18), 10**18), 1000)
    numbered_df = number_rows(
        make_dataframe(spark, "key long", [(key,) for key in [None, *keys]]), ["key"]
    )
    assert to_sorted_tuples(numbered_df, "position", "key") == list(
        enumerate([*sorted(keys), None])
    )


def test_row_numbers_restart_per_group_across_range_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", f"group {rng.randrange(40)}"]), key)
        for key in rng.sample(range(10**6), 1000)
    ]
    group_counts, expected = Counter(), []
    for group, key in sorted(rows):
        expected.append((group, key, group_counts[group]))
        group_counts[group] += 1
    assert (
        to_sorted_tuples(
            number_rows(
                make_dataframe(spark, "name string, key long", rows),
                ["key"],
                within=["name"],
            )
        )
        == expected
    )


def test_only_last_batch_is_partial(spark, many_partitions):
    batched_df = batch_events(spark.range(850).repartition(5), ["id"])
    assert to_sorted_tuples(batched_df) == [
        (row_id, row_id // 400 + 1, row_id % 400 + 1) for row_id in range(850)
    ]


def test_empty_input_produces_no_batches(spark):
    assert batch_events(spark.range(0), ["id"]).count() == 0
