import random
from collections import Counter

from tests.support import make_dataframe, to_sorted_tuples
from touchledger.llm.hash_sets import find_duplicate_hashes


def test_finds_duplicate_hashes_within_and_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    pool = [rng.randrange(-(2**63), 2**63) for _ in range(3000)]
    hashes = [
        *rng.choices(pool, k=4000),
        *[pool[0]] * 2000,
        *[-(2**63), -1, 0, 2**63 - 1] * 2,
    ]
    hashes_df = make_dataframe(spark, "value long", zip(hashes)).repartition(5)
    duplicates_df = find_duplicate_hashes(
        hashes_df, lambda batches: (batch["value"].to_numpy() for batch in batches)
    )
    assert to_sorted_tuples(duplicates_df) == sorted(
        (value,) for value, count in Counter(hashes).items() if count > 1
    )
