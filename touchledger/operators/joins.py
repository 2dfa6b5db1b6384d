"""Joins on keys that may be heavily skewed, such as the account of a phone-order desk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.columns import with_columns_no_pushdown

# Maximum number of 64-bit words in the `bloom_semi_join` Bloom filter. Each word is one broadcast row.
FILTER_WORDS = 1 << 20


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with few rows per key, spreading hot keys across multiple tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Grouping by the join key before or after the join,
    or later filtering for the hot key alone, would silently send that key to a single task. To prevent this,
    the join keys are copied before and after the join so that Spark treats them as different columns.
    """
    keys = [on] if isinstance(on, str) else on

    def copy_join_keys(input_df: DataFrame) -> DataFrame:
        return with_columns_no_pushdown(input_df, **{key: F.col(key) for key in keys})

    return copy_join_keys(copy_join_keys(df).join(copy_join_keys(lookup_df), keys, how))


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `df` whose `keys` occur in `other_df`. Both sides may be skewed."""
    return skew_join(
        df, other_df.select(*keys).distinct(), list(keys), "left_semi"
    ).select(*df.columns)


def bloom_semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` occurs in `other_df`, plus false positives, without shuffling `df`.

    Use this to prefilter a large, wide table before an exact join. The Bloom filter's size is bounded
    regardless of `other_df`: the false positive rate is about 0.1% at a million keys and 7% at ten million.
    If the key types differ, all rows are returned, because different types hash differently.
    """
    return split_by_bloom_filter(df, other_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches (see `bloom_semi_join`) and rows whose `key` is definitely not in `other_df`."""
    if df.schema[key].dataType != other_df.schema[key].dataType:
        return df, df.limit(0)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_a, bit_b = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    mask = F.call_function("shiftleft", one, bit_a).bitwiseOR(
        F.call_function("shiftleft", one, bit_b)
    )
    bloom_df = F.broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )
