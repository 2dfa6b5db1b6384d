"""Exact global or per-group row numbers without a single-task sort.

Rows are range-partitioned into similarly sized partitions, sorted and materialized, which fixes the partition
boundaries. A row's number is then its index within its partition plus the row counts of all preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.storage.folders import checkpointed

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `position`, ordered by `order_by`, per `within` group. Group keys must be non-null."""
    return with_positions(
        checkpointed(range_partition_and_sort(df, [*within, *order_by])), within
    )


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort for `number_rows`. Boundaries are sampled, so materialize the result before use."""
    sort_columns = [F.asc_nulls_last(name) for name in order_by]
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": row_index}
    )


def with_positions(sorted_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `position` to materialized `range_partition_and_sort` output, as the second step of `number_rows`."""
    offset_df = (
        _with_group_offsets(sorted_df, within)
        if within
        else _with_table_offsets(sorted_df)
    )
    return offset_df.withColumn("position", F.col("_offset") + F.col("_place")).drop(
        "_range", "_place", "_offset"
    )


def _with_table_offsets(sorted_df: DataFrame) -> DataFrame:
    """Add each partition's global `_offset`. Only one count per shuffle partition is collected to the driver."""
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")
    return sorted_df.withColumn("_offset", F.get(offset_array, "_range"))


def _with_group_offsets(sorted_df: DataFrame, within: Sequence[str]) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats_df = sorted_df.groupBy(*within, "_range").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offset = F.coalesce(F.sum("_size").over(preceding_window), F.lit(0)) - F.col(
        "_first"
    )
    offsets = stats_df.select(*within, "_range", offset.alias("_offset"))
    return sorted_df.join(offsets, [*within, "_range"]).select(
        *sorted_df.columns, "_offset"
    )
