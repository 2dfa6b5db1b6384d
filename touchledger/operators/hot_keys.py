"""Detect hot keys (heavy hitters) in a single pass that shuffles only sketches."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it has more rows than one timeline slice and would fill two shuffle partitions
# on its own. The second threshold is clamped between these shares of the table's rows.
SLICE_ROWS = 4096
MIN_HOT_SHARE = 0.001
MAX_HOT_SHARE = 0.2
_SKETCH_MERGERS = 256


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return `column` values with roughly `min_share` or more of their group's rows, with `hits` and `total_hits`.

    A frequent-items sketch never underestimates, and at this size overestimates by under a fifth of `min_share`.
    Sketches are merged in two stages so that no task receives one from every input partition.
    """
    sketch_size = int(20 / min_share)
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {sketch_size})")).alias(
        column, "hits"
    )
    return (
        df.withColumn("_merger", F.spark_partition_id() % _SKETCH_MERGERS)
        .groupBy(*by, "_merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {sketch_size}) as sketch"),
            F.count("*").alias("hits"),
        )
        # Group by a constant so that empty input yields no groups; Spark cannot combine zero sketches.
        .groupBy(*by, F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) as sketch"),
            F.sum("hits").alias("total_hits"),
        )
        .select(*by, estimates, "total_hits")
        .filter(F.col("hits") / F.col("total_hits") >= min_share)
    )


@dataclass(frozen=True)
class HotKeys:
    """Values of `column` that are too frequent for a single task, stored as hashes to support null keys."""

    column: str
    hashes: tuple[int, ...]

    @classmethod
    def find(cls, column: str, *tables: DataFrame) -> "HotKeys":
        """Scan `column` in each table for hot keys. Returns at most about 1 / `MIN_HOT_SHARE` keys per table."""
        num_partitions = int(
            tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_share = min(max(2 / num_partitions, MIN_HOT_SHARE), MAX_HOT_SHARE)
        key_hash = F.xxhash64(column).alias("key")
        key_dfs = (
            df.select(F.lit(index).alias("source"), key_hash)
            for index, df in enumerate(tables)
        )
        heavy_hitters = find_heavy_hitters(
            reduce(DataFrame.union, key_dfs), "key", min_share, by=["source"]
        )
        return cls(
            column,
            tuple(
                sorted(
                    {
                        row.key
                        for row in heavy_hitters.collect()
                        if row.hits > SLICE_ROWS
                    }
                )
            ),
        )

    def is_hot(self) -> Column:
        return F.xxhash64(self.column).isin(*self.hashes)
