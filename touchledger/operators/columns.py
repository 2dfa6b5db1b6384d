"""Helpers for renaming and adding DataFrame columns."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names, keeping the last column when names collide."""
    names = [name.lower() for name in df.columns]
    if names == df.columns and max(Counter(names).values(), default=1) == 1:
        return df
    unique_names = [
        f"_shadowed_{index}" if name in names[index + 1 :] else name
        for index, name in enumerate(names)
    ]
    return df.toDF(*unique_names).drop(
        *(name for name in unique_names if name not in names)
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but blocks predicate pushdown so later filters do not re-evaluate expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expression at every reference.
    It cannot do so through a generator, so the columns are produced by exploding a single-element array.
    """
    packed = F.explode(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    unpacked = {name: F.col("_once")[name] for name in columns}
    return df.withColumn("_once", packed).withColumns(unpacked).drop("_once")
