"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger.plans.definitions import get_sql_definition
from touchledger.sources.warehouse import REQUIRED_COLUMNS


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2024-01-25 when only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-25 {text}")


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def get_plan_metrics(executed_df: DataFrame) -> list[tuple[str, dict]]:
    """Return (name with output columns, metrics) for each physical plan node of an already collected DataFrame."""

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    node_metrics = []
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    while stack:
        name = (node := stack.pop()).nodeName()
        metrics = {
            pair._1(): pair._2().value() for pair in seq_to_list(node.metrics().toSeq())
        }
        if name == "ShuffleQueryStage" and node.mapStats().isDefined():
            metrics["bytesByTask"] = list(node.mapStats().get().bytesByPartitionId())
        node_metrics.append((f"{name} {node.output().mkString(' ')}", metrics))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        else:
            stack += (
                [node.plan()]
                if name.endswith("QueryStage")
                else seq_to_list(node.children())
            )
    return node_metrics


def count_shuffled_rows(executed_df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles that include `column`. The DataFrame must already be collected."""
    matching_metrics = (
        metrics
        for name, metrics in get_plan_metrics(executed_df)
        if f" {column}#" in name
    )
    return sum(metrics.get("shuffleRecordsWritten", 0) for metrics in matching_metrics)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in REQUIRED_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(data_dir: str | Path, name: str) -> list[dict]:
    return run_sql(data_dir, get_sql_definition(name)).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets. Only floats get a tolerance, since summation order affects them."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _close(got, wanted), f"\n   got: {got}\nwanted: {wanted}"


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: str | Path, name: str
) -> None:
    expected = run_sql(data_dir, get_sql_definition(name))
    assert result_df.columns == expected.column_names
    assert_same_rows(records(result_df), expected.to_pylist())


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.6e}"))
    return (0,) if value is None else (1, value)


def _close(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, dict):
        return list(got) == list(wanted) and _close(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(got, float)
        else got == wanted
    )
