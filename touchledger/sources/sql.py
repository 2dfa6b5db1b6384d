"""Reader for purchases from a user-supplied SQL query."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators.columns import lowercase_column_names


def scan_sql(
    spark: SparkSession, sql: str, jdbc: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the result of `sql` with lowercase column names.

    If `jdbc` (Spark's JDBC options) is given, the query runs on the remote database; otherwise it runs in Spark.
    """
    if jdbc is None:
        return lowercase_column_names(spark.sql(sql))
    return lowercase_column_names(
        spark.read.format("jdbc").options(**jdbc_options(sql, jdbc)).load()
    )


def jdbc_options(sql: str, connection: Mapping[str, str]) -> dict[str, str]:
    """Build reader options that run `sql` as a subquery, the only form that supports `partitionColumn`."""
    if "url" not in connection:
        raise ValueError("a JDBC source needs a url")
    statement = sql.strip().removesuffix(";")
    return {
        "fetchsize": "10000",
        **connection,
        "dbtable": f"({statement}\n) purchase_source",
    }
