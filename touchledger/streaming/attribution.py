"""Streaming jobs that maintain touches, payment attribution and the repeat-buyer cohort from out-of-order rows.

A late row can change any part of a user's history, so these jobs store the history in Parquet instead of
in one state value per user. Each micro-batch looks up only its own users' history and recomputes the affected
output with the batch operators, which spread a skewed user's rows across tasks.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.times import time_literal
from touchledger.operators import payments, touches
from touchledger.operators.hot_keys import HotKeys
from touchledger.operators.joins import semi_join, skew_join
from touchledger.storage.folders import checkpointed
from touchledger.storage.tables import AppendTable, KeyedTable
from touchledger.streaming.job import StreamJob


class _HistoryJob(StreamJob):
    """Base job that appends each micro-batch to a history table, then upserts the rows recomputed by `revise`."""

    schema: str
    keys: tuple[str, ...]
    # A row can affect only the output of rows that have the same value in this column.
    scope = "user_id"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = AppendTable(spark, f"{folder}/history", self.scope)
        self.output = KeyedTable(spark, f"{folder}/output", self.schema, self.keys)

    def condense(self, batch: DataFrame) -> DataFrame:
        """Return the micro-batch rows to store in the history table."""
        return batch.distinct()

    def related(self, new_rows: DataFrame) -> DataFrame:
        """Return the history rows that `new_rows` can affect, including the new rows themselves."""
        return self.history.matching(new_rows.select(self.scope))

    @abstractmethod
    def revise(self, new_rows: DataFrame, history: DataFrame) -> DataFrame:
        """Recompute the output rows that `new_rows` may have changed, using the history returned by `related`."""

    def absorb(self, batch: DataFrame, name: str) -> None:
        if not self.history.loads(name):
            self.history.append(self.condense(batch), name)
        if not self.output.has_load(name):
            new_rows = self.history.read(name)
            self.output.upsert(self.revise(new_rows, self.related(new_rows)), name)
        self.history.compact(lambda df: df.distinct())

    def result(self) -> DataFrame:
        return self.output.read()


class CurrentTouch(_HistoryJob):
    """Tracks each user's latest touch. `logs` is the request log as a static DataFrame.

    `cut_at` is the time of the user's latest session with a different ad. Earlier rows cannot affect the result.
    """

    schema = """
        user_id bigint, ad_attribution_id string, root_session_id bigint, touch_start timestamp_ntz,
        sessions bigint, last_seen_at timestamp_ntz, cut_at timestamp_ntz
    """
    keys = ("user_id",)

    def __init__(self, spark: SparkSession, folder: str, logs: DataFrame):
        super().__init__(spark, folder)
        self.logs = logs

    def prepare(self, sessions: DataFrame) -> DataFrame:
        return touches.filter_attributed_sessions(sessions).select(
            *touches.SESSION_COLUMNS
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return _get_ad_sessions(batch, self.logs)

    def revise(self, new_rows: DataFrame, history: DataFrame) -> DataFrame:
        users = new_rows.select("user_id").distinct()
        cutoffs = users.join(
            self.output.read(matching=users).select("user_id", "cut_at"),
            "user_id",
            "left",
        )
        recent_sessions = skew_join(history, cutoffs, "user_id").filter(
            "cut_at is null or created_at_pt >= cut_at"
        )
        recent_sessions = checkpointed(recent_sessions.drop("cut_at").distinct())
        touch = F.struct(
            "touch_start",
            "root_session_id",
            "ad_attribution_id",
            "sessions",
            "last_seen_at",
        )
        is_closed = F.col("touch_end") != time_literal(touches.END_OF_TIME)
        return (
            touches.touch_intervals(
                recent_sessions, HotKeys.find("user_id", recent_sessions)
            )
            .groupBy("user_id")
            .agg(
                F.max(touch).alias("last"),
                F.max(F.when(is_closed, F.col("last_seen_at"))).alias("cut_at"),
            )
            .select("user_id", "last.*", "cut_at")
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("cut_at")


class PaymentAttribution(_HistoryJob):
    """Attributes each payment to a touch on arrival, and reattributes it when an earlier session arrives late."""

    schema = """
        payment_id bigint, user_id bigint, payment_date timestamp_ntz, amount decimal(18,2),
        root_session_id bigint, ad_attribution_id string, touch_start timestamp_ntz
    """
    keys = ("payment_id",)
    payment_columns = ("payment_id", "user_id", "payment_date", "amount")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        logs: DataFrame,
        platform: str = payments.PLATFORM,
    ):
        super().__init__(spark, folder)
        self.logs = logs
        self.platform = platform

    def prepare(self, raw_payments: DataFrame, sessions: DataFrame) -> DataFrame:
        dated_payments = payments.filter_dated_payments(
            raw_payments, self.platform
        ).select(*self.payment_columns)
        attributed_sessions = touches.filter_attributed_sessions(sessions).select(
            *touches.SESSION_COLUMNS
        )
        return dated_payments.unionByName(attributed_sessions, allowMissingColumns=True)

    def condense(self, batch: DataFrame) -> DataFrame:
        batch_payments = (
            batch.filter("payment_id is not null")
            .select(*self.payment_columns)
            .distinct()
        )
        return batch_payments.unionByName(
            _get_ad_sessions(batch, self.logs), allowMissingColumns=True
        )

    def revise(self, new_rows: DataFrame, history: DataFrame) -> DataFrame:
        history = checkpointed(history)
        earliest_time = F.least(
            F.min("created_at_pt"), time_literal(touches.END_OF_TIME)
        )
        changed_users = (
            new_rows.filter("root_session_id is not null")
            .groupBy("user_id")
            .agg(earliest_time.alias("changed_from"))
        )
        affected_payments = skew_join(history, changed_users, "user_id").filter(
            "payment_date >= changed_from"
        )
        pending_payments = new_rows.filter("payment_id is not null").unionByName(
            affected_payments.drop("changed_from")
        )
        pending_payments = checkpointed(
            pending_payments.select(*self.payment_columns).distinct()
        )
        sessions = history.filter("root_session_id is not null").select(
            *touches.SESSION_COLUMNS
        )
        sessions = semi_join(sessions, pending_payments, "user_id").distinct()
        return touches.join_touch_asof(
            pending_payments, sessions, HotKeys.find("user_id", history)
        )


class RepeatBuyers(_HistoryJob):
    """Tracks users with two or more orders in one visit. The output table stores one row per qualifying visit."""

    schema = "visit struct<user_id: bigint, root_session_id: bigint>, orders bigint, qualified_at timestamp_ntz"
    keys = ("visit",)
    scope = "visit"

    def prepare(self, checkouts: DataFrame) -> DataFrame:
        visit = F.struct("user_id", "root_session_id").alias("visit")
        return checkouts.dropna(subset=["user_id", "order_id"]).select(
            visit, "order_id", "created_at_pt"
        )

    def revise(self, new_rows: DataFrame, history: DataFrame) -> DataFrame:
        orders = history.groupBy("visit", "order_id").agg(
            F.min("created_at_pt").alias("at")
        )
        order_counts = (
            orders.groupBy("visit")
            .agg(F.count("*").alias("orders"))
            .filter(F.col("orders") >= payments.MIN_ORDERS)
        )
        # Spark applies the row number limit before the shuffle, so a skewed visit shuffles only two orders per task.
        order_rank = F.row_number().over(Window.partitionBy("visit").orderBy("at"))
        ranked_orders = orders.filter("at is not null").withColumn("place", order_rank)
        qualifying_orders = ranked_orders.filter(F.col("place") == payments.MIN_ORDERS)
        return order_counts.join(
            qualifying_orders.select("visit", F.col("at").alias("qualified_at")),
            "visit",
            "left",
        )

    def result(self) -> DataFrame:
        return (
            self.output.read()
            .groupBy("visit.user_id")
            .agg(
                F.count("*").alias("qualifying_sessions"),
                F.max("orders").alias("most_orders"),
                F.min("qualified_at").alias("qualified_at"),
            )
        )


def _get_ad_sessions(batch: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the batch's ad sessions. Filtering on their id range lets the scan skip the rest of the request log."""
    min_id, max_id = batch.agg(
        F.min("root_session_id"), F.max("root_session_id")
    ).first()
    return touches.get_ad_sessions(
        batch, logs.filter(F.col("id").between(min_id, max_id))
    )
