"""Session conversion propensity, predicted from features available at session start."""

from datetime import datetime, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.times import time_literal
from touchledger.models.linear import fit_and_save
from touchledger.operators.campaigns import extract_campaign_params
from touchledger.operators.touches import join_session_logs
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import checkpointed

TAGS = ["ad_channel", "utm_campaign"]
LANDING_FEATURES = [*TAGS, "section", "page", "signed_in"]
HISTORY_FEATURES = ["earlier_checkouts", "earlier_misses"]
HASH_BUCKETS = 512


def score_sessions(
    warehouse: Warehouse, as_of: datetime, model_path: str, days: int = 7
) -> DataFrame:
    """Return a `score` for each session in the last `days`, using a model trained on earlier sessions."""
    is_training = F.col("created_at_pt") < time_literal(as_of - timedelta(days=days))
    landings = _build_landing_features(warehouse).filter(
        F.col("created_at_pt") < time_literal(as_of)
    )
    labelled = landings.withColumn("label", F.when(is_training, F.col("converted")))
    sessions = _with_user_history(checkpointed(labelled))
    encoder = FeatureHasher(
        inputCols=LANDING_FEATURES + HISTORY_FEATURES,
        outputCol="features",
        numFeatures=HASH_BUCKETS,
    )
    model = fit_and_save(
        sessions.filter(is_training), encoder, model_path, family="binomial"
    )
    scored = model.transform(sessions.filter(~is_training).drop("label"))
    return scored.select(
        "root_session_id", "converted", F.col("prediction").alias("score")
    )


def _build_landing_features(warehouse: Warehouse) -> DataFrame:
    sessions = warehouse["session_starts"].select(
        "root_session_id", "user_id", "created_at_pt"
    )
    landings = join_session_logs(
        sessions, warehouse["interaction_logs"].select("id", "url", "query_parameters")
    )
    checkouts = (
        warehouse["guest_payments"]
        .groupBy("root_session_id")
        .agg(F.count("order_id").alias("orders"))
    )
    page = F.regexp_extract("url", r"//[^/]*/([^?#]*)", 1)
    return extract_campaign_params(
        landings.join(checkouts, "root_session_id", "left"), TAGS
    ).select(
        *sessions.columns,
        *TAGS,
        F.substring_index(page, "/", 1).alias("section"),
        page.alias("page"),
        F.col("user_id").isNotNull().alias("signed_in"),
        F.coalesce(F.col("orders") > 0, F.lit(False)).alias("converted"),
    )


def _with_user_history(sessions: DataFrame) -> DataFrame:
    """Add log counts of the user's labelled outcomes on prior days. The window runs over one row per user and day."""
    dated = sessions.withColumn("day", F.col("created_at_pt").cast("date"))
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        dated.filter("user_id is not null")
        .groupBy("user_id", "day")
        .agg(
            F.count_if("label").alias("earlier_checkouts"),
            F.count_if(~F.col("label")).alias("earlier_misses"),
        )
        .withColumns(
            {
                name: F.log1p(F.sum(name).over(prior_days_window))
                for name in HISTORY_FEATURES
            }
        )
    )
    return dated.join(history, ["user_id", "day"], "left").fillna(0, HISTORY_FEATURES)
