"""Repurchase propensity and spend forecasts for existing buyers.

Both models train on features as of one horizon before the cut-off, labelled with outcomes up to the cut-off.
Data dated on or after the cut-off never leaks into a feature or a training label.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.money import sum_money
from touchledger.models.linear import fit_and_save
from touchledger.operators.payments import PLATFORM, conversions
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import checkpointed

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 56
FEATURES = ["buying_days", "active_days", "log_daily_spend"]


def predict_repurchase_propensity(
    warehouse: Warehouse,
    cut_off: date,
    model_path: str,
    days: int = HORIZON_DAYS,
    platform: str = PLATFORM,
) -> DataFrame:
    """Return each existing buyer's repurchase probability and actual outcome for the `days` from `cut_off`."""
    bought_again = (F.col("actual_spend") > 0).alias("bought_again")
    scored = _predict(
        _aggregate_daily_activity(warehouse, platform),
        cut_off,
        days,
        model_path,
        "binomial",
        label=bought_again,
    )
    return scored.select(
        "user_id", "past_purchases", bought_again, F.col("prediction").alias("score")
    )


def forecast_buyer_value(
    warehouse: Warehouse,
    cut_off: date,
    model_path: str,
    days: int = HORIZON_DAYS,
    platform: str = PLATFORM,
) -> DataFrame:
    """Return each existing buyer's predicted and actual spend for the `days` from `cut_off`.

    A Poisson model predicts spend as a multiple of the buyer's average spend per purchase day.
    """
    daily_spend = F.col("daily_spend")
    target_columns = {
        "label": F.col("actual_spend") / daily_spend,
        "weight": daily_spend,
    }
    scored = _predict(
        _aggregate_daily_activity(warehouse, platform),
        cut_off,
        days,
        model_path,
        "poisson",
        **target_columns
    )
    predicted_spend = (F.col("prediction") * daily_spend).alias("predicted_spend")
    return scored.select("user_id", "past_spend", "actual_spend", predicted_spend)


def _predict(
    activity: DataFrame,
    cut_off: date,
    days: int,
    model_path: str,
    family: str,
    **target_columns: Column
) -> DataFrame:
    age_days = F.datediff(F.lit(cut_off), "day")
    # Use a high percentile so that a few rows with placeholder dates do not inflate the history length.
    (history_days,) = (
        activity.filter(age_days > 0)
        .agg(F.coalesce(F.percentile(age_days, 0.99), F.lit(0)))
        .first()
    )
    examples = _build_buyer_features(
        activity, cut_off - timedelta(days=days), days, history_days - days
    ).withColumns(target_columns)
    model = fit_and_save(
        examples,
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        model_path,
        family,
    )
    return model.transform(_build_buyer_features(activity, cut_off, days, history_days))


def _aggregate_daily_activity(warehouse: Warehouse, platform: str) -> DataFrame:
    payments = conversions(warehouse["payments"], platform).withColumn(
        "day", F.to_date("payment_date")
    )
    visits = (
        warehouse["session_starts"]
        .select("user_id", F.to_date("created_at_pt").alias("day"))
        .dropna()
    )
    by_user_day = payments.unionByName(visits, allowMissingColumns=True).groupBy(
        "user_id", "day"
    )
    return checkpointed(
        by_user_day.agg(
            F.count("amount").alias("purchases"), F.sum("amount").alias("spend")
        )
    )


def _build_buyer_features(
    activity: DataFrame, cut_off: date, days: int, history_days: float
) -> DataFrame:
    """Return features and spend over the next `days` for each user who purchased before `cut_off`.

    Day counts are exponentially decayed and normalised by history length. Otherwise buyers would appear
    more active at the cut-off than in training, only because the observation window is longer.
    """
    age_days = F.datediff(F.lit(cut_off), "day")
    is_past = age_days > 0
    is_in_horizon = age_days.between(1 - days, 0)
    is_past_purchase = is_past & (F.col("purchases") > 0)
    decay_weight = F.pow(0.5, age_days / HALF_LIFE_DAYS) / (
        1 - 0.5 ** (max(history_days, 1) / HALF_LIFE_DAYS)
    )
    buyers = activity.groupBy("user_id").agg(
        F.sum(F.when(is_past, F.col("purchases"))).alias("past_purchases"),
        sum_money(F.when(is_past, F.col("spend"))).alias("past_spend"),
        sum_money(F.when(is_in_horizon, F.col("spend"))).alias("actual_spend"),
        F.avg(F.when(is_past, F.col("spend"))).cast("double").alias("daily_spend"),
        F.log1p(F.sum(F.when(is_past_purchase, decay_weight))).alias("buying_days"),
        F.log1p(F.sum(F.when(is_past, decay_weight))).alias("active_days"),
    )
    return buyers.filter("past_purchases > 0").withColumn(
        "log_daily_spend", F.log1p("daily_spend")
    )
