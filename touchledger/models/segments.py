"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

import warnings
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from touchledger.functions.money import sum_money
from touchledger.functions.times import time_literal
from touchledger.operators.payments import PLATFORM, conversions
from touchledger.storage.folders import checkpointed

MEASURES = ("recency_days", "n_purchases", "spend")
# With very few distinct buyers, k-means initialisation can find too few centroids, so retry with more steps.
MAX_ATTEMPTS = 5


def segment_buyers(
    payments: DataFrame, as_of: datetime, segments: int = 5, platform: str = PLATFORM
) -> DataFrame:
    """Return each buyer's RFM measures and `segment`, using k-means on the standardised log measures."""
    as_of_time = time_literal(as_of)
    buyers = checkpointed(
        conversions(payments, platform)
        .filter(F.col("payment_date") < as_of_time)
        .groupBy("user_id")
        .agg(
            F.datediff(
                as_of_time.cast("date"), F.max("payment_date").cast("date")
            ).alias("recency_days"),
            F.count("*").alias("n_purchases"),
            sum_money("amount").alias("spend"),
        )
    )
    distinct_rfm = sorted(buyers.select(*MEASURES).distinct().take(segments + 1))
    if len(distinct_rfm) <= segments:
        return buyers.withColumn("segment", _segment_by_exact_match(distinct_rfm))
    log_cols = [F.log1p(name) for name in MEASURES]
    means, stddevs = buyers.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    scaled = F.array(
        *(
            (col - mean) / (std or 1)
            for col, mean, std in zip(log_cols, means, stddevs, strict=True)
        )
    )
    train_df = buyers.withColumn("features", array_to_vector(scaled))
    for attempt in range(1, MAX_ATTEMPTS + 1):
        model = KMeans(
            k=segments,
            seed=attempt,
            initSteps=2 * attempt,
            tol=0.01,
            predictionCol="segment",
        ).fit(train_df)
        if sum(map(bool, model.summary.clusterSizes)) == segments:
            break
    else:
        warnings.warn(
            f"k-means left some of the {segments} segments empty in all attempts",
            stacklevel=2,
        )
    return model.transform(train_df).drop("features")


def profile_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and mean RFM measures."""
    means = (
        F.avg(F.col(name).cast("double")).alias(f"mean_{name}") for name in MEASURES
    )
    return segmented.groupBy("segment").agg(F.count("*").alias("size"), *means)


def _segment_by_exact_match(distinct_rfm: list[Row]) -> Column:
    """Assign one segment per distinct RFM combination. Used when combinations do not outnumber segments."""
    rfm_key = F.concat_ws("/", *MEASURES)
    matches = (
        F.when(rfm_key == "/".join(map(str, row)), index)
        for index, row in enumerate(distinct_rfm)
    )
    return F.coalesce(*matches, F.lit(0))
