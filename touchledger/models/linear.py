"""Shared helpers to fit, save and load the generalised linear models used for scoring and forecasting."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.storage.folders import checkpointed

_PRIOR_WEIGHT = 0.01


def fit_and_save(
    examples: DataFrame,
    encoder: FeatureHasher | VectorAssembler,
    path: str,
    family: str,
) -> PipelineModel:
    """Fit `label` on the encoder's inputs, save the model to the new directory `path`, and return it reloaded.

    The `weight` column is optional. Iteratively reweighted least squares needs only a few passes over the data.
    """
    weight = (
        F.col("weight") if "weight" in examples.columns else F.lit(1.0).alias("weight")
    )
    encoded = encoder.transform(examples).select(
        "features", F.col("label").cast("double"), weight
    )
    num_features = encoded.schema["features"].metadata["ml_attr"]["num_attrs"]
    train_df = checkpointed(
        encoded.union(_build_prior_examples(examples.sparkSession, num_features))
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-3, tol=1e-3
    ).fit(train_df)
    PipelineModel([encoder, model]).save(path)
    return PipelineModel.load(path)


def _build_prior_examples(spark: SparkSession, num_features: int) -> DataFrame:
    """Build four low-weight pseudo-observations in which every feature varies independently of the label.

    They keep the fit well-defined when a feature is always zero, or the training data is empty or has one outcome.
    """
    features = array_to_vector(
        F.array_repeat(F.floor(F.col("id") / 2) / num_features, num_features)
    )
    return spark.range(4, numPartitions=1).select(
        features, F.col("id") % 2.0, F.lit(_PRIOR_WEIGHT)
    )
