"""Revenue reports over a folder of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators.attribution import credited_payments
from touchledger.operators.journeys import build_journey_touches
from touchledger.reports import credit_models, lift, revenue
from touchledger.sources.warehouse import Warehouse


def campaign_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attributed revenue by channel, campaign and ad, with subtotals and a grand total."""
    return revenue.compute_revenue_rollup(
        _load_attributed_payments(spark, data_dir, "ad_channel", "utm_campaign")
    )


def get_top_ads_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ads by revenue for each channel and week."""
    return revenue.get_top_ads(_load_attributed_payments(spark, data_dir, "ad_channel"))


def compute_rolling_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day revenue and distinct buyers for each channel and day."""
    return revenue.compute_rolling_revenue(
        _load_attributed_payments(spark, data_dir, "ad_channel")
    )


def compare_attribution_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's revenue under attribution windows of 1, 7, 28 and 62 days."""
    return revenue.compare_windows(
        _load_attributed_payments(spark, data_dir, "utm_campaign")
    )


def estimate_conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from touch to payment, per channel."""
    return revenue.conversion_lag(
        _load_attributed_payments(spark, data_dir, "ad_channel")
    )


def compute_ad_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's touch-to-payment conversion rate and how many of its buyers are repeat buyers."""
    return revenue.ad_conversion_rates(Warehouse.in_folder(spark, data_dir))


def compute_campaign_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each campaign's sales by product."""
    return revenue.compute_product_mix(Warehouse.in_folder(spark, data_dir))


def acquisition_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer cohort value by acquisition channel and weeks since first payment."""
    return revenue.compute_cohort_value(Warehouse.in_folder(spark, data_dir))


def compute_multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's revenue under five attribution models that allocate a payment across its preceding touches."""
    return credit_models.multi_touch_credit(_load_journey_touches(spark, data_dir))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel paths in user journeys and the conversion rate of each."""
    return credit_models.conversion_paths(
        _load_journey_touches(spark, data_dir, "ad_channel")
    )


def compute_markov_campaign_attribution(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Attribute revenue to campaigns by removal effect: the drop in conversion probability without each campaign."""
    return credit_models.compute_markov_attribution(
        _load_journey_touches(spark, data_dir, "utm_campaign")
    )


def compute_shapley_channel_attribution(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute each channel's average marginal contribution to the conversion rate over all channel coalitions."""
    return credit_models.compute_shapley_attribution(
        _load_journey_touches(spark, data_dir, "ad_channel")
    )


def compute_ad_incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental payments made by each campaign's visitors relative to comparable visitors."""
    return lift.compute_incremental_lift(Warehouse.in_folder(spark, data_dir))


def _load_attributed_payments(
    spark: SparkSession, data_dir: str, *tags: str
) -> DataFrame:
    return credited_payments(Warehouse.in_folder(spark, data_dir), tags)


def _load_journey_touches(spark: SparkSession, data_dir: str, *tags: str) -> DataFrame:
    return build_journey_touches(Warehouse.in_folder(spark, data_dir), tags)
