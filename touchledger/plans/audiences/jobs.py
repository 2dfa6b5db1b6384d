"""Audience jobs over a folder of tables.

Exports, sketches and models are written to `folder`, which defaults to a new shared folder.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from touchledger.audiences import fuzzy, hashed, identity, reach
from touchledger.models import buyers, segments, sessions
from touchledger.plans.defaults import AS_OF, table
from touchledger.plans.purchases.jobs import offline_events
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import generate_folder_path

# Four weeks before the default `AS_OF`, so forecasts can be compared with actuals.
FORECAST_CUT_OFF = date(2024, 1, 1)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email, phone or browser."""
    return identity.build_identity_clusters(Warehouse.in_folder(spark, data_dir))


def cross_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute payments to ads seen on any linked account, and report how attribution changes."""
    return identity.attribute_across_accounts(Warehouse.in_folder(spark, data_dir))


def stitch_guest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch guest sessions to the user who signed in on the same browser."""
    return identity.stitch_guest_sessions(
        table(spark, data_dir, "session_starts")
    ).drop("created_at_pt")


def stitched_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute payments with the buyer's guest ad clicks included, and report how attribution changes."""
    return identity.attribute_with_stitched_sessions(
        Warehouse.in_folder(spark, data_dir)
    )


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match purchases to buyers despite typos and format differences, with one email hash per buyer."""
    return fuzzy.match_customers(table(spark, data_dir, "purchases"))


def hashed_buyer_audience(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Export recent buyers to CSV, sorted by value and with hashed identifiers only, and return the exported rows."""
    audience = hashed.build_buyer_audience(offline_events(spark, data_dir, as_of))
    return hashed.export_audience(
        audience, folder or generate_folder_path(spark, "audience")
    )


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate each campaign's daily, weekly and overall distinct browsers from persisted daily sketches."""
    folder = folder or generate_folder_path(spark, "reach")
    sketches = reach.build_daily_sketches(table(spark, data_dir, "interaction_logs"))
    sketches.write.parquet(folder)
    return reach.estimate_campaign_reach(
        spark.read.schema(sketches.schema).parquet(folder)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of campaigns."""
    return reach.estimate_audience_overlap(table(spark, data_dir, "interaction_logs"))


def session_conversion_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Score the last week's sessions by their checkout probability at landing time."""
    return sessions.score_sessions(
        Warehouse.in_folder(spark, data_dir),
        as_of,
        folder or generate_folder_path(spark, "model"),
    )


def repurchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = FORECAST_CUT_OFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict each existing buyer's probability of repurchasing within four weeks."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return buyers.predict_repurchase_propensity(
        warehouse, cut_off, folder or generate_folder_path(spark, "model")
    )


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = FORECAST_CUT_OFF,
    folder: str | None = None,
) -> DataFrame:
    """Forecast each existing buyer's spend over the next four weeks."""
    return buyers.forecast_buyer_value(
        Warehouse.in_folder(spark, data_dir),
        cut_off,
        folder or generate_folder_path(spark, "model"),
    )


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Assign buyers to five RFM (recency, frequency, monetary) segments and write each segment's means and size."""
    segmented_buyers = segments.segment_buyers(
        table(spark, data_dir, "payments"), as_of
    )
    segments.profile_segments(segmented_buyers).write.parquet(
        folder or generate_folder_path(spark, "segments")
    )
    return segmented_buyers
