"""Data quality audits over a folder of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators.attribution import AttributionOptions, credited_payments
from touchledger.plans.defaults import AS_OF, DATASET, PIXEL, export_folder, table
from touchledger.reports import feed, traffic
from touchledger.reports import warehouse as checks
from touchledger.sources.csv_exports import scan_records, with_file_ids
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import generate_folder_path


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys and duplicate keys that silently drop or duplicate attributed purchases."""
    return checks.audit_integrity(Warehouse.in_folder(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily ingestion lag of payments and sessions with their refresh intervals."""
    return checks.compute_freshness(Warehouse.in_folder(spark, data_dir))


def attribution_dropoff(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the payments and revenue dropped by each rule of the attribution job."""
    return checks.compute_attribution_dropoff(
        Warehouse.in_folder(spark, data_dir), AttributionOptions(as_of)
    )


def csv_file_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each CSV export's missing and unknown columns, ragged rows and records eligible for delivery."""
    records = with_file_ids(scan_records(spark, export_folder(spark, data_dir)))
    return feed.audit_csv_files(
        table(spark, data_dir, "purchase_files").select("file_id"), records, as_of
    )


def skip_reason_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Summarize purchase skip reasons by day and write the skipped rows to a quarantine table in `folder`."""
    purchases = table(spark, data_dir, "purchases")
    feed.get_skipped_rows(purchases, as_of).write.parquet(
        folder or generate_folder_path(spark, "quarantine")
    )
    return feed.summarize_skip_reasons(purchases, as_of)


def match_key_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the identifier combinations present in events, which determine the ad platform's match rate."""
    return feed.compute_match_key_coverage(
        table(spark, data_dir, "purchases"), (PIXEL, DATASET), as_of
    )


def repeated_order_conflicts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find duplicate orders that an offline run would send, along with their conflicting fields."""
    return feed.find_order_conflicts(
        table(spark, data_dir, "purchases"), DATASET, as_of
    )


def split_web_offline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign each order a single route: a web event if eligible, otherwise an offline event."""
    return feed.assign_order_routes(
        table(spark, data_dir, "purchases"), PIXEL, DATASET, as_of
    )


def recover_click_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recover click signals from the warehouse for purchases that a web run skips because they have none."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    attributed_payments = credited_payments(warehouse, ["fbclid", "utm_source"])
    return feed.recover_click_signals(
        warehouse["purchases"], attributed_payments, as_of
    )


def reconcile_purchases_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the purchase feed with warehouse payments at the order level."""
    return feed.reconcile_orders(
        *Warehouse.in_folder(spark, data_dir).require("purchases", "payments")
    )


def query_parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each site's URL query parameters to catch misspelled, empty or incorrectly typed tags."""
    return traffic.profile_query_parameters(table(spark, data_dir, "interaction_logs"))


def ad_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that started five or more ad sessions within ten minutes."""
    return traffic.detect_click_bursts(
        *Warehouse.in_folder(spark, data_dir).require(
            "session_starts", "interaction_logs"
        )
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IP addresses in the request log. These shared addresses make poor match keys."""
    return traffic.find_heavy_hitter_ips(table(spark, data_dir, "interaction_logs"))
