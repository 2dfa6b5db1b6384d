"""Tests for physical plan properties that determine whether the jobs scale on a cluster."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import at, get_plan_metrics, count_shuffled_rows
from touchledger.operators import attribution
from touchledger.operators.hot_keys import HotKeys
from touchledger.operators.joins import skew_join
from touchledger.operators.touches import touch_intervals
from touchledger.plans.catalogue import discover_jobs
from touchledger.plans.defaults import AS_OF
from touchledger.reports.delivery import detect_outages
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import checkpointed


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed_sessions(spark) -> DataFrame:
    """Sessions where user 0 has a third of the rows, all with the same timestamp."""
    return spark.range(0, 90_000, numPartitions=12).selectExpr(
        "id as root_session_id",
        "if(id % 3 = 0, 0, id % 9000) as user_id",
        "string(hash(id)) as ad_attribution_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id % 3 * id) as created_at_pt",
    )


@pytest.mark.parametrize(
    "name",
    [
        "attributed_purchases",
        "purchase_journeys",
        "ad_click_bursts",
        "read_purchase_csv",
        "parse_free_form_times",
        "web_events",
        "offline_requests",
        "delivery_outages",
        "approx_audience_overlap",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, awkward_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|NestedLoop|Cartesian|SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    cohort_plan = plan_of(discover_jobs()["recent_cohort_payments"](spark, sample_dir))
    assert (
        "EqualTo(platform,Laravel)" in cohort_plan
        and "LessThan(payment_created_at_pt" in cohort_plan
    )
    assert "ReadSchema: struct<id:bigint>" in plan_of(
        discover_jobs()["touch_intervals"](spark, sample_dir)
    )


def test_filter_does_not_duplicate_parsing_expression(spark, sample_dir, plan_of):
    assert (
        plan_of(discover_jobs()["filter_replay_window"](spark, sample_dir)).count(
            "$3-$1-$2$4"
        )
        == 1
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    skewed_sessions, settings, plan_of
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    user_counts = skewed_sessions.groupBy("user_id").count()
    result = (
        skew_join(skewed_sessions, user_counts, "user_id")
        .groupBy("user_id", "count")
        .agg(F.max("ad_attribution_id"))
    )
    result.collect()
    assert "skew=true" in plan_of(result)


def test_hot_key_timeline_is_balanced_across_partitions(
    skewed_sessions, settings, monkeypatch
):
    monkeypatch.setattr("touchledger.operators.hot_keys.SLICE_ROWS", 128)
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    touches = touch_intervals(skewed_sessions, HotKeys.find("user_id", skewed_sessions))
    partition_sizes = [
        size for _, size in touches.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 0.08 * 90_000


def test_skewed_destination_is_balanced_across_partitions(spark, settings, monkeypatch):
    """One destination has 9,000 of 10,000 batches. The first 200 of every 300 fail, so outages span slice boundaries."""
    monkeypatch.setattr("touchledger.operators.hot_keys.SLICE_ROWS", 128)
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    responses = spark.range(10_000).selectExpr(
        "id as batch_id",
        "if(id < 9000, 'hot', 'other') as namespace",
        "timestamp_ntz'2024-01-25' + make_dt_interval(0, 0, 0, id) as sent_at",
        "2 as n_events",
        "if(id < 9000 and id % 300 < 200, 500, 200) as status",
        "'' as body",
        "string(null) as transport_error",
    )
    outages = detect_outages(responses)

    def timestamp_at(seconds: int) -> datetime:
        return at("00:00") + timedelta(seconds=seconds)

    expected = [
        (
            n,
            "hot",
            timestamp_at(n),
            timestamp_at(n + 199),
            200,
            400,
            timestamp_at(n + 200),
        )
        for n in range(0, 9000, 300)
    ]
    assert sorted(map(tuple, outages.collect())) == expected
    shuffle_bytes = [
        metrics["bytesByTask"]
        for _, metrics in get_plan_metrics(outages)
        if "bytesByTask" in metrics
    ]
    assert max(map(max, shuffle_bytes)) < 0.2 * max(map(sum, shuffle_bytes))


def test_only_attributed_requests_are_shuffled_as_full_rows(
    spark, sample_dir, settings, plan_of, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    monkeypatch.setattr(
        attribution,
        "checkpointed",
        lambda df: plans.append(plan_of(df)) or checkpointed(df),
    )
    warehouse = Warehouse.in_folder(spark, sample_dir)
    options = attribution.AttributionOptions(AS_OF)
    payments = checkpointed(attribution.recent_cohort_payments(warehouse, options))
    landings = attribution.join_payment_landings(warehouse, payments, options)
    assert (
        0.3 * len(landings.collect())
        < count_shuffled_rows(landings, "url")
        < 1.1 * landings.count()
    )
    (session_scan,) = (
        line for line in plans[0].splitlines() if "session_starts.parquet" in line
    )
    assert "IsNotNull(user_id)" in session_scan
