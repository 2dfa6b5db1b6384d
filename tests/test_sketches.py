"""Compare sketch estimates with exact counts, on edge-case rows and on audiences large enough to saturate the sketches."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import (
    get_reference_rows,
    records,
    count_shuffled_rows,
    to_sorted_tuples,
)
from touchledger.audiences import reach
from touchledger.plans.defaults import table
from touchledger.plans.revenue.jobs import estimate_conversion_lag
from touchledger.reports.revenue import conversion_lag
from touchledger.reports.traffic import find_heavy_hitter_ips


@pytest.fixture(params=["awkward", "empty", "large"])
def logs(request, spark):
    if request.param != "large":
        return table(
            spark, request.getfixturevalue(f"{request.param}_dir"), "interaction_logs"
        )
    return spark.range(0, 240_000, numPartitions=6).selectExpr(
        "concat('g', pmod(hash(id), 50000 * (id % 3 + 1))) as guest_id",
        "timestamp_ntz'2024-01-05' + make_dt_interval(pmod(hash(id, 1), 4)) as created_at_pt",
        "to_json(named_struct('utm_campaign', id % 3)) as query_parameters",
        "string(if(id % 200 = 1, -1, if(id % 260 = 2, -2, if(id % 3 = 0, -3, id)))) as ip_address",
    )


def test_reach_estimates_are_within_tolerance(logs):
    hits = [
        row for row in records(reach.filter_campaign_hits(logs)) if row["created_at_pt"]
    ]
    first_days = {}
    guests_by_period = defaultdict(list)
    for row in sorted(hits, key=lambda row: row["created_at_pt"]):
        campaign = row["utm_campaign"]
        day = row["created_at_pt"].date()
        period_starts = {
            "day": day,
            "week": day - timedelta(days=day.weekday()),
            "all": first_days.setdefault(campaign, day),
        }
        for period in period_starts.items():
            guests_by_period[campaign, *period].append(row["guest_id"])
    estimates = to_sorted_tuples(
        reach.estimate_campaign_reach(reach.build_daily_sketches(logs))
    )
    assert [row[:4] for row in estimates] == sorted(
        (*period, len(guest_ids)) for period, guest_ids in guests_by_period.items()
    )
    for *period, _, estimate in estimates:
        exact = len(set(guests_by_period[tuple(period)]))
        assert abs(estimate - exact) <= 0.05 * exact + 1


def test_overlap_estimates_are_within_tolerance(logs):
    audiences = defaultdict(set)
    for row in records(reach.filter_campaign_hits(logs)):
        audiences[row["utm_campaign"]].add(row["guest_id"])
    estimates = to_sorted_tuples(reach.estimate_audience_overlap(logs))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_overlap in estimates:
        exact_union = len(audiences[a] | audiences[b])
        exact_overlap = len(audiences[a] & audiences[b])
        assert 0 <= approx_overlap <= approx_union
        assert (
            max(abs(approx_union - exact_union), abs(approx_overlap - exact_overlap))
            <= 0.03 * exact_union + 1
        )


def test_sketch_is_shuffled_once_per_campaign_block(spark):
    params_expr = "to_json(struct(format_string('%04d', id div 2) as utm_campaign)) as query_parameters"
    logs = spark.range(2000).selectExpr(
        "string((id + 1) div 2) as guest_id", "null as created_at_pt", params_expr
    )
    pair_counts = (
        reach.estimate_audience_overlap(logs).groupBy("in_either", "in_both").count()
    )
    assert sorted(map(tuple, pair_counts.collect())) == [
        (3, 1, 999),
        (4, 0, 499_500 - 999),
    ]
    shuffled_blocks = count_shuffled_rows(pair_counts, "earlier") + count_shuffled_rows(
        pair_counts, "later"
    )
    assert 0 < shuffled_blocks * reach.CAMPAIGNS_PER_BLOCK < 499_500 / 20


def test_finds_heavy_hitter_ips(logs):
    exact_counts = Counter(
        row["ip_address"]
        for row in records(logs.select("ip_address"))
        if row["ip_address"]
    )
    total = exact_counts.total()
    heavy_hitters = to_sorted_tuples(find_heavy_hitter_ips(logs))
    assert {ip for ip, hits in exact_counts.items() if hits * 200 >= total} <= {
        ip for ip, *_ in heavy_hitters
    }
    for ip, hits, total_hits in heavy_hitters:
        assert (
            exact_counts[ip] >= 0.004 * total
            and abs(hits - exact_counts[ip]) <= 0.001 * total
            and total_hits == total
        )


def assert_percentiles(estimates, payments: list[dict]) -> None:
    lags_by_channel = defaultdict(list)
    for payment in payments:
        lags_by_channel[payment["ad_channel"]].append(payment["lag_seconds"])
    rows = to_sorted_tuples(estimates)
    assert {row[0]: row[1] for row in rows} == {
        channel: len(lags) for channel, lags in lags_by_channel.items()
    }
    for channel, group_size, *values in rows:
        for percentile, value in zip((50, 90, 99), values, strict=True):
            assert value in lags_by_channel[channel]
            assert (
                100 * sum(lag < value for lag in lags_by_channel[channel])
                <= (percentile + 1) * group_size
            )
            assert (
                100 * sum(lag <= value for lag in lags_by_channel[channel])
                >= (percentile - 1) * group_size
            )


def test_lag_percentiles_for_small_groups(spark, awkward_dir):
    payments = [
        row
        for row in get_reference_rows(awkward_dir, "touched_payments")
        if row["amount"] > 0
    ]
    assert_percentiles(estimate_conversion_lag(spark, awkward_dir), payments)


def test_lag_percentiles_across_group_sizes(spark):
    attributed_payments = (
        spark.range(1, 2**17, numPartitions=9)
        .repartition(9)
        .selectExpr(
            "floor(log2(id)) as ad_channel",
            "id as root_session_id",
            "1 as amount",
            "bigint(abs(hash(id))) as lag_seconds",
        )
    )
    assert_percentiles(
        conversion_lag(attributed_payments), records(attributed_payments)
    )
