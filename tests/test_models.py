"""Test model accuracy on holdout data and check for data leakage."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_random_tables, write_tables
from touchledger.plans.audiences import jobs

START = datetime(2023, 11, 1)
CUT_OFF = datetime(2024, 1, 1)
LAST_WEEK = datetime(2024, 1, 22)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def run(job, spark, data_dir: str) -> pd.DataFrame:
    result_pdf = job(spark, data_dir).toArrow().to_pandas()
    return result_pdf.set_index(
        result_pdf.columns[0], verify_integrity=True
    ).sort_index()


@pytest.fixture(scope="module")
def shop() -> dict[str, list]:
    """Return the edge-case tables plus synthetic users with varying visit frequency, purchase rate and order value."""
    rng = random.Random(8)
    tables = generate_random_tables(seed=2)
    for user_id in range(1000, 1700):
        engagement = rng.random()
        order_value = Decimal(rng.randrange(10, 90))
        for _ in range(2 + int(30 * engagement**2)):
            record_id = 10_000 + len(tables["session_starts"])
            event_time = START + timedelta(days=89 * rng.random())
            section = rng.choice(["offer", "blog"])
            tables["session_starts"].append(
                (record_id, "g", user_id, None, event_time, event_time)
            )
            tables["interaction_logs"].append(
                {"id": record_id, "url": f"https://shop.example/{section}/a"}
            )
            if rng.random() < (0.4 if section == "offer" else 0.05) * (
                0.5 + engagement
            ):
                tables["guest_payments"].append(
                    (record_id, user_id, record_id, event_time)
                )
                tables["payments"].append(
                    (
                        record_id,
                        user_id,
                        record_id,
                        None,
                        event_time,
                        order_value,
                        0,
                        1,
                        "Laravel",
                        event_time,
                    )
                )
    return tables


@pytest.fixture(scope="module")
def shop_dir(shop, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **shop)


@pytest.fixture(scope="module")
def past_dir(shop, tmp_path_factory) -> str:
    """Write only the payments and sessions before the cutoff, duplicating each row."""
    historical_tables = {
        name: [row for row in shop[name] if row[4] and row[4] < CUT_OFF] * 2
        for name in ("payments", "session_starts")
    }
    return write_tables(tmp_path_factory.mktemp("past"), **historical_tables)


def test_session_conversion_model_is_accurate_without_leakage(
    spark, shop, shop_dir, tmp_path
):
    scored_pdf = run(jobs.session_conversion_model, spark, shop_dir)
    logged_ids = {
        log["id"] if isinstance(log, dict) else log[0]
        for log in shop["interaction_logs"]
    }
    holdout_ids = {
        row[0]
        for row in shop["session_starts"]
        if row[4] and LAST_WEEK <= row[4] < LAST_WEEK + timedelta(days=7)
    }
    converted_ids = {
        session_id
        for order_id, _, session_id, _ in shop["guest_payments"]
        if order_id is not None
    }
    assert scored_pdf.converted.to_dict() == {
        session_id: session_id in converted_ids
        for session_id in holdout_ids & logged_ids
    }
    assert (
        scored_pdf.score.between(0, 1).all()
        and area_under_curve(scored_pdf.converted, scored_pdf.score) > 0.75
    )

    non_holdout_checkouts = [
        row for row in shop["guest_payments"] if row[2] not in holdout_ids
    ]
    no_holdout_pdf = run(
        jobs.session_conversion_model,
        spark,
        write_tables(tmp_path, **shop | {"guest_payments": non_holdout_checkouts}),
    )
    np.testing.assert_allclose(no_holdout_pdf.score, scored_pdf.score, rtol=1e-9)


def test_repurchase_propensity_is_accurate_without_leakage(spark, shop_dir, past_dir):
    scored_pdf, no_holdout_pdf = (
        run(jobs.repurchase_propensity, spark, data_dir)
        for data_dir in (shop_dir, past_dir)
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and area_under_curve(scored_pdf.bought_again, scored_pdf.score) > 0.7
    )
    assert (
        no_holdout_pdf.past_purchases.equals(scored_pdf.past_purchases)
        and not no_holdout_pdf.bought_again.any()
    )
    np.testing.assert_allclose(no_holdout_pdf.score, scored_pdf.score, rtol=1e-9)


def test_customer_value_forecast_is_accurate_without_leakage(spark, shop_dir, past_dir):
    scored_pdf, no_holdout_pdf = (
        run(jobs.customer_value_forecast, spark, data_dir)
        for data_dir in (shop_dir, past_dir)
    )
    actual_spend = scored_pdf.actual_spend.astype(float)
    assert (
        scored_pdf.predicted_spend >= 0
    ).all() and scored_pdf.predicted_spend.rank().corr(actual_spend.rank()) > 0.4
    assert scored_pdf.predicted_spend.sum() == pytest.approx(
        actual_spend.sum(), rel=0.2
    )
    assert no_holdout_pdf.past_spend.equals(scored_pdf.past_spend)
    np.testing.assert_allclose(
        no_holdout_pdf.predicted_spend, scored_pdf.predicted_spend, rtol=1e-9
    )


def test_model_accuracy_on_sample_data(spark, large_dir):
    sessions_pdf = run(jobs.session_conversion_model, spark, large_dir)
    assert area_under_curve(sessions_pdf.converted, sessions_pdf.score) >= 0.64
    assert sessions_pdf.score.mean() == pytest.approx(
        sessions_pdf.converted.mean(), abs=0.05
    )
    buyers_pdf = run(jobs.repurchase_propensity, spark, large_dir)
    assert area_under_curve(buyers_pdf.bought_again, buyers_pdf.score) >= 0.65
    forecast_pdf = run(jobs.customer_value_forecast, spark, large_dir)
    assert (
        forecast_pdf.predicted_spend.rank().corr(
            forecast_pdf.actual_spend.astype(float).rank()
        )
        >= 0.33
    )


@pytest.mark.parametrize("tables", ["shop_dir", "sample_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    buyers_pdf = run(jobs.buyer_segments, spark, request.getfixturevalue(tables))
    log_features = np.log1p(buyers_pdf.drop(columns="segment").astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(buyers_pdf)), buyers_pdf.segment].sum()
        <= 0.3 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "amounts",
    [[], [5], [5, 5, 9], [5] * 60 + [6, 7, 8, 90_000], [5] * 60 + [6, 7, 8, 99, 10**9]],
)
def test_no_empty_segments_with_few_distinct_buyers(spark, tmp_path, amounts):
    payments = [
        (
            user_id,
            user_id,
            user_id,
            None,
            CUT_OFF,
            Decimal(amount),
            0,
            1,
            "Laravel",
            CUT_OFF,
        )
        for user_id, amount in enumerate(amounts)
    ]
    buyers_pdf = run(
        jobs.buyer_segments, spark, write_tables(tmp_path, payments=payments)
    )
    assert len(buyers_pdf) == len(amounts)
    assert len(buyers_pdf.drop_duplicates()) == len(set(amounts))
    assert buyers_pdf.segment.nunique() == min(len(set(amounts)), 5)


@pytest.mark.parametrize(
    "job",
    [
        jobs.session_conversion_model,
        jobs.repurchase_propensity,
        jobs.customer_value_forecast,
    ],
)
def test_returns_valid_scores_without_training_data(spark, tmp_path, job):
    paid_at = CUT_OFF - timedelta(days=1)
    data_dir = write_tables(
        tmp_path,
        payments=[(1, 1, 1, None, paid_at, Decimal(5), 0, 1, "Laravel", paid_at)],
        session_starts=[(1, None, None, None, LAST_WEEK, LAST_WEEK)],
        interaction_logs=[{"id": 1}],
    )
    (score,) = run(job, spark, data_dir).iloc[:, -1]
    assert np.isfinite(score) and score >= 0
