"""Test Markov and Shapley attribution against their textbook definitions, and lift against a known simulated effect."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import cache
from itertools import pairwise, permutations
from statistics import fmean

import pytest

from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    at,
    get_reference_rows,
    make_dataframe,
    records,
    to_sorted_tuples,
)
from touchledger.plans.revenue.jobs import (
    compute_ad_incremental_lift,
    compute_markov_campaign_attribution,
    compute_shapley_channel_attribution,
)
from touchledger.reports.credit_models import CHANNELS, compute_markov_attribution


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_journeys(
    data_dir: str, tag_col: str
) -> list[tuple[list[str], Decimal | None]]:
    paths = defaultdict(list)
    for row in sorted(
        get_reference_rows(data_dir, "purchase_journeys"),
        key=lambda row: row["step_no"],
    ):
        paths[row["user_id"], row["payment_id"], row["amount"]].append(row[tag_col])
    return [(path, amount) for (*_, amount), path in paths.items()]


def conversion_probability(journeys: list, removed_state: str | None = None) -> float:
    start_state = 0
    conversion_state = 1
    null_state = 2
    transition_counts = Counter(
        edge
        for path, amount in journeys
        for edge in pairwise(
            [start_state, *path, conversion_state if amount else null_state]
        )
    )
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())
    probs = Counter()
    for _ in range(2000):
        prev_probs = probs
        probs = Counter({conversion_state: 1})
        for (source, target), count in transition_counts.items():
            probs[source] += (
                (target != removed_state)
                * prev_probs[target]
                * count
                / outgoing_counts[source]
            )
    return probs[start_state]


def test_markov_attribution_matches_reference(spark, data_dir):
    journeys = load_journeys(data_dir, "utm_campaign")
    journey_counts = Counter(campaign for path, _ in journeys for campaign in set(path))
    removal_effects = {
        campaign: 1
        - conversion_probability(journeys, campaign) / conversion_probability(journeys)
        for campaign in journey_counts
    }
    revenue = float(sum(amount or 0 for _, amount in journeys))
    expected = [
        {
            "utm_campaign": campaign,
            "journeys": journey_counts[campaign],
            "removal_effect": effect,
            "credited_revenue": revenue * effect / sum(removal_effects.values()),
        }
        for campaign, effect in removal_effects.items()
    ]
    assert_same_rows(
        records(compute_markov_campaign_attribution(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("amount", "credit"), [(Decimal(10), (1.0, 10.0)), (None, (0.0, 0.0))]
)
def test_non_converting_campaigns_get_exactly_zero_credit(spark, amount, credit):
    schema = "user_id int, payment_id int, amount decimal(18,2), step_no int, n_steps int, prev_tag string, tag string"
    steps = [
        (1, amount and 1, amount, 1, 1, None, "a"),
        (2, None, None, 1, 2, None, "a"),
        (2, None, None, 2, 2, "a", "b"),
    ]
    campaign_a, campaign_b = to_sorted_tuples(
        compute_markov_attribution(make_dataframe(spark, schema, steps), "tag")
    )
    assert campaign_a[2:] == pytest.approx(credit) and campaign_b == ("b", 1, 0.0, 0.0)


def test_markov_attribution_scales_to_ten_thousand_campaigns(spark):
    """Each journey is hub -> user-specific campaign -> hub -> conversion. A random walk therefore makes k visits to
    user-specific campaigns with probability 2 ** -(k + 1), and reaches a given one of n with probability 1 / (n + 1).
    """
    steps_df = spark.range(10_000).selectExpr(
        "id as user_id",
        "id as payment_id",
        "1.0 as amount",
        "3 as n_steps",
        "stack(3, 1, null, 'hub', 2, 'hub', string(id), 3, string(id), 'hub') as (step_no, prev_tag, tag)",
    )
    removal_effects = dict(
        to_sorted_tuples(
            compute_markov_attribution(steps_df, "tag"), "tag", "removal_effect"
        )
    )
    assert removal_effects == pytest.approx(
        {"hub": 1} | dict.fromkeys(map(str, range(10_000)), 1 / 10_001), rel=1e-9
    )


def test_shapley_attribution_matches_reference(spark, data_dir):
    channels = [*CHANNELS, "other"]
    journeys = [
        (
            {channel if channel in CHANNELS else "other" for channel in path},
            amount is not None,
        )
        for path, amount in load_journeys(data_dir, "ad_channel")
    ]

    @cache
    def compute_coalition_value(coalition: frozenset) -> float:
        return fmean(
            [
                converted
                for channel_set, converted in journeys
                if channel_set <= coalition
            ]
            or [0]
        )

    def compute_marginal_contribution(channel: str, ordering: tuple) -> float:
        predecessors = frozenset(ordering[: ordering.index(channel)])
        return compute_coalition_value(
            predecessors | {channel}
        ) - compute_coalition_value(predecessors)

    expected = [
        {
            "ad_channel": channel,
            "journeys": sum(channel in channel_set for channel_set, _ in journeys),
            "shapley_value": fmean(
                compute_marginal_contribution(channel, ordering)
                for ordering in permutations(channels)
            ),
        }
        for channel in channels
    ]
    assert_same_rows(
        records(compute_shapley_channel_attribution(spark, data_dir)), expected
    )


def test_lift_separates_treatment_effect_from_selection_bias(spark, tmp_path):
    """'reminder' targets only loyal buyers and has no effect; 'persuader' lifts conversion by 20 percentage points for any user."""
    rng, visit_time = random.Random(11), at("10:00")
    sessions, logs, conversions = [], [], []
    for user_id in range(6000):
        is_loyal = user_id < 2000
        campaign = rng.choice(["persuader", "reminder" if is_loyal else None, None])
        sessions.append((user_id, "g", user_id, campaign, visit_time, visit_time))
        logs.append(
            {"id": user_id, "query_parameters": json.dumps({"utm_campaign": campaign})}
        )
        conversions += [(user_id, visit_time - timedelta(days=30))] * is_loyal
        conversion_prob = 0.1 + 0.5 * is_loyal + 0.2 * (campaign == "persuader")
        conversions += [(user_id, visit_time + timedelta(days=1))] * (
            rng.random() < conversion_prob
        )
    payments = [
        (
            payment_id,
            user_id,
            payment_id,
            None,
            paid_at,
            Decimal(5),
            0,
            1,
            "Laravel",
            paid_at,
        )
        for payment_id, (user_id, paid_at) in enumerate(conversions)
    ]
    edge_case_sessions = [
        (-1, None, None, None, visit_time, visit_time),
        (-2, None, 1, None, None, visit_time),
        *sessions[:50],
    ]
    input_dir = write_tables(
        tmp_path,
        session_starts=sessions + edge_case_sessions,
        interaction_logs=logs,
        payments=payments * 2,
    )
    persuader, reminder = records(
        compute_ad_incremental_lift(spark, input_dir).orderBy("utm_campaign")
    )
    assert (
        reminder["payments"] / reminder["visit_days"]
        > persuader["payments"] / persuader["visit_days"]
    )
    assert abs(reminder["incremental_payments"]) < 3 * reminder["standard_error"]
    assert (
        abs(persuader["incremental_payments"] - 0.2 * persuader["visit_days"])
        < 3 * persuader["standard_error"]
    )
