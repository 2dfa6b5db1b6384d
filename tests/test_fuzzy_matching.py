"""Test fuzzy customer matching. All customer data is synthetic, and the typos are intentional."""

import random
import string
from collections import defaultdict
from hashlib import sha256

from tests.support import make_dataframe, records
from touchledger.audiences.fuzzy import match_customers

SCHEMA = "row_seq long, email string, phone string, zip string"
BUYERS = [
    [
        ("maria.lopez@example.com", "202-555-0100", "02134"),
        (" Maria.Lopez@Example.com\r\n", None, None),
        ("maria.lopez+shop@example.com", None, None),
        ("amria.lopez@example.com", "+1 (202) 555-0100 x12", None),
        ("maria.lopez@exmple.com", None, "02134-1234"),
        ("maria.lopez@work.example", "12025550100", None),
        (None, "202.555.0100", None),
        ("", "202-555-0010", "02134"),
    ],
    [("anna.berg1@example.com", "303-555-0100", "80014")],
    [("anna.berg2@example.com", "303-555-0177", "80014")],
    [("jonas.berg@example.com", "303-555-0100", "80014")],
    [(None, "303-555-0100", "80014"), ("n/a", "3035550100", None)],
    [("al@example.com", "000-000-0000", "10001")],
    [("el@example.com", "000-000-0000", "10001")],
    [(None, None, "10001")],
    [(None, None, "10001")],
]


def assert_matches_buyers(spark, buyers: list[list[tuple]]) -> list[dict]:
    """Assert that purchases cluster into exactly the given buyers, and return the matched rows."""
    rows, expected_clusters = [], []
    for purchases in buyers:
        expected_clusters.append(set(range(len(rows), len(rows) + len(purchases))))
        rows += [
            (len(rows) + offset, *purchase) for offset, purchase in enumerate(purchases)
        ]
    matched_rows = records(
        match_customers(make_dataframe(spark, SCHEMA, rows)).orderBy("row_seq")
    )
    actual_clusters = defaultdict(set)
    for row in matched_rows:
        actual_clusters[row["buyer_id"], row["purchases"]].add(row["row_seq"])
    assert len(matched_rows) == len(rows) and actual_clusters == {
        (min(cluster), len(cluster)): cluster for cluster in expected_clusters
    }
    return matched_rows


def add_typo(text: str, rng: random.Random) -> str:
    index = rng.randrange(8)
    prefix = text[:index]
    char = text[index]
    next_char = text[index + 1]
    suffix = text[index + 2 :]
    return (
        prefix
        + rng.choice(
            [next_char, "x" + next_char, "x" + char + next_char, next_char + char]
        )
        + suffix
    )


def test_matches_typos_and_format_variants_but_not_households_or_similar_names(spark):
    matched_rows = assert_matches_buyers(spark, BUYERS)
    assert {row["em"] for row in matched_rows if row["buyer_id"] == 0} == {
        sha256(b"maria.lopez@example.com").hexdigest()
    }


def test_matches_random_typos_when_many_buyers_share_a_postal_code(spark):
    rng, buyers = random.Random(4), []
    for _ in range(300):
        email = "".join(rng.choices(string.ascii_lowercase, k=10)) + "@example.com"
        phone = str(rng.randrange(2 * 10**9, 10**10))
        typos = [
            (add_typo(email, rng), f"+1{phone}", None),
            (add_typo(email, rng), None, "02134"),
        ]
        buyers.append([(email, phone, "02134"), *typos])
    assert_matches_buyers(spark, buyers)
