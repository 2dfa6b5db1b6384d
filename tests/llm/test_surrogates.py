"""All names, numbers and keys in these tests are synthetic; none are real credentials or contact details."""

import hmac
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_corpus,
    make_dirty_documents,
)
from tests.support import make_dataframe, count_shuffled_rows, to_sorted_tuples
from touchledger.llm.safety.personal_data import GIVEN_NAMES
from touchledger.llm.safety.surrogates import (
    assign_surrogates,
    hmac_sha256,
    replace_personal_data,
)

KEY = "a key for the tests"


def given_name_pattern(script: str, gender: str) -> str:
    return "(" + "|".join(GIVEN_NAMES[script, gender].split()) + ")"


# Maps input text to a regex for the expected output. Backreferences mark mentions that must share a surrogate.
CASES = {
    "Mail Ann.Lee7@mail.example.org, or ann.lee7@MAIL.example.org.": (
        r"Mail ([AEIOU][^aeiou]{2}\.[A-Z][aeiou]{2}\d@[a-z]{4}\.[a-z]{7})\.org, or (?=[a-z.\d]+@[A-Z]{4})(?i:\1)\.org\."
    ),
    "пишите: иван@пример.рф": r"пишите: [а-я]{4}@[а-я]{6}\.рф",
    "+1 (202) 555-0143 is 202.555.0143!": r"\+1 \((\d{3})\) (\d{3})-(\d{4}) is \1\.\2\.\3!",
    "call +44 20 7946 0958": r"call \+44 \d\d \d{4} \d{4}",
    "4111 1111 1111 1111 = 4111111111111111": r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) = \1\2\3\4",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "number 000-12-3456.": r"number \d{3}-\d\d-\d{4}\.",
    "from 192.0.2.14, again 192.0.2.14.": r"from ([12]\d\d\.\d\.\d\.[1-9]\d), again \1\.",
    "2001:db8:0:0:0:ff00:42:8329": r"\d{4}:[a-f]{2}\d(:\d){3}:[a-f]{2}\d\d:\d\d:\d{4}",
    'TOKEN = "00AA11BB22CC33DD44EE" ghp_notAreal0token0value': r'TOKEN = "(\d\d[A-F]{2}){5}" ghp_[a-z]{3}[A-Z]\w{16}',
    "Mary Quill met Mr. Tarn. Later Quill, Mary and TARN left Tarnhill.": (
        rf"{given_name_pattern('Latin', 'female')} ([A-Z][a-z]{{4}}) met Mr\. ([A-Z][a-z]{{3}})\. "
        r"Later \2, \1 and (?=[A-Z]{4})(?i:\3) left Tarnhill\."
    ),
    "Dr John O'Dare-Fenn": rf"Dr {given_name_pattern('Latin', 'male')} [A-Z]'[A-Z][a-z]{{3}}-[A-Z][a-z]{{3}}",
    "Иван Примеров и Анна Примерова": (
        rf"{given_name_pattern('Cyrillic', 'male')} ([А-Я][а-я]{{5}})ов и {given_name_pattern('Cyrillic', 'female')} \2ова"
    ),
    "Ελένη Δοκιμίδου": rf"{given_name_pattern('Greek', 'female')} [Α-Ω][α-ω]{{6}}ου",
}
NON_PII_TEXTS = [
    "Version 2.0, 1.2.3.4.5 and 300.1.1.1",
    "2024-01-25 10:00:00, pi is 3.1415926535897932",
    "Quill @home",
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    texts = make_edge_case_corpus(
        *CASES, *NON_PII_TEXTS, "elsewhere: (202) 555-0143", "a@b.de " * 20_000
    )
    rows = index_by_id(replace_personal_data(make_dirty_documents(spark, texts), KEY))
    assert rows.keys() == texts.keys()
    return {text: rows[doc_id] for doc_id, text in texts.items()}


@pytest.mark.parametrize("text", CASES)
def test_surrogates_preserve_kind_format_script_gender_and_coreference(replaced, text):
    assert re.fullmatch(CASES[text], replaced[text]["text"]), replaced[text]
    n_changed_words = sum(
        old != new
        for old, new in zip(text.split(), replaced[text]["text"].split(), strict=True)
    )
    assert n_changed_words >= replaced[text]["n_mentions"] > 0


def test_texts_without_pii_are_unchanged(replaced):
    for text in make_edge_case_corpus(*NON_PII_TEXTS).values():
        assert replaced[text] == {"text": text or "", "n_mentions": 0, "kinds": []}


def test_surrogates_are_consistent_within_and_across_documents(replaced):
    assert (
        replaced["elsewhere: (202) 555-0143"]["text"][11:]
        in replaced["+1 (202) 555-0143 is 202.555.0143!"]["text"]
    )
    repeated_email_row = replaced["a@b.de " * 20_000]
    assert (repeated_email_row["text"], repeated_email_row["kinds"]) == (
        repeated_email_row["text"][:7] * 20_000,
        ["email"],
    )


def test_texts_without_pii_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = {
        doc_id: "nothing to hide" if doc_id % 20 else f"ask u{doc_id}@mail.example"
        for doc_id in range(1000)
    }
    result_df = replace_personal_data(documents(spark, texts), KEY)
    assert sorted(row.n_mentions for row in result_df.collect()) == [0] * 950 + [1] * 50
    assert 50 <= count_shuffled_rows(result_df, "text") < 60


def test_bloom_filter_false_positives_leave_texts_unchanged(spark, monkeypatch):
    """A one-word Bloom filter yields false positives for many documents without PII."""
    monkeypatch.setattr("touchledger.operators.joins.FILTER_WORDS", 1)
    clean_texts = {
        doc_id: [None, "", "nothing to hide"][doc_id % 3] for doc_id in range(200)
    }
    pii_texts = {-i: f"ask u{i}@mail.example" for i in range(1, 41)}
    rows = index_by_id(
        replace_personal_data(make_dirty_documents(spark, clean_texts | pii_texts), KEY)
    )
    assert all(rows.pop(doc_id)["text"] != text for doc_id, text in pii_texts.items())
    assert rows == {
        doc_id: {"text": text or "", "n_mentions": 0, "kinds": []}
        for doc_id, text in clean_texts.items()
    }


def test_corpus_without_pii_keeps_all_documents(spark):
    result_df = replace_personal_data(
        documents(spark, {1: "nothing to hide", 2: None}), KEY
    )
    assert to_sorted_tuples(result_df) == [
        (1, "nothing to hide", 0, []),
        (2, "", 0, []),
    ]


def test_check_digits_stay_valid(replaced):
    card = replaced["4111 1111 1111 1111 = 4111111111111111"]["text"][-16:]
    assert (
        sum(sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card))
        % 10
        == 0
    )
    iban = replaced["DE89 3704 0044 0532 0130 00"]["text"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    values = [
        f"{vowel}@{consonant}" for vowel in "aeiou" for consonant in "bcdfghklmnp"
    ]
    entities_df = make_dataframe(
        spark, "kind string, value string", [("email", value) for value in values * 2]
    )
    surrogates = dict(
        to_sorted_tuples(assign_surrogates(entities_df, KEY), "value", "surrogate")
    )
    assert sorted(surrogates) == values and len(
        {*values, *surrogates.values()}
    ) == 2 * len(values)
    assert {len(surrogate) for surrogate in surrogates.values()} == {3, 4}


def test_surrogates_are_deterministic_per_key(spark, replaced):
    text = "call +44 20 7946 0958"
    same_key_text, other_key_text = (
        replace_personal_data(documents(spark, {1: text}), key).first().text
        for key in (KEY, "another")
    )
    assert other_key_text != same_key_text == replaced[text]["text"]


@pytest.mark.parametrize("key", ["short", "long" * 30])
def test_hmac_sha256_matches_standard_library(spark, key):
    (digest,) = spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()
    assert digest == hmac.digest(key.encode(), "é".encode(), "sha256").hex()
