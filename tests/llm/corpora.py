"""Small synthetic test corpora. Unusual and malformed texts are intentional edge cases."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe, records

SYLLABLES = "ba de fi go hu ka le mi no pu ré sa ti vo wü".split()
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "count fingerprint keep_id score n_tokens ids spans offset names mentions row toxic a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "one",
    "Two WORDS",
    "  it's they're I'M ''s 'll'd  x\n\n y\u00a0\u2003z\u0085 \x1c",
    "a<|endoftext|>'s <|endoftext|> <|endoftext|><|endoftext|>  <s></s><unk> <|endof",
    "text|> nul\x00byte ▁mark ▁ \ufeff\ufffd ½ ٣ 𝟗 ǅ 漢字かな 🦉👩\u200d👩\u200d👧 e\u0301 \U00031350\U000e0001",
    "x" * 3000,
    "ha " * 400,
]


def random_prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        rng.choice(VOCABULARY) + rng.choice(["", "", "", "", "", "", ",", "."])
        for _ in range(n_words)
    )


def random_characters(rng: random.Random, length: int) -> str:
    """Generate a random string drawn from every character class that a tokenizer distinguishes."""
    alphabet = [
        *"  ''stdremvlA1.\n\t\u00a0\u3000é漢🦉▁ﬁＡ①\u0301\u200b",
        "<|endoftext|>",
    ]
    return "".join(rng.choices(alphabet, k=length))


def make_edge_case_corpus(
    *extra_texts: str, long_words: int = 30_000
) -> dict[int, str | None]:
    """Build a corpus of edge cases, one very long text and `extra_texts`. Ids include the int64 min and max."""
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(0), long_words), *extra_texts]
    return {
        -(2**63): "the lowest id",
        **{7 * i - 20: text for i, text in enumerate(texts)},
        2**63 - 1: None,
    }


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return make_dataframe(spark, "doc_id long, text string", texts.items())


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build a DataFrame that normalizes to `texts` but has duplicate rows and ids, null ids and extra columns."""
    rows = list(texts.items())
    rows += [
        *rows[::3],
        *((doc_id, None) for doc_id, _ in rows[1::4]),
        (None, rows[0][1]),
        (None, None),
    ]
    random.Random(1).shuffle(rows)
    df = make_dataframe(spark, "doc_id long, text string", rows)
    return df.select(
        *(F.lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS),
        "text",
        "doc_id",
    )


def index_by_id(df: DataFrame) -> dict[int, dict]:
    rows = records(df)
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def spans_to_tuples(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]
