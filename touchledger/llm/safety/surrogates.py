"""Pseudonymize PII and secrets with synthetic values of the same type, using only built-in Spark expressions.

Each entity maps to one surrogate across the corpus regardless of formatting, which preserves references to the
same person or account. Surrogates are unique and never collide with a real entity in the corpus. Given names are
the only exception to the latter rule: they are permuted among names of the same script and gender.

Surrogates are derived from HMAC-SHA256 with the caller's key. Spark exposes literals in query plans, so a run's
event log is as sensitive as the key itself.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.corpus import prepare_corpus_texts, materialize
from touchledger.llm.safety import personal_data
from touchledger.llm.safety.personal_data import FAMILY_NAME, GIVEN_NAME, GIVEN_NAMES
from touchledger.operators.columns import with_columns_no_pushdown
from touchledger.operators.joins import skew_join, split_by_bloom_filter

# After a collision, each retry generates several candidates per entity. Two failed retries mean the format's
# value space is nearly exhausted, so each further pass extends the surrogate by one character.
CANDIDATES_PER_RETRY = 8
FORMAT_PRESERVING_PASSES = 3
MAX_PASSES = 16

# Inclusive code point ranges of basic letters for scripts without separate vowel letters.
_LETTER_RANGES = {
    "Hebrew": (0x5D0, 0x5EA),
    "Arabic": (0x627, 0x63A),
    "Devanagari": (0x915, 0x939),
    "Hiragana": (0x304B, 0x3093),
    "Katakana": (0x30AB, 0x30F3),
    "Han": (0x4E00, 0x4EFF),
    "Hangul": (0xAC00, 0xACFF),
}
# Maps a character pattern to its replacement alphabet. The first match takes precedence.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстх",
    "[αεηιουωάέήίόύώ]": "αειο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    **{
        rf"\p{{Is{script}}}": "".join(map(chr, range(first, last + 1)))
        for script, (first, last) in _LETTER_RANGES.items()
    },
    r"\p{L}": "bcdfghklmnprstvz",
}


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Return each document's `doc_id`, pseudonymized `text`, `n_mentions` and detected entity types (`kinds`).

    Replaces emails, phone, card, bank and social security numbers, IP addresses, access keys and names (see
    `personal_data`). Preserves separators, case, script, gender, country codes, top-level domains and check digit
    validity. The result is deterministic for a given corpus and key.

    Follows the `llm.corpus` conventions: null texts become empty, texts without mentions are unchanged, rows are
    deduplicated, rows without an id and extra columns are ignored, and empty input produces empty output.
    Texts are never truncated.
    """
    texts = prepare_corpus_texts(documents).withColumn(
        "text", F.col("text").cast("string")
    )
    pattern = personal_data.build_mention_pattern(F.col("names"))
    with_names = with_columns_no_pushdown(
        texts, names=personal_data.extract_name_words(F.col("text"))
    )
    with_mentions = with_columns_no_pushdown(
        with_names, mentions=F.regexp_extract_all("text", pattern, 0)
    )
    with_mentions = materialize(
        with_mentions.filter(F.size("mentions") > 0).select(
            "doc_id", "names", "mentions"
        )
    )
    mentions = with_mentions.select(
        "doc_id", F.posexplode("mentions").alias("place", "mention")
    )

    distinct_mentions = with_columns_no_pushdown(
        mentions.select("mention").distinct(),
        kind=personal_data.classify_mention(F.col("mention")),
    )
    distinct_mentions = with_columns_no_pushdown(
        distinct_mentions,
        parts=personal_data.parse_mention(F.col("mention"), F.col("kind")),
    )
    distinct_mentions = materialize(
        distinct_mentions.withColumn(
            "value", personal_data.normalize_entity_value(F.col("parts"))
        )
    )
    formatted_surrogate = personal_data.apply_mention_format(
        F.col("surrogate"), F.col("parts")
    ).alias("replacement")
    surrogates = assign_surrogates(distinct_mentions, key)
    replacements = distinct_mentions.join(surrogates, ["kind", "value"]).select(
        "mention", "kind", formatted_surrogate
    )

    ordered_replacements = F.sort_array(
        F.collect_list(F.struct("place", "replacement"))
    )["replacement"].alias("replacements")
    by_document = skew_join(mentions, replacements, "mention").groupBy("doc_id")
    edits = by_document.agg(
        ordered_replacements, F.sort_array(F.collect_set("kind")).alias("kinds")
    ).join(with_mentions, "doc_id")
    segments = F.zip_with(
        F.split("text", pattern),
        "replacements",
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    # Only texts that may contain mentions are shuffled for the join with edits. The rest bypass the shuffle.
    candidates, clean = split_by_bloom_filter(texts, with_mentions, "doc_id")
    with_edits = candidates.join(edits, "doc_id", "left").unionByName(
        clean, allowMissingColumns=True
    )
    return with_edits.select(
        "doc_id",
        F.when(F.col("kinds").isNull(), F.col("text"))
        .otherwise(F.array_join(segments, ""))
        .alias("text"),
        F.coalesce(F.array_size("replacements"), F.lit(0))
        .cast("long")
        .alias("n_mentions"),
        F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds"),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a `surrogate` that collides with no surrogate or value of that kind.

    Each pass generates candidates for unassigned entities. An unused candidate goes to the one with the lowest seed.
    """
    if not key:
        raise ValueError("surrogates need a key")
    entities = entities.select("kind", "value").distinct()
    is_given_name = F.col("kind") == GIVEN_NAME.name
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(key)[F.col("value")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = entities.toDF("kind", "surrogate")
    for pass_index in range(MAX_PASSES):
        winner = F.min(F.struct("seed", "value")).alias("won")
        candidates = (
            _generate_candidates(pending, key, pass_index)
            .groupBy("kind", "surrogate")
            .agg(winner)
        )
        available = candidates.join(
            reserved, ["kind", "surrogate"], "left_anti"
        ).groupBy("kind", "won.value")
        assigned.append(
            materialize(
                available.agg(F.min_by("surrogate", "won.seed").alias("surrogate"))
            )
        )
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
    raise ValueError(
        f"the corpus holds nearly all possible values of the kind {pending.first().kind}"
    )


def _build_given_name_map(key: str) -> Column:
    """Map each given name to another of the same script and gender using a keyed cyclic permutation."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        pairs += zip(shuffled, shuffled[1:] + shuffled[:1])
    return F.map_from_arrays(*(F.lit(list(side)) for side in zip(*pairs)))


def _generate_candidates(entities: DataFrame, key: str, pass_index: int) -> DataFrame:
    kind, value, seed, draft = map(F.col, ("kind", "value", "seed", "draft"))
    extra_chars = max(pass_index + 1 - FORMAT_PRESERVING_PASSES, 0)
    candidates = entities.withColumn(
        "draw", F.explode(F.lit(list(range(CANDIDATES_PER_RETRY if pass_index else 1))))
    )
    candidates = with_columns_no_pushdown(
        candidates,
        seed=hmac_sha256(key, F.concat_ws("|", kind, F.lit(pass_index), "draw", value)),
    )
    candidates = with_columns_no_pushdown(
        candidates,
        draft=_randomize_characters(
            F.concat(value, F.repeat(F.right(value, F.lit(1)), extra_chars)), kind, seed
        ),
    )
    surrogate = (
        F.when(kind == "card", _build_card_surrogate(value, draft))
        .when(kind == "iban", _build_iban_surrogate(value, draft))
        .when(
            kind == "ipv4",
            _build_ip_surrogate(value, seed, same_widths=not extra_chars),
        )
        .otherwise(draft)
    )
    has_gendered_suffix = (kind == FAMILY_NAME.name) & draft.rlike(
        FAMILY_NAME.tail + "$"
    )
    return with_columns_no_pushdown(
        candidates.filter(~has_gendered_suffix), surrogate=surrogate
    )


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message`."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def _random_below(limit: Column, seed: Column, position: Column) -> Column:
    hex_digits = F.substring(F.sha2(F.concat_ws("|", seed, position), 256), 1, 12)
    return (F.conv(hex_digits, 16, 10).cast("long") % limit).cast("int")


def _randomize_characters(value: Column, kind: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a random one of the same script. Hex values remain valid hex."""
    is_hex = kind.isin("secret", "ipv6") & value.rlike("^[0-9a-f:]+$")

    def randomize_char(char: Column, position: Column) -> Column:
        matches = (
            F.when(char.rlike(pattern), chars) for pattern, chars in _ALPHABETS.items()
        )
        alphabet = F.coalesce(
            F.when(char.between("a", "f") & is_hex, "abcdef"), *matches, char
        )
        return F.substring(
            alphabet, _random_below(F.length(alphabet), seed, position) + 1, 1
        )

    return F.array_join(F.transform(F.split(value, ""), randomize_char), "")


def _build_card_surrogate(value: Column, draft: Column) -> Column:
    """Preserve the first digit (the card network) and set the check digit to match the original Luhn checksum."""
    payload = F.concat(
        F.substring(value, 1, 1), F.substring(draft, 2, F.length(draft) - 2)
    )
    return F.concat(
        payload,
        F.pmod(
            _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _luhn_sum(number: Column) -> Column:
    products = F.transform(
        F.split(F.reverse(number), ""),
        lambda digit, position: digit.cast("int") * (position % 2 + 1),
    )
    return F.aggregate(
        products,
        F.lit(0),
        lambda total, product: total + product - 9 * (product > 9).cast("int"),
    )


def _build_iban_surrogate(value: Column, draft: Column) -> Column:
    """Preserve the country code and recompute the check digits for the new account number."""

    def update_mod97(acc: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(char_value < 10, 10).otherwise(100) + char_value) % 97

    country = F.substring(value, 1, 2)
    account = F.substr(draft, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _build_ip_surrogate(value: Column, seed: Column, same_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        limits = F.lit([0, 10, 100, 256])
        low, high = (
            (limits[F.length(octet) - 1], limits[F.length(octet)])
            if same_widths
            else (F.lit(0), F.lit(256))
        )
        return (low + _random_below(high - low, seed, position)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), randomize_octet), ".")
