"""Fuzzy matching of purchases to buyers, tolerant of typos and formatting differences.

Purchases are deduplicated into profiles of email, phone and postal code. To avoid pairwise comparison,
each profile emits blocking keys that only a match can share, and connected components cluster the matches.
Two strings one edit apart (insertion, deletion, substitution or transposition) become equal after deleting
at most one character from each, so these deletion variants serve as keys (symmetric delete matching).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.audiences.identity import PLACEHOLDER_PHONE
from touchledger.functions.identifiers import (
    MIN_PHONE_DIGITS,
    hash_identifier,
    clean_email,
)
from touchledger.functions.text import extract_digits
from touchledger.operators.cleaning import resolve_columns
from touchledger.operators.columns import with_columns_no_pushdown
from touchledger.operators.components import connected_components, build_edges_by_key
from touchledger.operators.joins import skew_join
from touchledger.storage.folders import checkpointed

# Shorter email local parts are too often one edit away from someone else's in the same postal code.
MIN_NAME_LENGTH = 8


def match_customers(purchases: DataFrame) -> DataFrame:
    """Return each purchase's `buyer_id` (the buyer's lowest `row_seq`), `purchases` count and most frequent email hash.

    Emails match if they are equal ignoring case and '+tags', or are one edit apart with the same phone or
    postal code. A phone alone never links two emails, since households and offices share phones.
    A purchase without an email is matched by phone, provided that resolves to exactly one buyer.
    """
    purchase_profiles = checkpointed(_with_profiles(purchases))
    profiles = checkpointed(
        purchase_profiles.groupBy("profile")
        .agg(F.min("row_seq").alias("node"))
        .select("*", "profile.*")
    )
    email_profiles = profiles.filter("email is not null")
    components = connected_components(
        build_edges_by_key(checkpointed(_build_email_blocking_keys(email_profiles)))
    )
    email_profiles = checkpointed(
        email_profiles.join(components, "node", "left").withColumn(
            "buyer", F.coalesce("component", "node")
        )
    )
    profile_buyers = email_profiles.select("profile", "buyer").unionByName(
        _match_by_phone(profiles.filter("email is null"), email_profiles)
    )
    resolved_purchases = skew_join(purchase_profiles, profile_buyers, "profile", "left")
    resolved_purchases = checkpointed(
        resolved_purchases.select(
            "row_seq", "em", F.coalesce("buyer", "row_seq").alias("buyer")
        )
    )
    email_priority = F.when(F.col("em").isNotNull(), F.struct("uses", -F.col("first")))
    buyers = (
        resolved_purchases.groupBy("buyer", "em")
        .agg(F.count("*").alias("uses"), F.min("row_seq").alias("first"))
        .groupBy("buyer")
        .agg(
            F.min("first").alias("buyer_id"),
            F.sum("uses").alias("purchases"),
            F.max_by("em", email_priority).alias("em"),
        )
    )
    return skew_join(resolved_purchases.drop("em"), buyers, "buyer").drop("buyer")


def _with_profiles(purchases: DataFrame) -> DataFrame:
    """Build a normalized profile per purchase. Those with neither email nor phone cannot match, so each gets a unique one."""
    email = F.col("email")
    phone = F.col("phone")
    postal_code = F.col("zip")
    normalized = with_columns_no_pushdown(
        resolve_columns(purchases),
        em=hash_identifier(clean_email(email)),
        email=F.lower(F.regexp_replace(email, r"[\s\x00\xa0]|\+[^@]*(?=@)", "")),
        phone=F.regexp_replace(
            extract_digits(F.regexp_replace(phone, r"(?i)(?:x|ext|#).*", "")),
            r"\A0*1?(?=\d{10})",
            "",
        ),
        zip=F.lower(F.regexp_replace(postal_code, r"(?<=\d{5})-\d{4}|[^\p{L}\d]", "")),
    )
    validated = normalized.withColumns(
        {
            "email": F.when(email.rlike(r"\A[^@]{1,64}@.{1,189}\z"), email),
            "phone": F.when(
                F.length(phone).between(MIN_PHONE_DIGITS, 15)
                & ~phone.rlike(PLACEHOLDER_PHONE),
                phone,
            ),
            "zip": F.when(postal_code.rlike("[^0]"), postal_code),
        }
    )
    singleton_id = F.when(email.isNull() & phone.isNull(), F.col("row_seq")).alias(
        "alone"
    )
    return validated.select(
        "row_seq",
        "em",
        F.struct("email", "phone", "zip", singleton_id).alias("profile"),
    )


def _build_email_blocking_keys(email_profiles: DataFrame) -> DataFrame:
    """Return each profile's blocking keys. To limit fan-out, only blocks with multiple distinct emails get deletion keys.

    A fuzzy match requires a shared block (`anchor`): either the phone, or the postal code combined with the
    email's digits, which distinguish anna.berg1 from anna.berg2 in the same postal code.
    """
    email = F.col("email")
    local_part = F.substring_index("email", "@", 1)
    postal_block = F.when(
        F.length(local_part) >= MIN_NAME_LENGTH,
        F.concat("zip", F.lit("/"), extract_digits(email)),
    )
    exact_keys = F.array(
        clean_email(email),
        F.concat("phone", F.lit(" "), local_part),
        F.concat(postal_block, F.lit(" "), email),
    )
    block_emails = (
        email_profiles.select(
            "node", "email", F.explode(F.array("phone", postal_block)).alias("anchor")
        )
        .filter("anchor is not null")
        .groupBy("anchor", "email")
        .agg(F.min("node").alias("node"))
    )
    candidates = skew_join(
        block_emails,
        block_emails.groupBy("anchor").count().filter("count > 1"),
        "anchor",
    )
    return email_profiles.select("node", _keys(exact_keys)).union(
        candidates.select("node", _keys(_deletion_keys(email, F.col("anchor"))))
    )


def _match_by_phone(
    no_email_profiles: DataFrame, email_profiles: DataFrame
) -> DataFrame:
    """Match each profile without an email to a single buyer by exact phone, or by fuzzy phone within its postal code.

    If there is no match or it is ambiguous, the profiles with the same phone form a separate buyer.
    """
    blocking_key = _keys(
        F.array_append(_deletion_keys(F.col("phone"), F.col("zip")), F.col("phone"))
    )
    min_max_aggs = F.min("buyer").alias("low"), F.max("buyer").alias("high")
    buyers_by_key = (
        email_profiles.select("phone", "zip", "buyer")
        .distinct()
        .select("buyer", blocking_key)
        .groupBy("key")
        .agg(*min_max_aggs)
    )
    candidates = skew_join(
        no_email_profiles.select("phone", "node", blocking_key),
        buyers_by_key,
        "key",
        "left",
    )
    unique_buyer = F.when(F.min("low") == F.max("high"), F.min("low"))
    phone_buyers = candidates.groupBy("phone").agg(
        F.coalesce(unique_buyer, F.min("node")).alias("buyer")
    )
    return skew_join(no_email_profiles, phone_buyers, "phone").select(
        "profile", "buyer"
    )


def _deletion_keys(text: Column, block: Column) -> Column:
    """Return `text` and its single-character deletion variants, each prefixed with `block`; all null if `block` is null."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text) + 1),
        lambda position: F.concat(
            block, F.lit(" near "), F.overlay(text, F.lit(""), position, 1)
        ),
    )


def _keys(raw_keys: Column) -> Column:
    """Explode the non-null keys into one row each, hashed with MD5 to reduce shuffle size."""
    return F.explode(
        F.transform(F.array_compact(raw_keys), lambda key: F.unhex(F.md5(key)))
    ).alias("key")
