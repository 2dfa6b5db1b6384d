"""Normalize and hash the identifiers that ad platforms use to match buyers and events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.text import extract_digits, trim_padding

EVENT_NAME = "Purchase"
MIN_PHONE_DIGITS = 10

# Matches an ASCII email address of up to 254 characters: a dot-separated local part of up to 64, and a
# domain of two or more labels, the last of which starts with a letter.
_ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]++"
_LABEL = r"[A-Za-z0-9][A-Za-z0-9-]{0,62}+(?<!-)"
EMAIL_PATTERN = rf"\A(?=.{{1,254}}+\z)(?=[^@]{{1,64}}+@){_ATOM}(?:\.{_ATOM})*+@(?:{_LABEL}\.)++(?=[A-Za-z]){_LABEL}\z"


def clean_email(email: Column) -> Column:
    """Return the trimmed email address, or null if it is invalid."""
    return F.when(trim_padding(email).rlike(EMAIL_PATTERN), trim_padding(email))


def normalize_phone(phone: Column) -> Column:
    """Return '+' followed by the digits, or null if there are too few. The country code is not inferred."""
    has_min_digits = phone.rlike(rf"\A(?:[^0-9]*+[0-9]){{{MIN_PHONE_DIGITS}}}")
    return F.when(has_min_digits, F.concat(F.lit("+"), extract_digits(phone)))


def hash_identifier(identifier: Column) -> Column:
    """Return the SHA-256 hex digest of the lowercased identifier."""
    return F.sha2(F.lower(identifier), 256)


def event_id(namespace: Column, order_id: Column) -> Column:
    """Build a deterministic ID per order and destination so the platform can deduplicate events."""
    return F.sha2(F.concat(namespace, F.lit(f"|{EVENT_NAME}|"), order_id), 256)
