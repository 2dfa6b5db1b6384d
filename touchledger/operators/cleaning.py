"""Normalise purchases from any feed to a common schema. Unrecognised columns pass through each step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from touchledger.functions import identifiers, text, times
from touchledger.operators.columns import (
    with_columns_no_pushdown,
    lowercase_column_names,
)

DEFAULT_CURRENCY = "USD"

# Maps each purchase field to the fallback column used when it is null or missing.
FALLBACK_COLUMNS = {
    "order_id": "id",
    "value": "amount",
    "event_time": "created_at",
    "email": None,
    "phone": None,
    "zip": "zipcode",
    "currency": None,
    "ip": "ip_address",
    "user_agent": None,
    "event_source_url": "source_url",
    "fbc": None,
    "fbp": None,
    "fbclid": None,
    "utm_source": None,
}
TRIMMED_FIELDS = ("order_id", "zip", "fbc", "fbp")
PASSTHROUGH_FIELDS = ("ip", "user_agent", "event_source_url", "fbclid", "utm_source")
# Maps each PII field to the payload key for its hash.
HASHED_FIELDS = {"email": "em", "phone": "ph", "zip": "zp"}


def clean_purchases(purchases: DataFrame, zone: str = "UTC") -> DataFrame:
    """Resolve, trim and parse the fields that determine whether a purchase can be sent. No rows are dropped."""
    return (
        resolve_columns(purchases)
        .transform(clean_text_fields)
        .transform(parse_amounts)
        .transform(normalize_currency)
        .transform(parse_event_times, zone)
    )


def resolve_columns(purchases: DataFrame) -> DataFrame:
    """Map source columns to one string column per purchase field. Empty strings do not trigger the fallback."""
    purchases = lowercase_column_names(purchases)
    column_types = {field.name: field.dataType for field in purchases.schema}

    def cast_to_string(name: str) -> Column:
        column = (
            F.unix_seconds(name)
            if isinstance(column_types[name], TimestampType)
            else F.col(name)
        )
        return (
            column
            if isinstance(column_types[name], StringType)
            else column.cast("string")
        )

    def coalesce_existing(*names: str | None) -> Column:
        existing_columns = [
            cast_to_string(name) for name in names if name in column_types
        ]
        return (
            F.coalesce(*existing_columns)
            if existing_columns
            else F.lit(None).cast("string")
        )

    resolved = {
        name: coalesce_existing(name, fallback)
        for name, fallback in FALLBACK_COLUMNS.items()
    }
    return purchases.withColumns(resolved).drop(
        *filter(None, FALLBACK_COLUMNS.values())
    )


def clean_text_fields(purchases: DataFrame) -> DataFrame:
    """Trim the order id, postal code and cookies, and replace '' and '0' with null in all plain text fields."""
    trimmed = purchases.withColumns(
        {name: text.trim_padding(F.col(name)) for name in TRIMMED_FIELDS}
    )
    return trimmed.withColumns(
        {
            name: text.null_if_blank(F.col(name))
            for name in TRIMMED_FIELDS + PASSTHROUGH_FIELDS
        }
    )


def parse_amounts(purchases: DataFrame) -> DataFrame:
    """Parse `value` as a double. Anything other than a finite, positive decimal number becomes null."""
    value = F.col("value")
    parsed = with_columns_no_pushdown(purchases, value=text.parse_double(value))
    return parsed.withColumn(
        "value", F.when((value > 0) & (value < float("inf")), value)
    )


def normalize_currency(
    purchases: DataFrame, default: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Trim and uppercase `currency`. Nulls are filled with `default`; empty strings are preserved."""
    currency_code = text.ascii_upper(text.trim_padding(F.col("currency")))
    return purchases.withColumn("currency", F.coalesce(currency_code, F.lit(default)))


def parse_event_times(purchases: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse `event_time` into epoch seconds. Unparseable values and 0 become null."""
    event_time = F.col("event_time")
    trimmed = purchases.withColumn("event_time", times.trim_whitespace(event_time))
    parsed = with_columns_no_pushdown(
        trimmed, event_time=times.parse_event_seconds(event_time, zone)
    )
    return parsed.withColumn("event_time", F.when(event_time != 0, event_time))


def validate_emails(purchases: DataFrame) -> DataFrame:
    """Trim `email` and set invalid addresses to null. No rows are dropped."""
    return purchases.withColumn("email", identifiers.clean_email(F.col("email")))


def normalize_phones(purchases: DataFrame) -> DataFrame:
    """Normalise `phone` to '+' followed by its digits, or null if it has fewer than ten digits."""
    return purchases.withColumn("phone", identifiers.normalize_phone(F.col("phone")))


def hash_identifiers(cleaned: DataFrame) -> DataFrame:
    """Replace the email, phone and postal code of cleaned purchases with the hashes `em`, `ph` and `zp`."""
    hashes = {
        payload_key: identifiers.hash_identifier(F.col(name))
        for name, payload_key in HASHED_FIELDS.items()
    }
    return (
        normalize_phones(validate_emails(cleaned))
        .withColumns(hashes)
        .drop(*HASHED_FIELDS)
    )
