"""Clean and parse loosely formatted strings and numbers from purchase feeds."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field: space, tab, line feed, carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"
# Placeholders that feeds use for missing values.
BLANKS = ("", "0")
# A decimal number with optional sign, fraction, exponent and surrounding whitespace.
DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def trim_padding(text: Column) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def null_if_blank(text: Column) -> Column:
    """Replace '' and '0' with null."""
    return F.when(~text.isin(*BLANKS), text)


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def parse_double(text: Column) -> Column:
    """Parse `text` as a double, or return null. A plain cast would also accept 'NaN', 'Infinity' and '1d'."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
