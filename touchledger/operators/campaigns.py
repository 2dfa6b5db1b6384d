"""Extract campaign tags from the JSON query parameters in request logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.json_values import unwrap_object, parse_wrapped_variant
from touchledger.operators.columns import with_columns_no_pushdown

# Query parameters that describe an ad click.
CAMPAIGN_TAGS = (
    "fbclid",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "ad_id",
    "ad_channel",
)
# Tags that can identify the ad, most specific first.
AD_TAGS = ("ad_id", "utm_content", "utm_campaign")


def parse_link_parameters(logs: DataFrame, schema: str) -> DataFrame:
    """Parse `query_parameters` into a `parameters` struct or map column. Malformed JSON yields null."""
    wrapped = logs.withColumn(
        "parameters", parse_wrapped_variant(F.col("query_parameters"))
    )
    return with_columns_no_pushdown(
        wrapped, parameters=unwrap_object(F.col("parameters"), schema)
    )


def extract_campaign_params(
    logs: DataFrame, tags: Sequence[str] = CAMPAIGN_TAGS
) -> DataFrame:
    """Replace `query_parameters` with a `parsed` flag and one string column per tag. Keys are case-sensitive."""
    parsed = parse_link_parameters(
        logs, "struct<" + ",".join(f"{tag}:string" for tag in tags) + ">"
    )
    columns = {"parsed": F.col("parameters").isNotNull()} | {
        tag: _extract_tag_text(tag) for tag in tags
    }
    return parsed.withColumns(columns).drop("query_parameters", "parameters")


def derive_attribution_id(tagged: DataFrame) -> DataFrame:
    """Add `derived_attribution_id` from the first non-null ad tag. An empty string counts as a value."""
    return tagged.withColumn("derived_attribution_id", F.coalesce(*AD_TAGS))


def may_have_tag(tag: str) -> Column:
    """Prefilter for `tag` without parsing. No false negatives: a JSON key appears verbatim or contains an escape."""
    parameters = F.col("query_parameters")
    return parameters.contains(tag) | parameters.contains("\\")


def with_landing_tags(
    df: DataFrame,
    logs: DataFrame,
    tags: Sequence[str],
    columns: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Add `tags` and raw `columns` from the landing request of each row's `root_session_id`.

    Call this last so that timelines shuffle only ids and only matched requests are parsed. Null session ids are
    salted with a hash of the first column to avoid skew on the null join key.
    """
    landings = logs.select(
        F.col("id").alias("_landing_id"), *columns, "query_parameters"
    )
    if not columns:
        landings = landings.filter(F.col("query_parameters").contains(":"))
    session_id = F.col("root_session_id")
    join_key = F.coalesce(
        session_id,
        F.hash(df.columns[0]).try_cast(df.schema["root_session_id"].dataType),
    )
    joined = df.join(
        landings, (join_key == F.col("_landing_id")) & session_id.isNotNull(), how
    )
    return extract_campaign_params(joined, tags).select(*df.columns, *columns, *tags)


def _extract_tag_text(tag: str) -> Column:
    """Extract a tag, re-reading values like 1.0E45 from the JSON: variants store integers over 38 digits as doubles."""
    parsed_value = F.col(f"parameters.{tag}")
    raw_value = F.get_json_object("query_parameters", f"$.{tag}")
    return F.when(
        parsed_value.contains(".") & parsed_value.contains("E"), raw_value
    ).otherwise(parsed_value)
