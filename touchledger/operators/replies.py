"""Parse and classify the ad platform's raw response (`status`, `body`, `transport_error`) to each batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions import json_values
from touchledger.operators.columns import with_columns_no_pushdown

SENT = "sent"
FAILED = "failed"
MIN_HTTP_ERROR_STATUS = 400


def was_sent() -> Column:
    return F.col("outcome") == SENT


def count_events_where(condition: Column) -> Column:
    """Return an aggregate expression that sums `n_events` over the batches matching `condition`."""
    return F.coalesce(F.sum(F.when(condition, F.col("n_events"))), F.lit(0))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `outcome`, `failure_kind`, `error_code` and `error_message`.

    A failure applies to the whole batch and is a `transport` error, an `http` error status, or an `api` error
    in the body, which can occur even with status 200. An empty or non-JSON body is not a failure.
    """
    parsed_df = with_columns_no_pushdown(responses, _error=_extract_body_field("error"))
    error = F.col("_error")
    failure_kind = (
        F.when(
            F.col("transport_error").isNotNull() | F.col("status").isNull(), "transport"
        )
        .when(F.col("status") >= MIN_HTTP_ERROR_STATUS, "http")
        .when(error.isNotNull(), "api")
    )
    return parsed_df.withColumns(
        {
            "outcome": F.when(failure_kind.isNull(), SENT).otherwise(FAILED),
            "failure_kind": failure_kind,
            "error_code": json_values.as_integer(json_values.get_member(error, "code")),
            "error_message": json_values.as_string(
                json_values.get_member(error, "message")
            ),
        }
    ).drop("_error")


def error_text() -> Column:
    """Return the response body's `error` field if it is a plain string."""
    return json_values.as_string(_extract_body_field("error"))


def with_warnings(classified_df: DataFrame) -> DataFrame:
    """Add `warnings`, a non-null array of the (`message_no`, `message`) warnings returned for an accepted batch."""

    def parse_warning(entry: Column, index: Column) -> Column:
        level, message = (
            json_values.as_string(json_values.get_member(entry, key))
            for key in ("type", "message")
        )
        return F.when(
            level == "warning",
            F.struct((index + 1).alias("message_no"), message.alias("message")),
        )

    messages = F.when(
        was_sent(),
        json_values.elements(_extract_body_field("messages", mentioning="warning")),
    )
    parsed_df = with_columns_no_pushdown(
        classified_df, warnings=F.transform(messages, parse_warning)
    )
    return parsed_df.withColumn(
        "warnings", F.coalesce(F.array_compact("warnings"), F.array())
    )


def explode_warnings(classified_df: DataFrame) -> DataFrame:
    """Return one row per warning on an accepted batch. `message_no` is its 1-based index in the body's `messages`."""
    return with_warnings(classified_df).select(
        *classified_df.columns, F.inline("warnings")
    )


def aggregate_order_outcomes(classified_df: DataFrame) -> DataFrame:
    """Aggregate `attempts`, `accepted`, `first_accepted_at` and `last_batch` per `namespace` and `order_id`."""
    exploded_df = classified_df.withColumn(
        "order_id", F.explode(F.array_distinct("order_ids"))
    )
    return (
        exploded_df.filter("order_id is not null")
        .groupBy("namespace", "order_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(was_sent()).alias("accepted"),
            F.min(F.when(was_sent(), F.col("sent_at"))).alias("first_accepted_at"),
            F.max(F.struct("sent_at", "batch_id")).alias("last_batch"),
        )
    )


def _extract_body_field(key: str, mentioning: str | None = None) -> Column:
    """Extract a top-level field from the JSON body.

    Only bodies that contain `mentioning` (default: `key`), or a Unicode escape that could encode it, are parsed.
    """
    body = F.col("body")
    may_match = body.contains(mentioning or key) | body.contains("\\u")
    return F.when(may_match, json_values.get_member(json_values.node(body), key))
