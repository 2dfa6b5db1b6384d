"""Identity resolution: link related accounts and stitch signed-out sessions to users."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.identifiers import normalize_phone, clean_email
from touchledger.functions.text import ascii_lower
from touchledger.operators import touches
from touchledger.operators.attribution import get_all_ad_sessions, credit
from touchledger.operators.components import connected_components, build_edges_by_key
from touchledger.operators.hot_keys import HotKeys
from touchledger.operators.joins import skew_join
from touchledger.operators.payments import PLATFORM, get_distinct_valid_payments
from touchledger.operators.timeline import (
    Timeline,
    along,
    running_max,
    next_non_null,
    running,
)
from touchledger.sources.warehouse import Warehouse
from touchledger.storage.folders import checkpointed

PLACEHOLDER_PHONE = r"\A\+?(\d)\1*+\z"


def build_identity_clusters(warehouse: Warehouse) -> DataFrame:
    """Assign each user to a cluster of accounts transitively linked by shared emails, phones and browsers."""

    def get_user_keys(table: str, identifier: Column) -> DataFrame:
        key = F.concat(F.lit(f"{table}:"), identifier)
        return warehouse[table].select(key.alias("key"), F.col("user_id").alias("node"))

    phone = normalize_phone(F.col("phone"))
    sources = [
        get_user_keys("payments", ascii_lower(clean_email(F.col("email")))),
        get_user_keys("dim_users", F.when(~phone.rlike(PLACEHOLDER_PHONE), phone)),
        get_user_keys("session_starts", F.nullif("guest_id", F.lit(""))),
    ]
    user_keys = checkpointed(
        reduce(DataFrame.unionByName, sources).filter("node is not null").distinct()
    )
    return (
        user_keys.select("node")
        .distinct()
        .join(connected_components(build_edges_by_key(user_keys)), "node", "left")
        .select(
            F.col("node").alias("user_id"),
            F.coalesce("component", "node").alias("cluster_id"),
            F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
        )
    )


def attribute_across_accounts(
    warehouse: Warehouse, platform: str = PLATFORM
) -> DataFrame:
    """Attribute each payment using all ad sessions in its user's cluster, and report the change from the baseline."""
    clusters = checkpointed(
        build_identity_clusters(warehouse).select("user_id", "cluster_id")
    )
    payments = skew_join(
        _baseline_attribution(warehouse, platform), clusters, "user_id"
    )
    ad_sessions = skew_join(
        get_all_ad_sessions(warehouse), clusters, "user_id"
    ).withColumnRenamed("user_id", "touch_user_id")
    columns = [
        "payment_id",
        "user_id",
        "cluster_id",
        "root_session_id",
        "ad_attribution_id",
        "touch_user_id",
    ]
    return touches.join_touch_asof(payments, ad_sessions, owner="cluster_id").select(
        *columns, _attribution_change()
    )


def attribute_with_stitched_sessions(
    warehouse: Warehouse, platform: str = PLATFORM
) -> DataFrame:
    """Attribute each payment with stitched guest sessions included, and report the change from the baseline."""
    sessions = warehouse["session_starts"]
    guest_sessions = stitch_guest_sessions(sessions).withColumnRenamed(
        "stitched_user_id", "user_id"
    )
    all_sessions = sessions.filter("user_id is not null").unionByName(
        guest_sessions, allowMissingColumns=True
    )
    ad_sessions = touches.get_ad_sessions(all_sessions, warehouse["interaction_logs"])
    attributed = touches.join_touch_asof(
        _baseline_attribution(warehouse, platform), ad_sessions
    )
    return attributed.select(
        "payment_id",
        "user_id",
        "root_session_id",
        "ad_attribution_id",
        _attribution_change(),
    )


def stitch_guest_sessions(sessions: DataFrame) -> DataFrame:
    """Assign each signed-out session to the next user to sign in on its browser, falling back to the previous one."""
    is_signed_out = F.col("user_id").isNull()
    is_stitchable = F.col("created_at_pt").isNotNull() & (
        F.col("guest_id") != ""
    ).eqNullSafe(True)
    hot_keys = HotKeys.find("guest_id", sessions.filter(is_stitchable))
    columns = ["root_session_id", "guest_id", "ad_attribution_id", "created_at_pt"]
    sessions = sessions.select(*columns, "user_id").distinct()
    sign_in = F.struct(
        F.col("user_id").alias("stitched_user_id"),
        F.col("root_session_id").alias("via_session_id"),
    )
    # Invert the session id so that the max picks the lowest id among sign-ins with the same timestamp.
    ranked_sign_in = F.struct(
        "created_at_pt", F.bitwise_not("root_session_id"), sign_in.alias("sign_in")
    )
    add_adjacent_sign_ins = partial(
        running,
        keep=is_signed_out,
        next=next_non_null(F.when(~is_signed_out, sign_in)),
        previous=running_max(F.when(~is_signed_out, ranked_sign_in)),
    )
    timeline = Timeline(["guest_id"], "created_at_pt", ["signed_in", "root_session_id"])
    stitched = along(
        sessions.filter(is_stitchable).withColumn("signed_in", ~is_signed_out),
        timeline,
        hot_keys,
        add_adjacent_sign_ins,
    )
    basis = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in ("next", "previous")),
        F.lit("none"),
    )
    return (
        stitched.unionByName(
            sessions.filter(is_signed_out & ~is_stitchable), allowMissingColumns=True
        )
        .withColumn("found", F.coalesce("next", "previous.sign_in"))
        .select(*columns, "found.*", basis.alias("basis"))
    )


def _baseline_attribution(warehouse: Warehouse, platform: str) -> DataFrame:
    payments = get_distinct_valid_payments(warehouse["payments"], platform).select(
        "payment_id", "user_id", "payment_date"
    )
    return credit(warehouse, payments).select(
        *payments.columns, F.col("ad_attribution_id").alias("own_ad")
    )


def _attribution_change() -> Column:
    """Classify how the ad attributed from the extended timeline differs from the baseline `own_ad`."""
    return (
        F.when(F.col("ad_attribution_id").isNull(), "none")
        .when(F.col("own_ad").isNull(), "gained")
        .when(F.col("own_ad") == F.col("ad_attribution_id"), "same")
        .otherwise("moved")
        .alias("effect")
    )
