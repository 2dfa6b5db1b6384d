"""Maintain one current contact record per user, so joining contact data does not duplicate purchases."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.joins import skew_join
from touchledger.storage.folders import checkpointed
from touchledger.storage.tables import KeyedTable

CONTACT_SCHEMA = "user_id bigint, phone string, customer_identifier string, zipcode string, loaded_at timestamp_ntz"
LOCATION_SCHEMA = (
    "customer_identifier string, loaded_at timestamp_ntz, final_postal_code string"
)


class ContactTable(KeyedTable):
    """The latest account record for each user, joined with its customer's latest postal code.

    Postal codes are also stored by customer, because one may arrive before its user does.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}/contacts", CONTACT_SCHEMA, ["user_id"])
        self._locations = KeyedTable(
            spark, f"{path}/locations", LOCATION_SCHEMA, ["customer_identifier"]
        )

    def merge(self, accounts: DataFrame, locations: DataFrame) -> None:
        """Upsert one load, keeping the latest record per key so that loads can be replayed or arrive out of order."""
        existing_locations = self._locations.read(
            matching=locations.select("customer_identifier")
        )
        self._locations.upsert(
            _newest(
                [locations, existing_locations],
                "customer_identifier",
                "final_postal_code",
            )
        )

        # Matching on the customer returns every user ever linked to it; the extra matches are harmless.
        relocated_users = self.read(matching=locations.select("customer_identifier"))
        affected_users = self.read(
            matching=accounts.select("user_id").union(relocated_users.select("user_id"))
        )
        latest_accounts = checkpointed(
            _newest(
                [accounts, affected_users], "user_id", "phone", "customer_identifier"
            )
        )
        zipcodes = self._locations.read(
            matching=latest_accounts.select("customer_identifier")
        )
        zipcodes = zipcodes.select(
            "customer_identifier", F.col("final_postal_code").alias("zipcode")
        )
        self.upsert(skew_join(latest_accounts, zipcodes, "customer_identifier", "left"))


def _newest(dfs: list[DataFrame], key: str, *value_cols: str) -> DataFrame:
    """Return the latest record per key by `loaded_at`. Ties go to the greatest `value_cols`, with nulls lowest."""
    combined = reduce(
        DataFrame.unionByName, (df.select(key, "loaded_at", *value_cols) for df in dfs)
    )
    return (
        combined.groupBy(key)
        .agg(F.max(F.struct("loaded_at", *value_cols)).alias("newest"))
        .select(key, "newest.*")
    )
