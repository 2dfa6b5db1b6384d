"""SparkSession builder with recommended settings. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These only take effect if set before the JVM starts. Repeated loads and micro-batches generate the same
# code, so a larger codegen cache avoids recompiling it.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
QUERY_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` overrides all defaults; spark-submit config overrides `QUERY_SETTINGS`."""
    builder = SparkSession.builder.appName("touchledger").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for name, value in QUERY_SETTINGS.items():
        if not existing_conf.contains(name):
            spark.conf.set(name, value)
    return spark
