"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A single feature table generates more classes than Spark's codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(app_name: str = "tapcast") -> SparkSession:
    """Return the active session or create one. Master, memory and partition settings are left to `spark-submit`."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONFIG)
        .getOrCreate()
    )
