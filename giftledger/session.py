"""Session settings suited to these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew
# splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "giftledger",
                  extra: dict | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``extra``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
