"""Recommended session settings for the clinic jobs.

Adaptive execution re-plans joins from measured sizes (broadcasting only
small sides), splits skewed shuffle partitions and coalesces small ones; the
session time zone only affects the streaming watermark, and UTC keeps it
independent of the machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def session(app_name: str = "clinicflow", **overrides: str) -> SparkSession:
    """A session with the recommended settings (and any overrides), created or reused."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
