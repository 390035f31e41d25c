"""Groups of records that are linked through shared keys, directly or by way of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.snapshot import materialize


def linked_groups(pairs: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest linked id) for ``pairs`` of id and key, both long and not null.

    Each step takes the smallest group seen through any shared key, then that group's own group, so
    even long chains end after few steps. Minima are pre-aggregated, so a key may be as common as it likes.
    """
    pairs = materialize(pairs.distinct())
    groups, before = materialize(pairs.select("id", F.col("id").alias("group")).distinct()), None
    while (now := groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]) != before:
        lowest = pairs.join(groups, "id").groupBy("key").agg(F.min("group").alias("low"))
        seen = pairs.join(lowest, "key").groupBy("id").agg(F.min("low").alias("low"))
        onward = groups.select(F.col("id").alias("low"), F.col("group").alias("next"))
        groups = materialize(seen.join(onward, "low").select("id", F.col("next").alias("group")))
        before = now
    return groups
