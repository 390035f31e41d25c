"""Deterministic new keys without a global sort into one partition.

New invoices and claims are numbered "largest existing id plus rank". A plain
``row_number()`` over an unpartitioned window would move every row to one
task; instead rows are split into id buckets, bucket sizes are counted (one
small row per bucket), and each row's rank is its bucket's offset plus its
position inside the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TASK_ROWS = 250_000


def with_rank(df: DataFrame, order_col: str, out: str = "rank", bucket_bits: int = 20) -> DataFrame:
    """Add ``out`` = 1..n in ascending ``order_col`` (unique and not null).

    Only the key column is numbered: keys are numbered inside their id
    bucket, bucket sizes are read off those numbers, and each key's rank is
    its bucket's offset plus its position. The ranks are joined back on the
    key, so wide rows are never funnelled through the numbering window.
    """
    numbered = (df.select(order_col)
                .withColumn("_bucket", F.shiftright(F.col(order_col), bucket_bits))
                .withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))))
    sizes = numbered.groupBy("_bucket").agg(F.max("_pos").alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    ranks = numbered.join(offsets, "_bucket").select(order_col, (F.col("_offset") + F.col("_pos")).alias(out))
    return df.join(ranks, order_col)


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` into as many tasks as its size asks for.

    Left to itself, adaptive execution merges narrow rows until a task holds many millions of them,
    and a chain of joins on one key sorts them all at once. Joins on ``key`` keep this number of tasks.
    """
    return df.repartition(-(-df.count() // TASK_ROWS) or 1, key)


def max_key(df: DataFrame, col: str = "id") -> Column:
    """Largest existing key as a scalar subquery (0 for an empty table)."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()
