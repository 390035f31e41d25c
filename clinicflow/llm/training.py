"""Bounded, repeatable samples of labelled rows for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 1 << 62  # fine enough that no class, however large, is left without a share


def held_out(id_col: str) -> Column:
    """True for the quarter of ids that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class at most, chosen by a hash of the id.

    The classes are counted first, so the sample's size doesn't grow with the table. Rows without
    a class are left out. There are as many counts as classes; they are few.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(class_col).isNotNull()).groupBy(class_col).count().collect()}
    chosen = F.lit(False)
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(SHARES))
    for value, count in counts.items():
        chosen |= (F.col(class_col) == F.lit(value)) & (draw < int(SHARES * min(1.0, per_class / count)))
    return rows.where(chosen)
