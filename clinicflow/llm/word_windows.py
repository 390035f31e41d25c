"""Hashed word positions of long texts, for joins on short runs of words.

Texts are taken apart inside the JVM: each word is hashed once, and windows over several words
hash those hashes, so no window's text is ever built. Positions are generated in the scan's own
stage and meet a small probe table there; only matches go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.snapshot import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_ROWS = 2_000_000
MOST_PASSES = 4


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key that tells rows apart which share an id or have none, as long as their texts differ."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and non-ASCII characters; null gives none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_positions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id, ``hashes`` of all the text's words, and ``at``, each position in turn."""
    hashed = docs.select(id_col, F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)).alias("hashes"))
    places = F.slice(F.sequence(F.lit(0), F.size("hashes")), F.lit(1), F.size("hashes"))
    return hashed.select(id_col, "hashes", F.explode(places).alias("at"))


def window_hash(hashes: Column, at: Column, offsets: tuple[int, ...]) -> Column:
    """One hash of the words at these offsets from ``at``; null where the text ends before the last."""
    picked = F.xxhash64(F.lit(str(offsets)), *(F.get(hashes, at + o) for o in offsets))
    return F.when(at + offsets[-1] < F.size(hashes), picked)


def join_probes(positions: DataFrame, probes: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inner join on ``key`` that doesn't shuffle the positions unless there are very many probes.

    The probes are counted and broadcast in blocks of at most about ``block_rows`` rows, each by a
    pass of its own over the positions. Where that would take more than a few passes, both sides
    are shuffled instead.
    """
    probes = materialize(probes)
    blocks = -(-probes.count() // block_rows) or 1
    if blocks > MOST_PASSES:
        return positions.join(probes, key)
    parts = [positions.join(F.broadcast(probes.where(F.pmod(key, F.lit(blocks)) == b) if blocks > 1 else probes), key)
             for b in range(blocks)]
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.union(part)
    return joined


def left_join_checked(rows: DataFrame, extras: DataFrame, key: str, most_rows: int = BLOCK_ROWS) -> DataFrame:
    """Left join that keeps long ``rows`` where they are if there are few ``extras``, and shuffles both otherwise."""
    extras = materialize(extras)
    return rows.join(F.broadcast(extras) if extras.count() <= most_rows else extras, key, "left")
