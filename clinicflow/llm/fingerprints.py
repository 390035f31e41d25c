"""SimHash near-duplicates, found through distances to reference fingerprints.

Every document becomes a 64-bit fingerprint of its word shingles. A table holds each distinct
fingerprint's Hamming distances to a set of reference fingerprints (pivots). By the triangle
inequality, two fingerprints within ``max_bits`` of each other have nearly the same distance to
every pivot, so any pair with one coordinate further apart is discarded unseen.

The pivots also say which rows to compare at all. They come in one group per block of bits; a
group's pivots differ from the common base pivot only inside their block, so the group's
distances, taken relative to the base, depend on that block alone. Two fingerprints that differ
in at most ``max_bits`` places leave the other blocks untouched and agree exactly on the relative
distances of those groups: an equi-join on them finds every pair. Survivors of the coordinate
test are verified bit by bit.

A cell that many fingerprints share (thousands of near copies) isn't joined with itself. There,
two fingerprints within two bits of each other have a common neighbour one bit away from both, so
each member is listed under its neighbours and linked to the smallest member listed there: the
links grow in proportion to the members and no component is lost.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.components import components
from clinicflow.sources.snapshot import materialize

BLOCKS = 4
PIVOTS_PER_BLOCK = 12
CROWDED = 64


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit majority of the shingles' XXH64 hashes (seed 42), as a signed integer."""
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - k] + 1)).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[k - 1:].tolist())])
    octets = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    seen = np.bincount((octets + OFFSETS).ravel(), minlength=2048).reshape(8, 256) @ OCTET_BITS
    return int.from_bytes(np.packbits(2 * seen.ravel() > len(octets)).tobytes(), "big", signed=True)


OFFSETS = np.arange(8, dtype=np.int64) * 256
OCTET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprints(texts: pd.Series, shingle_words: int = 3) -> pd.Series:
    return pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")


def pivots() -> list[list[int]]:
    """Per block of bits, differences from the base pivot: random halves of the block."""
    rng, width = np.random.default_rng(11), 64 // BLOCKS
    groups = []
    for block in range(BLOCKS):
        picks = [sum(1 << int(b) for b in rng.permutation(width)[: width // 2]) for _ in range(PIVOTS_PER_BLOCK)]
        groups.append([to_signed(p << block * width) for p in picks])
    return groups


def to_signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` values within ``max_bits`` (at most 2) bits.

    Every link is true. In crowded cells not every near pair has its own link, but each is
    connected through others, so the components are those of all pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("four blocks of bits find differences of at most two bits")
    base = F.lit(to_signed(0x9E3779B97F4A7C15))
    groups = pivots()
    table = prints.select("fp", distance(F.col("fp"), base).alias("d0"), *(
        distance(F.col("fp"), base.bitwiseXOR(F.lit(p))).alias(f"d{g}_{i}")
        for g, group in enumerate(groups) for i, p in enumerate(group)))

    def cell(kept: tuple[int, ...]) -> Column:
        return F.xxhash64(F.lit(str(kept)), *(
            F.col(f"d{g}_{i}") - F.col("d0") for g in kept for i in range(PIVOTS_PER_BLOCK)))

    cells = table.select("fp", F.explode(F.array(*map(cell, combinations(range(BLOCKS), BLOCKS - 2)))).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(cells.join(sizes, "cell"))

    few = shared.where(F.col("members") <= CROWDED)
    a, b = F.col("x.fp"), F.col("y.fp")

    def coordinate_gap(pivot: Column) -> Column:
        return F.abs(distance(a, pivot) - distance(b, pivot))

    every_pivot = [base, *(base.bitwiseXOR(F.lit(p)) for group in groups for p in group)]
    may_be_near = reduce(lambda x, y: x & y, (coordinate_gap(p) <= max_bits for p in every_pivot))
    pairs = (few.alias("x").join(few.alias("y"), (F.col("x.cell") == F.col("y.cell")) & (a < b) & may_be_near
                                 & (distance(a, b) <= max_bits)).select(a.alias("a"), b.alias("b")))

    crowded = shared.where(F.col("members") > CROWDED).select("fp").distinct()
    if max_bits == 0:
        return pairs
    # Members up to one bit from a common neighbour are within two bits; for one bit, the neighbour is a member.
    neighbours = crowded.select("fp", F.explode(F.array(F.lit(0), *(F.lit(to_signed(1 << i)) for i in range(64)))).alias("flip"))
    listed = neighbours.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"))
    smallest = listed.groupBy("near").agg(F.min("fp").alias("a"))
    if max_bits == 1:
        stars = crowded.select(F.col("fp").alias("near"), F.col("fp").alias("a")).join(listed, "near").select(
            "a", F.col("fp").alias("b"))
    else:
        stars = listed.join(smallest, "near").select("a", F.col("fp").alias("b"))
    return pairs.union(stars.where("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``fingerprint`` (long) and ``component_id``, the smallest id it is linked to.

    Links join fingerprints that differ in at most ``max_bits`` bits. Texts without a word,
    null ones included, have fingerprint zero and are linked like any other. Repeated rows each
    give a row. A component in which every id is null has a null component_id.
    """
    of_text = F.pandas_udf(lambda t: fingerprints(t, shingle_words), "long")
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), of_text(text_col).alias("fp")))
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("low")))
    links = near_fingerprints(prints.select("fp"), max_bits)
    roots = components(links)
    grouped = prints.join(roots, prints.fp == roots.node, "left").select("fp", "low", F.coalesce("root", "fp").alias("root"))
    # Only few fingerprints have links, so a component's smallest id is found among those alone.
    named = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    classes = grouped.join(named, "root").select("fp", "component_id")
    return rows.join(classes, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
