"""Remove lines that repeat an earlier line of the corpus, up to a few edits.

A line that is at most ``edits`` edits away from another leaves one of its ``edits + 1`` equal
segments intact. Each distinct line is therefore indexed by its segments, together with their
number and the line's length, and looks up those substrings of its own that could be a segment of
a line as long or somewhat shorter; the length difference narrows where they may start. Lines that
meet are compared by a banded bit-parallel edit distance, many pairs at a time.

Equal lines are merged before all this. A segment that many lines share isn't expanded into all
pairs: its lines are compared with the earliest and the most common of them first. Lines which that
leaves undecided get second keys, made by undoing their first and last difference from the most
common line: two lines within two edits of each other always agree on one (``repaired_keys``), while
lines that were each changed in a place of their own do not. A parity signature of each line's characters, in which an edit can flip
two bits at most, drops pairs that can't be near before they leave the join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.word_windows import join_probes
from clinicflow.sources.snapshot import materialize

MIN_CHARACTERS = 40
EDITS = 2
CROWDED = 64


def segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """``hash``, ``key`` and ``offered`` of each substring that may be a segment of a near line.

    A line offers its own segments. For a line that is ``shorter`` by some characters, edits before
    the segment and after it share the allowance, so segment i starts within i places of its own
    start, and within edits - i of it shifted by that difference.
    """
    places = [(d, i, shift) for d in range(edits + 1) for i in range(edits + 1)
              for shift in range(max(-i, d - (edits - i)), min(i, d + (edits - i)) + 1)]
    # Four bytes for each character, so that cutting a segment out needs no search for its start.
    coded = lines.select("hash", F.encode("line_text", "UTF-32").alias("coded")).select("hash", "coded", F.inline(F.array(*(
        F.struct(F.lit(d).alias("shorter"), F.lit(i).alias("segment"), F.lit(shift).alias("shift")) for d, i, shift in places))))
    length = F.length("coded") / 4 - F.col("shorter")
    start, end = (F.floor(length * (F.col("segment") + k) / (edits + 1)).cast("int") for k in (0, 1))
    found = F.substring("coded", (start + F.col("shift")) * 4 + 1, (end - start) * 4)
    return coded.select("hash", F.xxhash64(length, "segment", found).alias("key"),
                        F.expr("shorter = 0 AND shift = 0").alias("offered"))


def parity_signatures(lines: pd.Series) -> pd.Series:
    """64 bits per line: whether each class of characters occurs an odd number of times."""
    odd = np.zeros((len(lines), 64), dtype=np.uint8)
    for row, line in zip(odd, lines):
        row[:] = np.bincount(np.frombuffer(line.encode("utf-32-le", "replace"), dtype="<u4") & 63, minlength=64) & 1
    return pd.Series(np.packbits(odd, axis=1).view("<i8").ravel())


def edit_distances(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """Edit distance of each pair, or ``edits + 1`` if it is larger.

    Row by row along a, an integer per pair and allowance holds the diagonals of the band that can
    be reached: bit ``edits + d`` stands for having read d more characters of b than of a. All
    diagonals of a pair move in one operation, and all pairs in one array.
    """
    result = np.full(len(a), edits + 1)
    width = 2 * edits + 1
    order = np.argsort([len(x) for x in a], kind="stable")
    block: list[int] = []
    for i in [*order.tolist(), None]:
        if block and (i is None or (len(block) + 1) * (len(a[i]) + width) > 4_000_000):
            result[block] = _distances([a[k] for k in block], [b[k] for k in block], edits)
            block = []
        if i is not None:
            block.append(i)
    return result


def _distances(a: list[str], b: list[str], edits: int) -> np.ndarray:
    longest, width = max(map(len, a)), 2 * edits + 1

    def matrix(texts: list[str], before: int, columns: int, fill: int) -> np.ndarray:
        out = np.full((len(texts), columns), fill, dtype=np.uint32)
        for row, text in zip(out, texts):
            codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")[: columns - before]
            row[before:before + len(codes)] = codes
        return out.T.copy()

    left, right = matrix(a, 0, longest, 0xFFFFFFFF), matrix(b, edits, longest + width, 0xFFFFFFFE)
    sizes, gaps = np.array([len(x) for x in a]), np.array([len(y) - len(x) for x, y in zip(a, b)])
    result = np.full(len(a), edits + 1)
    alive = np.flatnonzero(np.abs(gaps) <= edits)
    band = (1 << width) - 1
    reach = np.zeros((edits + 1, len(alive)), dtype=np.int64)
    reach[0] = 1 << edits
    for e in range(1, edits + 1):
        reach[e] = (reach[e - 1] | reach[e - 1] << 1) & band
    for i in range(longest + 1):
        ended = sizes[alive] == i
        if ended.any():
            rows = alive[ended]
            for e in range(edits, -1, -1):
                result[rows[reach[e][ended] >> (edits + gaps[rows]) & 1 == 1]] = e
        going = ~ended & (reach[edits] != 0) if i % 16 == 0 or ended.any() else None
        if going is not None and not going.all():
            alive, reach = alive[going], reach[:, going]
        if not len(alive) or i == longest:
            break
        here = left[i][alive]
        same = np.zeros(len(alive), dtype=np.int64)
        for d in range(width):
            same |= (right[i + d][alive] == here).astype(np.int64) << d
        before = reach.copy()
        reach[0] = before[0] & same
        for e in range(1, edits + 1):  # equal, replaced, left out of b, or added in b
            reach[e] = (before[e] & same | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & band
    return result


def common_start(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` have in common before they first differ."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def one_step(line: str, model: str, at: int) -> set[str]:
    """``line``, and what it may become by one edit at its first difference from ``model``, which is ``at``.

    The edit follows the model, or leaves the character open.
    """
    before, after, wanted = line[:at], line[at + 1:], model[at:at + 1]
    return {line, before + after, before + wanted + after, before + wanted + line[at:], before + "\0" + after}


def repaired_keys(line: str, model: str) -> set[int]:
    """Keys of which two lines within two edits share at least one, whatever the model line.

    Where two lines differ first, one of them mostly agrees with the model, so the other comes to
    agree with it by an edit that the model tells; the same holds from the end. Two edits are used
    up by that. Lines that leave the model at the same place and in the same way share a key for it.
    """
    from xxhash import xxh64_intdigest

    at, at_end = common_start(line, model), common_start(line[::-1], model[::-1])
    found = {both[::-1] for one in one_step(line, model, at) for both in one_step(one[::-1], model[::-1], at_end)}
    found |= {line[:at] + line[at + 2:], line[:at] + model[at:at + 2] + line[at:]}
    found |= {f"\0first {at} {line[at:at + 1]}", f"\0last {at_end} {line[::-1][at_end:at_end + 1]}"}
    return {xxh64_intdigest(text.encode("utf-8", "replace")) >> 1 for text in found}


def near_pairs(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Those of the (late, early) pairs of line hashes whose lines are within ``edits`` edits."""
    def within(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(edit_distances(a.tolist(), b.tolist(), edits) <= edits)

    return (pairs.distinct().join(texts.toDF("late", "late_text"), "late").join(texts.toDF("early", "early_text"), "early")
            .where(F.pandas_udf(within, "boolean")("late_text", "early_text")).select("late", "early"))


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``hash`` of each distinct line for which a different but near line stands earlier."""
    distinct = lines.groupBy("hash").agg(F.first("line_text").alias("line_text"))
    by_key = Window.partitionBy("key")
    shared = materialize(segment_keys(distinct, edits).withColumns({
        "offers": F.count_if("offered").over(by_key), "low": F.min("hash").over(by_key),
        "high": F.max("hash").over(by_key)}).where("offers > 0 AND low <> high").drop("low", "high"))
    known = join_probes(lines, shared.select("hash").distinct(), "hash").groupBy("hash").agg(
        F.min("place").alias("place"), F.count("*").alias("times"), F.first("line_text").alias("line_text"))
    known = materialize(known.withColumn("signature", F.pandas_udf(parity_signatures, "long")("line_text")))
    texts = known.select("hash", "line_text")
    met = materialize(shared.join(known.drop("line_text"), "hash"))

    def meet(seeks: DataFrame, offers: DataFrame) -> DataFrame:
        s, o = seeks.alias("s"), offers.alias("o")
        may_be_near = F.bit_count(F.col("s.signature").bitwiseXOR(F.col("o.signature"))) <= 2 * edits
        later = F.col("s.place") > F.col("o.place")
        return s.join(o, (F.col("s.key") == F.col("o.key")) & (F.col("s.hash") != F.col("o.hash")) & may_be_near).select(
            F.when(later, F.col("s.hash")).otherwise(F.col("o.hash")).alias("late"),
            F.when(later, F.col("o.hash")).otherwise(F.col("s.hash")).alias("early"))

    few, crowd = met.where(F.col("offers") <= CROWDED), met.where(F.col("offers") > CROWDED)
    line = F.struct("place", "hash", "signature")
    leaders = materialize(crowd.where("offered").groupBy("key").agg(
        F.min(line).alias("earliest"), F.max_by(line, F.struct("times", "hash")).alias("model")))
    near = materialize(near_pairs(meet(few, few.where("offered")).union(
        meet(crowd, leaders.select("key", F.inline(F.array("earliest", "model"))))), texts, edits).select(
            F.col("late").alias("hash")).distinct())
    if crowd.isEmpty():
        return near
    if edits <= 2:
        repair = F.pandas_udf(lambda lines, models: pd.Series([list(repaired_keys(*pair)) for pair in zip(lines, models)]), "array<long>")
        models = leaders.select("key", F.col("model.hash").alias("model"))
        crowd = materialize(
            crowd.groupBy("key", "hash", "place", "signature").agg(F.max("offered").alias("offered")).join(models, "key")
            .join(texts, "hash").join(texts.toDF("model", "model_text"), "model")
            .select("key", "hash", "place", "signature", "offered", F.explode(repair("line_text", "model_text")).alias("repaired"))
            .withColumn("key", F.xxhash64("key", "repaired")).drop("repaired"))
    # Two lines that are both decided needn't meet; so each side leaves out most of a dense group.
    open_crowd, closed_crowd = crowd.join(near, "hash", "left_anti"), crowd.join(near, "hash", "left_semi")
    rest = meet(open_crowd, crowd.where("offered")).union(meet(closed_crowd, open_crowd.where("offered")))
    return near.union(near_pairs(rest, texts, edits).select("late")).distinct()


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_characters: int = MIN_CHARACTERS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of each line for which an equal or near line stands earlier.

    Lines are parted by newlines and ordered by document id, then position. Near means at most
    ``edits`` characters inserted, deleted or replaced; lines of fewer than ``min_characters``
    characters must be equal. Lines without a letter or digit are layout and left alone. Null texts have no lines. Rows that share an id are one document,
    so a line is no repeat of an equal one at the same position in another of them; those with a
    null id come first.
    """
    lines = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("line", "line_text"))
             .where(F.col("line_text").rlike(r"[\p{L}\p{N}]"))
             .select(F.xxhash64("line_text").alias("hash"), F.struct("doc_id", "line").alias("place"), "line_text"))
    near = near_lines(lines.where(F.length("line_text") >= min_characters), edits).withColumn("near", F.lit(True))
    places = materialize(lines.select("hash", "place"))
    first = places.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("times")).join(near, "hash", "left")
    return places.join(first.where("near OR times > 1"), "hash").where("near OR place > first").select("place.*").distinct()


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, min_characters: int = MIN_CHARACTERS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; all rows and columns stay.

    A document whose lines all repeat earlier ones keeps its row with an empty text.
    """
    repeats = (repeated_lines(docs, edits, min_characters, id_col, text_col)
               .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("_repeated")))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_repeated", i)), "\n")
    return (docs.join(repeats, F.col(id_col).eqNullSafe(F.col("_of")), "left")
            .withColumn(text_col, F.when(F.col("_repeated").isNull(), F.col(text_col)).otherwise(kept))
            .drop("_of", "_repeated").select(docs.columns))
