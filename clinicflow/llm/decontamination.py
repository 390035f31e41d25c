"""Find benchmark passages in training documents, even with words replaced.

Spaced seeds hash five words of a short window and ignore the others, so a seed still matches
when an ignored word was replaced. The two masks here find every 15-word stretch in which at most
three words differ. Shorter items are compared whole and have shorter masks by their length: cut
into one part more than words may differ, one part stays as it was. Seeds of the benchmark items meet those of all documents in one join; each
hit fixes how document and item line up, and the words around it are then compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.word_windows import join_probes, window_hash, word_positions, words

MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))


def short_mask(item_words: int, similarity: float) -> tuple[int, ...]:
    """The words of one part of a short item."""
    may_differ = item_words - math.ceil(similarity * item_words - 1e-9)
    return tuple(range(item_words // (may_differ + 1)))


def seeds(positions: DataFrame, masks: dict[tuple[int, ...], Column], *keep: str | Column) -> DataFrame:
    """A seed per position and mask; each mask has a condition for the texts that it is for."""
    found = F.array(*(F.when(where, window_hash(F.col("hashes"), F.col("at"), mask)) for mask, where in masks.items()))
    return positions.select(*keep, F.explode(found).alias("seed")).where("seed IS NOT NULL")


def longest_match(same: Column, window: Column) -> Column:
    """The most matching words in any ``window`` consecutive places of a 0/1 array."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(same) - window + 1, F.lit(1)))
    return F.array_max(F.transform(
        starts, lambda s: F.aggregate(F.slice(same, s, window), F.lit(0), lambda total, x: total + x)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 15, similarity: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per benchmark passage in a document.

    A passage is a stretch of ``window`` words (the whole item, if it is shorter) of which at
    least ``similarity`` equal the item's words at the same distance. Case and punctuation don't
    count. Columns: doc_id, item_id, doc_word (where the item begins in the document, negative
    if its start is cut off), same_words and item_words.

    Items of fewer than five words are found word for word. Null and empty texts have no passages.
    Repeated rows give one result; rows without an id share one.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
    placed = word_positions(items, "item_id", "item_text")
    size = F.size("hashes")
    # The benchmark's short lengths, of which there are fewer than words in a window.
    short = sorted(r[0] for r in items.select(F.size(words(F.col("item_text"))).alias("n")).where(F.col("n").between(1, window - 1))
                   .distinct().collect())
    masks = {mask: size >= window for mask in MASKS}
    for length in short:
        mask = short_mask(length, similarity)
        masks[mask] = masks.get(mask, F.lit(False)) | (size == length)
    probes = seeds(placed, masks, "item_id", F.col("at").alias("item_at"), size.alias("item_words")).distinct()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text"))
    hits = join_probes(seeds(word_positions(texts, "doc_id", "doc_text"), dict.fromkeys(masks, F.lit(True)),
                           "doc_id", "hashes", "at"), probes, "seed")
    begin = F.col("at") - F.col("item_at")
    lined_up = hits.select("doc_id", "item_id", begin.alias("doc_word"), F.slice(
        "hashes", F.greatest(begin, F.lit(0)) + 1, F.col("item_words") + F.least(begin, F.lit(0))).alias("doc_part"))
    lined_up = lined_up.groupBy("doc_id", "item_id", "doc_word").agg(F.first("doc_part").alias("doc_part"))

    full = items.select("item_id", F.transform(words(F.col("item_text")), lambda w: F.xxhash64(w)).alias("item")).distinct()
    item_part = F.slice("item", 1 - F.least("doc_word", F.lit(0)), F.size("doc_part"))
    same = F.zip_with("doc_part", item_part, lambda a, b: F.when(a == b, 1).otherwise(0))
    compared = lined_up.join(full, lined_up.item_id.eqNullSafe(full.item_id)).select(
        "doc_id", lined_up.item_id, "doc_word", F.size("item").alias("item_words"), F.explode(F.array(same)).alias("same"))
    width = F.least(F.lit(window), "item_words")
    return (compared.where(longest_match(F.col("same"), width) >= similarity * width)
            .groupBy("doc_id", "item_id", "doc_word")
            .agg(F.max(F.aggregate("same", F.lit(0), lambda total, x: total + x)).alias("same_words"),
                 F.max("item_words").alias("item_words")))
