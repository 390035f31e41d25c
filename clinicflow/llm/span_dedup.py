"""Passages that earlier documents hold already, by relative Lempel-Ziv parsing.

Every document is parsed against the text of all documents with smaller ids: from left to right,
each factor is copied from one place of an earlier document for as long as the words agree. Factors
of at least ``window`` words are duplicate spans.

The reference text is indexed as blocks that are cut by content: neighbouring windows of words
belong to one block while the same run of four words in them has the smallest hash. Equal passages
are therefore cut alike wherever they stand, and a document's block that an earlier document holds
as a whole takes a factor further in one step. Inside a copied passage all blocks are such; at a
factor's ends a passage meets other text, so blocks there only share their four words with the
reference, and their windows are looked up one by one. Blocks whose four words stand in no other
document are dropped at once; that is most of an ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.stored import stored
from clinicflow.llm.word_codes import joined, portions, split_words
from clinicflow.llm.word_windows import join_probes, left_join_checked

WINDOW = 13
ANCHOR_WORDS = 4
NO_ID = -(1 << 63)
ANCHORS_AT_ONCE = 4_000_000  # one long each
PLACE = ["doc_id", "part", "start"]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, built from runs of half its length that may overlap."""
    done, size = words, 1
    while size < length:
        step = min(size, length - size)
        done, size = joined(done[:-step], done[step:]), size + step
    return done


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    done, size = values, 1
    while size < width:
        step = min(size, width - size)
        done, size = np.minimum(done[:-step], done[step:]), size + step
    return done


def cut_blocks(texts: pa.Array, window: int) -> tuple[np.ndarray, ...] | None:
    """Of each block its text, first word, number of windows, anchor and content hash; and all windows' hashes."""
    _, codes, of_text = split_words(texts)
    if len(codes) < window:
        return None
    inside = np.flatnonzero(of_text[:1 - window] == of_text[window - 1:])  # where a whole window fits into its text
    if not len(inside):
        return None
    reach = window - ANCHOR_WORDS + 1
    anchors = smallest(run_hashes(codes, ANCHOR_WORDS), reach)[inside]
    windows = run_hashes(codes, window)[inside]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(inside) != 1))
    order = np.arange(len(inside))
    # No block has more windows than share words; periodic text would go on with one anchor.
    begin = np.flatnonzero((order - np.maximum.accumulate(np.where(new, order, 0))) % reach == 0)
    count = np.diff(begin, append=len(inside))
    content = joined(joined(windows[begin], windows[begin + count - 1]), count.astype(np.uint64))
    text = of_text[inside[begin]]
    start = inside[begin] - np.searchsorted(of_text, text)
    return text, start, count, anchors[begin], content, windows


def blocks(docs: DataFrame, window: int) -> DataFrame:
    """The blocks of all documents, one row each, with the hashes of their windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), batch["part"].to_numpy()
            for before, texts in portions(batch["text"]):
                found = cut_blocks(texts, window)
                if found is None:
                    continue
                text, start, count, anchor, content, windows = found
                ends = np.append(0, np.cumsum(count)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[text + before]), pa.array(parts[text + before]), pa.array(start.astype(np.int32)),
                    pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(windows.view(np.int64)))],
                    names=["doc_id", "part", "start", "count", "anchor", "content", "windows"])

    return docs.mapInArrow(cut, "doc_id long, part int, start int, count int, anchor long, content long, windows array<long>")


def known_blocks(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows that an earlier document holds: where they start, how many, and where they come from.

    ``docs`` has doc_id, part and text. Columns: doc_id, part, start, count, from_doc and from_word.
    """
    every = blocks(docs, window)
    anchors = (every.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
               .where("low < high").select("anchor"))
    shared = stored(join_probes(every, anchors, "anchor", ANCHORS_AT_ONCE))
    firsts = stored(shared.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last")))
    whole = (shared.select(*PLACE, "count", "anchor", "content")
             .join(firsts.where("first.doc_id < last").select("anchor", "content", "first"), ["anchor", "content"])
             .where("first.doc_id < doc_id")
             .select(*PLACE, "count", F.col("first.doc_id").alias("from_doc"), F.col("first.start").alias("from_word")))

    # First of their kind, but another block has the same anchor: some of their windows may stand in it.
    mixed = firsts.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low <> high")
    edges = firsts.join(mixed.select("anchor"), "anchor", "left_semi").select(
        "content", F.col("anchor").alias("of_anchor"), F.col("first.doc_id").alias("of_doc"))
    single = stored(join_probes(shared, edges, "content").where("anchor = of_anchor AND doc_id = of_doc").select(
        "doc_id", "part", "start", F.posexplode("windows").alias("at", "hash")).select(
        "doc_id", "part", (F.col("start") + F.col("at")).alias("start"), "hash"))
    earliest = single.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
    copied = single.join(earliest.where("first.doc_id < last").drop("last"), "hash").where("first.doc_id < doc_id")
    return whole.union(copied.select(*PLACE, F.lit(1), "first.doc_id", "first.start"))


def parse(found: list[dict], window: int) -> list[tuple[int, int, int, int]]:
    """Greedy factors (first word, words, source document, its word) of a document's known blocks.

    A factor goes on for as long as the words after it continue at its source, too.
    """
    factors: list[list[int]] = []
    for run in sorted(found, key=lambda r: (r["start"], -r["count"])):
        start, words, source = run["start"], run["count"] + window - 1, (run["from_doc"], run["from_word"] - run["start"])
        last = factors[-1] if factors else None
        if last and (last[2], last[3] - last[0]) == source and start <= last[0] + last[1]:
            last[1] = max(last[1], start + words - last[0])
        elif not last or start + words > last[0] + last[1]:
            factors.append([start, words, run["from_doc"], run["from_word"]])
    return [tuple(f) for f in factors]


def keyed_columns(id_col: str, text_col: str) -> list[Column]:
    """doc_id, part and text of each row; ``part`` tells texts that share an id apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
            F.hash(text).alias("part"), text.alias("text")]


def duplicate_spans(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct (doc_id, part) that holds text of earlier documents, with its ``factors``.

    A factor has first_word, n_words, from_doc and from_word. Together the factors of a document
    cover exactly the words of its windows (``window`` consecutive words) that also stand in a
    document with a smaller id; factors may overlap. Words are parted by ASCII white space and
    compared as they are. Null, empty and shorter texts have no factors. Rows with one id are
    one document in this: none repeats the other. Rows without an id count as the very first
    document (``from_doc`` is then the smallest long).
    """
    def factors(runs: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(FACTOR, f)) for f in parse(r, window)] for r in runs])

    runs = known_blocks(docs.select(*keyed_columns(id_col, text_col)), window).groupBy("doc_id", "part").agg(
        F.collect_list(F.struct("start", "count", "from_doc", "from_word")).alias("runs"))
    typed = "array<struct<first_word int, n_words int, from_doc long, from_word int>>"
    return runs.select("doc_id", "part", F.pandas_udf(factors, typed)("runs").alias("factors"))


FACTOR = ("first_word", "n_words", "from_doc", "from_word")


def drop_duplicate_spans(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the words of duplicate spans taken out of ``text_col``, and the counts ``n_words`` and ``n_removed``.

    The kept words are joined by one space. Every row and column stays, also where no word does; columns
    named like the two counts are replaced.
    """
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            words = text.split()
            kept = np.ones(len(words), dtype=bool)
            for span in found if found is not None else ():
                kept[span["first_word"]:span["first_word"] + span["n_words"]] = False
            rest = [word for word, keep in zip(words, kept.tolist()) if keep]
            rows.append((b" ".join(rest).decode("utf-8", "replace"), len(words), len(words) - len(rest)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    spans = duplicate_spans(docs, window, id_col, text_col).select(
        F.struct("doc_id", "part").alias("_row"),
        F.transform("factors", lambda f: F.struct(f.first_word.alias("first_word"), f.n_words.alias("n_words"))).alias("_spans"))
    rows = docs.select(F.struct(*docs.columns).alias("_given"), *keyed_columns(id_col, text_col)).select(
        "_given", F.struct("doc_id", "part").alias("_row"), F.col("text").cast("binary").alias("_text"))
    cleaned = F.pandas_udf(cut, "text string, n_words long, n_removed long")("_text", "_spans")
    out = left_join_checked(rows, spans, "_row").select("_given", cleaned.alias("_cut"))
    counts = {"n_words", "n_removed"}
    return out.select(*(F.col("_cut.text").alias(c) if c == text_col else F.col("_given").getField(c).alias(c)
                        for c in docs.columns if c not in counts), "_cut.n_words", "_cut.n_removed")
