"""The strongest word collocations of each language, by best-first branch-and-bound growth.

Phrases grow word by word from their first word. Cutting a phrase after its first word shows that
its score can't pass 1000 * n / f(first word): the rest stands at least as often as the phrase. So
branches whose first word is rare come first. Words are taken in bands of rising frequency, each
band's phrases are grown as far as they are frequent and then scored exactly, and a language is
settled once its last wanted score, ties included, passes the bound of all bands still to come. The
most frequent words, which stand for most of the text, are then never grown.

The texts are read once and kept as arrays of word hashes. Each step of growth is one pass over
those: tasks look phrases up in a table of bounded size and send on counts, not occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.stored import stored
from clinicflow.llm.word_codes import joined, portions, split_words
from clinicflow.sources.snapshot import materialize

LONGEST = 5
BREAK = b"\xff"  # stands in no UTF-8 text
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
TEXT_BYTES = 1_000_000  # hashing takes some thirty times the size of the text
BATCH_ROWS = 2000
PASS_PHRASES = 1_000_000
BANDS = 3


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-case words of binary ``texts``, their hashes and texts; a 0 stands where a piece ends."""
    marked = pa.array([t.as_py().translate(PLAIN).replace(BREAK, b" " + BREAK + b" ") + b" " + BREAK for t in texts], pa.binary())
    words, codes, of_text = split_words(pc.cast(marked, options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)))
    codes[pc.equal(pc.cast(words, pa.binary()), BREAK).to_numpy(zero_copy_only=False)] = 0
    return words, codes, of_text


def coded_portions(texts: pa.Array) -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray]]:
    """``pieces`` of a portion of ``texts`` at a time, behind the number of texts before it and in it."""
    for before, some in portions(texts, TEXT_BYTES):
        yield before, len(some), *pieces(some)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send at most ``BATCH_ROWS`` texts to Python at once: whole texts make the usual batches large."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def binary_texts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def coded_texts(texts: DataFrame) -> DataFrame:
    """lang, ``codes`` (a hash per word, 0 at the end of each piece) and ``n`` words of each text."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, size, _, codes, of_text in coded_portions(batch["text"]):
                ends = np.append(0, np.cumsum(np.bincount(of_text, minlength=size))).astype(np.int32) * 8
                yield pa.RecordBatch.from_arrays([
                    batch["lang"].slice(before, size),
                    pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(ends), pa.py_buffer(codes)]),
                    pa.array(np.bincount(of_text[codes != 0], minlength=size))], names=["lang", "codes", "n"])

    return texts.mapInArrow(code, "lang string, codes binary, n long")


def lang_code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class HashTable:
    """Sorted hashes with a value each, and a table of their lower bits that turns most others away at once."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        self.hashes, first = np.unique(hashes, return_index=True)
        self.values = values[first]
        self.mask = np.uint64((1 << max(10, len(self.hashes).bit_length() + 4)) - 1)
        self.bits = np.zeros(int(self.mask) + 1, dtype=bool)
        self.bits[self.hashes & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``hashes`` members stand, and their values."""
        maybe = np.flatnonzero(self.bits[hashes & self.mask])  # none if the table is empty
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        true = self.hashes[at] == hashes[maybe]
        return maybe[true], self.values[at[true]]


class PhraseTable:
    """Phrases by language, found in coded texts one word after the other."""

    def __init__(self, phrases: pa.Table) -> None:
        """``phrases`` has phrase (a number for each), lang and codes."""
        begun: dict[int, list[np.ndarray]] = {}
        self.whole: dict[int, HashTable] = {}
        lengths = pc.list_value_length(phrases["codes"])
        for length in pc.unique(lengths).to_pylist():
            rows = phrases.filter(pc.equal(lengths, length))
            codes = rows["codes"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, length)
            langs = rows["lang"].combine_chunks().dictionary_encode()
            run = np.array([lang_code(v) for v in langs.dictionary.to_pylist()], dtype=np.uint64)[langs.indices.to_numpy()]
            for k in range(length):
                run = joined(run, codes[:, k])
                begun.setdefault(k + 1, []).append(run)
            self.whole[length] = HashTable(run, rows["phrase"].to_numpy())
        self.begun = {k: HashTable(h := np.concatenate(runs), h) for k, runs in begun.items()}

    def find(self, seeds: np.ndarray, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Numbers, first positions and length of the phrases in ``codes``; ``seeds`` has each position's language."""
        at, run = np.arange(len(codes)), seeds
        for k in sorted(self.begun):
            word = codes[np.minimum(at + (k - 1), len(codes) - 1)]
            going = word != 0
            at, run = at[going], joined(run[going], word[going])
            if k in self.whole:
                here, phrase = self.whole[k].find(run)
                yield phrase, at[here], k
            here, run = self.begun[k].find(run)
            at = at[here]


def runs_of_texts(langs: pa.Array, codes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each position's language and code, for a portion of the coded texts at a time."""
    seeds = {lang: lang_code(lang) for lang in pc.unique(langs).to_pylist()}
    for before, some in portions(codes):
        sizes = pc.binary_length(some).to_numpy(zero_copy_only=False) // 8
        of_text = np.array([seeds[v] for v in langs.slice(before, len(some)).to_pylist()], dtype=np.uint64)
        begin = np.frombuffer(some.buffers()[1], dtype=np.int32)[some.offset]
        yield np.repeat(of_text, sizes), np.frombuffer(some.buffers()[2], dtype=np.uint8)[begin:begin + sizes.sum() * 8].view(np.uint64)


def tally(texts: DataFrame, phrases: DataFrame, after: bool) -> DataFrame:
    """How often each word stands behind each phrase, or before it: phrase, word and times.

    ``word`` is 0 where a piece begins or ends.
    """
    table = texts.sparkSession.sparkContext.broadcast(PhraseTable(phrases.toArrow()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seeds, codes in runs_of_texts(*batch.columns):
                for phrase, at, k in table.value.find(seeds, codes):
                    word = codes[at + k] if after else np.where(at > 0, codes[at - 1], np.uint64(0))
                    _, first, times = np.unique(joined(phrase.view(np.uint64), word), return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(phrase[first]), pa.array(word[first].view(np.int64)),
                                                      pa.array(times)], names=["phrase", "word", "times"])

    return texts.select("lang", "codes").mapInArrow(count, "phrase long, word long, times long")


def neighbours(texts: DataFrame, phrases: DataFrame, after: bool) -> DataFrame:
    """``tally`` over the whole corpus for any number of phrases: lang, codes (the phrase's), word and times.

    At most about ``PASS_PHRASES`` phrases go to the tasks at once; more take further passes.
    """
    phrases = materialize(phrases.select("lang", "codes").distinct().withColumn("phrase", F.xxhash64("lang", "codes")))
    blocks = -(-phrases.count() // PASS_PHRASES) or 1
    parts = [tally(texts, phrases.where(F.pmod("phrase", F.lit(blocks)) == b), after) for b in range(blocks)]
    return (reduce(DataFrame.union, parts).groupBy("phrase", "word").agg(F.sum("times").alias("times"))
            .join(phrases, "phrase").drop("phrase"))


def grow(texts: DataFrame, words: DataFrame, least: int, longest: int) -> DataFrame:
    """All phrases of two words or more that begin with one of ``words`` and stand ``least`` times: lang, codes, a."""
    found, tips = None, words
    for _ in range(2, longest + 1):
        tips = materialize(neighbours(texts, tips, after=True).where((F.col("word") != 0) & (F.col("times") >= least)).select(
            "lang", F.concat("codes", F.array("word")).alias("codes"), F.col("times").alias("a")))
        found = tips if found is None else found.union(tips)
    return found


def score(texts: DataFrame, found: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases of ``found`` that no longer one makes needless, each with its lowest-scoring cut (l, r, score)."""
    cuts = found.select("lang", "codes", "a", F.explode(F.sequence(F.lit(1), F.size("codes") - 1)).alias("k")).select(
        "lang", "codes", "a", "k", F.expr("slice(codes, 1, k)").alias("head"), F.expr("slice(codes, k + 1, size(codes))").alias("tail"))
    cuts = materialize(cuts)
    longer = cuts.select("lang", F.col("tail").alias("codes")).where(F.size("codes") > 1).union(found.select("lang", "codes"))
    counted = materialize(neighbours(texts, longer, after=False).groupBy("lang", "codes").agg(
        F.sum("times").alias("f"), F.max(F.when(F.col("word") != 0, F.col("times"))).alias("before")))
    known = materialize(words.select("lang", "codes", "f").union(counted.select("lang", "codes", "f")))
    behind = found.where(F.size("codes") > 2).groupBy("lang", F.expr("slice(codes, 1, size(codes) - 1)").alias("codes")).agg(
        F.max("a").alias("behind"))
    kept = (found.join(counted.select("lang", "codes", "before"), ["lang", "codes"]).join(behind, ["lang", "codes"], "left")
            .where((F.size("codes") == LONGEST) | (F.greatest(F.coalesce("before", F.lit(0)), F.coalesce("behind", F.lit(0))) < F.col("a")))
            .select("lang", "codes"))
    scored = (cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "tail", "r"), ["lang", "tail"])
              .join(totals, "lang").withColumn("score", F.expr(
                  "(1000 * cast(a as decimal(14, 0)) * cast(n as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"))
              .groupBy("lang", "codes", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    return scored.join(kept, ["lang", "codes"]).select("lang", "codes", "a", "cut.l", "cut.r", "n", "cut.score")


def bands(words: DataFrame) -> dict[str, list[int]]:
    """For each language, the highest word frequency of each band: the bands hold about equal shares of its text."""
    step = F.floor(F.log2("f") * 4)
    sizes: dict[str, list] = {}
    for row in words.groupBy("lang", step.alias("step")).agg(F.sum("f").alias("size"), F.max("f").alias("top")).collect():
        sizes.setdefault(row.lang, []).append((row.top, row.size))
    ends = {}
    for lang, steps in sizes.items():
        steps.sort()
        total, passed, ends[lang] = sum(size for _, size in steps), 0, []
        for top, size in steps:
            passed += size
            if passed * BANDS >= total * (len(ends[lang]) + 1) or top == steps[-1][0]:
                ends[lang].append(top)
    return ends


def collocations(docs: DataFrame, per_lang: int = 2000, least: int = 100, longest: int = LONGEST,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The best ``per_lang`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase is two to ``longest`` words that stand together within a piece of text ``least`` times
    or more (a). n counts the language's words. Its score is that of its weakest cut into two parts,
    which stand l and r times: 1000 * a * n / (l * r), rounded down. Phrases inside a longer one
    that stands as often are left out. Equal scores are ordered by a, then by the phrase's bytes.

    A-Z are lower-cased; punctuation and line ends part pieces, blanks and tabs part words. Rows
    without a language share "und"; null and empty texts have no words. There should be few
    enough languages for one number each to fit on the driver.
    """
    with small_batches(docs.sparkSession):
        given = binary_texts(docs, lang_col, text_col)
        texts = stored(coded_texts(given))
        totals = materialize(texts.groupBy("lang").agg(F.sum("n").alias("n")))
        words = materialize(count_words(texts).where(F.col("f") >= least))
        ends = bands(words)
        best = docs.sparkSession.createDataFrame([], "lang string, codes array<long>, a long, l long, r long, n long, score long")
        for band in range(max(map(len, ends.values()), default=0)):
            edges = [(lang, tops[band - 1] if band else 0, tops[band]) for lang, tops in ends.items() if len(tops) > band]
            if not edges:
                break
            limits = docs.sparkSession.createDataFrame(edges, "lang string, over long, top long")
            found = grow(texts, words.join(F.broadcast(limits), "lang").where("f > over AND f <= top"), least, longest)
            scored = score(texts, found, words, totals)
            best = materialize(best_of(best.union(scored), per_lang))
            bound = best.join(F.broadcast(limits), "lang").where(F.expr(
                "cast(score as decimal(20, 0)) * (top + 1) > 1000 * cast(n as decimal(15, 0))"))
            for row in bound.groupBy("lang").count().where(F.col("count") >= per_lang).collect():
                ends[row.lang] = []
        return named(best, given, per_lang)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word stands in each language: lang, codes (of one word) and f."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for _, codes in runs_of_texts(*batch.filter(pc.equal(batch["lang"], lang)).columns):
                    word, times = np.unique(codes[codes != 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(word)), pa.array(word.view(np.int64)), pa.array(times)],
                                                     names=["lang", "word", "f"])

    counted = texts.select("lang", "codes").mapInArrow(count, "lang string, word long, f long")
    return counted.groupBy("lang", "word").agg(F.sum("f").alias("f")).select("lang", F.array("word").alias("codes"), "f")


def spelled(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """code and word of each of ``codes``, which has one column and few rows."""
    wanted = np.unique(codes.distinct().toArrow().column(0).to_numpy().view(np.uint64))
    table = texts.sparkSession.sparkContext.broadcast(HashTable(wanted, np.arange(len(wanted))))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = np.ones(len(table.value.hashes), dtype=bool)  # a task sends each word once
        for batch in batches:
            for _, _, words, codes, _ in coded_portions(batch["text"]):
                at, number = table.value.find(codes)
                number, first = np.unique(number, return_index=True)
                new = missing[number]
                missing[number] = False
                yield pa.RecordBatch.from_arrays([pa.array(table.value.hashes[number[new]].view(np.int64)),
                                                  words.take(pa.array(at[first[new]]))], names=["code", "word"])

    return texts.select("text").mapInArrow(look, "code long, word string").distinct()


def best_of(scored: DataFrame, per_lang: int) -> DataFrame:
    """The best rows of each language, with all that tie with the last of them."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    return scored.withColumn("place", F.rank().over(order)).where(F.col("place") <= per_lang).drop("place")


def named(best: DataFrame, texts: DataFrame, per_lang: int) -> DataFrame:
    """``best`` with phrases in place of codes, numbered within each language."""
    words = best.select("lang", "codes", F.posexplode("codes").alias("at", "code"))
    phrases = words.join(materialize(spelled(texts, words.select("code"))), "code").groupBy("lang", "codes").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w.word), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(phrases, ["lang", "codes"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_lang)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
