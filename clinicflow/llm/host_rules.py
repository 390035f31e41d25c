"""Quality rules per document, and a verdict on each host from all its documents.

Rule failures are counted per host. A host with few documents says little about itself, so its
failure rate is drawn towards the rate usual among hosts: the rates of all hosts give a beta
prior, and the verdict uses the mean of the posterior. Hosts over the limit lose all documents.

Everything runs inside the JVM. A column that later steps use inside a lambda passes through
``fixed`` first; otherwise the optimizer may move its computation into the lambda and repeat it
for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.snapshot import materialize

BLANKS = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def fixed(df: DataFrame, *keep: str, **columns: Column) -> DataFrame:
    """``keep`` and the new columns, computed once per row before any later step."""
    return df.select(*keep, F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def rule_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all long.

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words counts the
    words inside three-word windows that occur twice or more in the text, each word once.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = fixed(texts, "doc_id", "host", words=F.array_remove(F.split("text", BLANKS), ""),
                  lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)),
                  n_symbols=F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, "")))
    windows = F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    sorted_windows = F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    counts = fixed(parts, "doc_id", "host", n_words=F.size("words").cast("long"),
                   word_chars=F.length(F.array_join("words", "")).cast("long"), n_symbols=F.col("n_symbols").cast("long"),
                   n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"), windows=sorted_windows)

    def twice(window: Column, i: Column) -> Column:
        before, after = F.get("windows", i - 1), F.get("windows", i + 1)
        return F.coalesce(window["hash"] == before["hash"], F.lit(False)) | F.coalesce(
            window["hash"] == after["hash"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("windows", twice), lambda w: w["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda seen, at: F.struct(
        at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")))["n"]
    return counts.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         covered.cast("long").alias("n_repeat_words"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Method of moments over hosts with ``failed`` of ``documents``; sampling noise is taken off the variance."""
    rate = F.col("failed") / F.col("documents")
    n, mean, spread, per_document = hosts.agg(
        F.count("*"), F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    if not n or not 0 < mean < 1:
        return (1.0, 1.0) if not n else (max(mean, 0.01), max(1 - mean, 0.01))
    noise = mean * (1 - mean)
    weight = min(max(noise / max(spread - noise * per_document, 1e-6) - 1, 1.0), 1e4)
    return mean * weight, (1 - mean) * weight


def apply_host_rules(docs: DataFrame, max_host_rate: float = 0.5, min_words: int = 50, max_repeat: float = 0.5,
                     max_symbols: float = 0.5, max_dup_lines: float = 0.5, id_col: str = "doc_id",
                     text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Each document's counts, whether it breaks the base rules, and whether it is kept.

    Base rules: at least ``min_words`` words, at most ``max_repeat`` of them in repeated
    three-word windows. A host's rate counts documents that break these or have more than
    ``max_symbols`` symbols per word or ``max_dup_lines`` repeated lines per 10 words. Documents
    are dropped for the base rules or because their host's shrunk rate is over ``max_host_rate``.

    Null texts have no words and fail. Documents without a host are judged alone. Repeated rows
    each count and each give a row.
    """
    counts = rule_counts(docs, id_col, text_col, host_col)
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    noisy = ((F.col("n_symbols") > max_symbols * F.col("n_words"))
             | (10 * F.col("n_dup_lines") > max_dup_lines * F.col("n_words")))
    judged = materialize(counts.withColumn("base_failed", base).withColumn("any_failed", base | noisy))
    hosts = materialize(judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("any_failed").alias("failed")))
    a, b = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + a) / (F.col("documents") + a + b)).alias("host_rate"))
    # Only rejected hosts need to meet the documents.
    return (judged.join(rates.where(F.col("host_rate") > max_host_rate), "host", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("host_rate").isNull()).alias("kept"), "host", "host_rate"))
