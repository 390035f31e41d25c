"""Ready-to-run corpus jobs: each reads the tables under ``path`` and applies one operator with
production parameters, as ``job(spark, path)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.collocations import collocations
from clinicflow.llm.curve_packing import pack_along_curve
from clinicflow.llm.decontamination import find_leaks
from clinicflow.llm.fill_in_middle import fill_in_middle, restored_text
from clinicflow.llm.fingerprints import near_duplicate_groups
from clinicflow.llm.host_rules import apply_host_rules
from clinicflow.llm.language_id import identify_languages, train_language_model
from clinicflow.llm.license_scan import find_licenses
from clinicflow.llm.line_dedup import repeated_lines
from clinicflow.llm.main_text import extract_main_text
from clinicflow.llm.span_dedup import drop_duplicate_spans
from clinicflow.llm.toxicity import score_toxicity, train_toxicity_model
from clinicflow.llm.training import held_out
from clinicflow.llm.word_windows import row_key, words

TOXIC_FROM = 0.3


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def word_tokenizer() -> tuple[str, int]:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names, and the id that ends a document."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents as pieces of 4096-token sequences, with a checksum in place of the ids."""
    return pack_along_curve(table(spark, path, "documents"), *word_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, path: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(table(spark, path, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return find_leaks(table(spark, path, "documents"), table(spark, path, "benchmark"))


def host_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Every document's rule counts and whether it and its source pass."""
    return apply_host_rules(table(spark, path, "documents"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Every page's main text."""
    pages = extract_main_text(table(spark, path, "pages"), text_col="main_text")
    return pages.select("page_id", "url", F.col("main_text").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Every document's language, from a model that never saw the held-out quarter."""
    docs = table(spark, path, "documents")
    model = train_language_model(docs.where(~held_out("doc_id")))
    return identify_languages(docs.select("doc_id", "text", held_out("doc_id").alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out quarter."""
    docs, labels = table(spark, path, "documents"), table(spark, path, "labels")
    model = train_toxicity_model(docs, labels.where(~held_out("doc_id")))
    scored = score_toxicity(docs.select("doc_id", "text", held_out("doc_id").alias("held_out")), model, score_col="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Every document's licence phrases and notices; ``n_base`` and its words count three common phrases."""
    docs = table(spark, path, "documents").select("doc_id", "text", row_key().alias("row"))
    base = F.col("exact") & F.col("label").isin("mit", "apache", "gpl")
    found = find_licenses(docs, id_col="row").groupBy(F.col("doc_id").alias("row")).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.least(F.max("coverage"), F.lit(1.0)).alias("score"))
    counted = docs.select("row", "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def corpus_repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line that repeats an earlier line of the corpus."""
    return repeated_lines(table(spark, path, "documents"))


def cut_repeated_spans(spark: SparkSession, path: str) -> DataFrame:
    """Every document's word counts and a checksum of what is left without passages of earlier documents."""
    cut = drop_duplicate_spans(table(spark, path, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fill_in_middle_examples(spark: SparkSession, path: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with checksums of its output and of the text rebuilt from that."""
    moved = fill_in_middle(table(spark, path, "documents").select("doc_id", "text"))
    return moved.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                        F.sha2("fim.output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))


def corpus_collocations(spark: SparkSession, path: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(table(spark, path, "documents"))
