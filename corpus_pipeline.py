"""Prepare the documents for training: filter, deduplicate, decontaminate and pack.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and works on all documents
that the step before it kept; ``sf_dir`` holds the tables a step needs besides. All but the last
return the columns of ``documents``. ``run`` writes each step's result to the shared checkpoint
folder, so a later step never repeats an earlier one and lost executors cost little.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.curve_packing import pack_along_curve
from clinicflow.llm.decontamination import find_leaks
from clinicflow.llm.fingerprints import near_duplicate_groups
from clinicflow.llm.jobs import TOXIC_FROM, table, word_tokenizer
from clinicflow.llm.line_dedup import drop_repeated_lines
from clinicflow.llm.toxicity import score_toxicity, train_toxicity_model
from clinicflow.llm.training import held_out
from clinicflow.llm.word_windows import row_key
from clinicflow.sources.snapshot import materialize, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under the toxicity threshold."""
    model = train_toxicity_model(docs, table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    return score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).select(docs.columns)


def drop_line_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that stand in an earlier one or further up."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows without an id come first."""
    rows = docs.withColumn("_row", row_key())
    groups = materialize(near_duplicate_groups(rows, shingle_words=3, max_bits=2, id_col="_row"))
    kept = rows.join(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")), "_row", "left_anti")
    again = materialize(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row")).count().where("count > 1"))
    if not again.isEmpty():  # whole rows that stand there more than once
        once = kept.join(again, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(again, "_row", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = docs.withColumn("_row", row_key())
    leaks = find_leaks(rows, table(spark, sf_dir, "benchmark"), id_col="_row").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of neighbouring documents."""
    return pack_along_curve(docs, *word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_line_repeats),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; the result is read from the last stage's table."""
    folder = workspace(spark, "corpus", uuid.uuid4().hex)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
