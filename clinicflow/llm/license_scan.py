"""Find licence phrases and notices in documents by diagonal voting.

Every short run of words of the templates is hashed with its position, and meets the same runs of
all documents in one join. A hit at document word d and template word t votes for the diagonal
d - t: a copied notice puts all its votes on one diagonal, and words added or left out move the
rest to a neighbouring one. Neighbouring diagonals are therefore merged, and a span counts if
enough of the template's words are on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.word_windows import join_probes, window_hash, word_positions, words

# Phrases match word for word wherever they stand.
PHRASES = {
    "mit": ["mit license"],
    "apache": ["apache license"],
    "gpl": ["general public license"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "all-rights-reserved": ["all rights reserved"],
}

# Notices match as far as their words are there, in order.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so"],
    "apache": ["Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
}

PHRASE_RUN = (0, 1)
NOTICE_RUN = (0, 1, 2, 3)
DRIFT = 3


def template_runs(spark, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """One row per run of words of each template: its hash, position, and the template's number of runs."""
    rows = [(n, label, exact, text) for n, (label, exact, text) in enumerate(
        (label, exact, text) for group, exact in ((phrases, True), (notices, False))
        for label, texts in group.items() for text in texts)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, template_text string")
    numbered = table.withColumn("template", F.struct("template", "label", "exact", F.size(words(F.col("template_text"))).alias("words")))
    run = F.when(F.col("template.exact"), window_hash(F.col("hashes"), F.col("at"), PHRASE_RUN)).otherwise(
        window_hash(F.col("hashes"), F.col("at"), NOTICE_RUN))
    return (word_positions(numbered, "template", "template_text")
            .select("template.*", F.col("at").alias("template_at"), run.alias("run")).where("run IS NOT NULL"))


def find_licenses(docs: DataFrame, phrases: dict[str, list[str]] | None = None, notices: dict[str, list[str]] | None = None,
                  coverage: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence span: doc_id, label, exact, first_word, last_word and coverage (0 to 1).

    A phrase of two or more words counts at each place where its words stand consecutively. A
    notice counts once per span on which at least ``coverage`` of its runs of four words are
    found. Case and punctuation don't matter. Null and empty texts have no spans; rows that
    repeat an id and text give the same spans once; texts that share an id are searched together.
    """
    probes = template_runs(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text"))
    runs = word_positions(texts, "doc_id", "doc_text").select("doc_id", "at", F.explode(F.array(
        *(window_hash(F.col("hashes"), F.col("at"), r) for r in (PHRASE_RUN, NOTICE_RUN)))).alias("run"))
    hits = join_probes(runs.where("run IS NOT NULL"), probes, "run")

    template = ["doc_id", "template", "label", "exact", "words"]
    votes = hits.groupBy(*template, (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.collect_set("template_at").alias("voters"), F.min("at").alias("first"), F.max("at").alias("last"))
    # A diagonal joins the span before it unless it lies further off than a few words; phrases never join.
    along = Window.partitionBy(*template).orderBy("diagonal")
    new_span = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    spans = (votes.withColumn("span", F.sum(new_span.cast("int")).over(along))
             .groupBy(*template, "span").agg(F.size(F.array_distinct(F.flatten(F.collect_list("voters")))).alias("found"),
                                             F.min("first").alias("first"), F.max("last").alias("last")))
    run_words = F.when(F.col("exact"), len(PHRASE_RUN)).otherwise(len(NOTICE_RUN))
    covered = F.col("found") / (F.col("words") - run_words + 1)
    return (spans.withColumn("coverage", covered).where(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(coverage))
            .select("doc_id", "label", "exact", F.col("first").cast("long").alias("first_word"),
                    (F.col("last") + run_words - 1).cast("long").alias("last_word"), "coverage"))
