import os
import random

import corpus_pipeline
from clinicflow.llm.jobs import table

from .rows import documents, odd_texts, sentence


def test_each_stage_does_its_work_and_keeps_the_rest(spark, data_root):
    rng = random.Random(16)
    folder = os.path.join(data_root, "sf0.001")
    item = next(r.text for r in table(spark, folder, "benchmark").collect() if len((r.text or "").split()) > 20)
    passage = sentence(rng, 60)
    texts = [f"{sentence(rng, 300)}\n{passage}", f"{passage}\n{sentence(rng, 300)}", f"{sentence(rng, 50)} {item}"]
    texts += [sentence(rng, 200)] * 2 + [t for t in odd_texts(rng) if not isinstance(t, tuple)]
    docs = documents(spark, texts).select(table(spark, folder, "documents").columns)
    stages = dict(corpus_pipeline.STAGES)
    lines = {r.doc_id: r.text for r in stages["line_dedup"](spark, docs, folder).collect()}
    assert passage in lines[0] and passage not in lines[1] and len(lines) == len(texts)
    kept = {r.doc_id for r in stages["near_dedup"](spark, docs, folder).collect()}
    assert {0, 1, 2, 3} <= kept and 4 not in kept
    clean = {r.doc_id for r in stages["decontamination"](spark, docs, folder).collect()}
    assert clean == set(range(len(texts))) - {2}
    for name in list(stages)[:-1]:
        assert stages[name](spark, docs, folder).columns == docs.columns


def test_runs_over_stored_tables(spark, data_root):
    pieces = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert 0 < pieces.select("doc_id").distinct().count() < 200


def test_rows_without_an_id_or_with_a_repeated_one(spark, data_root):
    rng = random.Random(3)
    folder = os.path.join(data_root, "sf0.001")
    item = next(r.text for r in table(spark, folder, "benchmark").collect() if len((r.text or "").split()) > 20)
    same, other = sentence(rng, 80), sentence(rng, 80)
    rows = [(None, same), (None, same), (7, same), (7, same), (7, other), (8, other), (None, item), (9, item), (9, sentence(rng, 70))]
    docs = documents(spark, rows).select(table(spark, folder, "documents").columns)
    stages = dict(corpus_pipeline.STAGES)
    kept = [(r.doc_id, r.text) for r in stages["near_dedup"](spark, docs, folder).collect()]
    assert sorted(kept, key=str) == sorted([(None, same), (7, other), (None, item), rows[-1]], key=str)
    clean = [(r.doc_id, r.text) for r in stages["decontamination"](spark, docs, folder).collect()]
    assert sorted(clean, key=str) == sorted([r for r in rows if r[1] != item], key=str)
