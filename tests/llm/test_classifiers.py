import random

import numpy as np

from clinicflow.llm.language_id import identify_languages, train_language_model
from clinicflow.llm.toxicity import ToxicityModel, score_toxicity, text_terms, train_toxicity_model
from clinicflow.llm.training import held_out

from .rows import SCHEMA, documents, odd_texts, sentence

ENDINGS = {"en": ["ing", "th"], "de": ["ung", "sch"], "fr": ["eau", "ois"], "es": ["ción", "ado"], "fi": ["kko", "lla"]}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(500):
        lang = rng.choice(list(ENDINGS))
        text = " ".join(w + rng.choice(ENDINGS[lang]) for w in sentence(rng, 40).split())
        rows.append((i, text, lang if i % 11 else None, "s", 0, "", 0, lang))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train_language_model(docs.where(~held_out("doc_id")))
    unseen = identify_languages(docs.where(held_out("doc_id")), model).collect()
    assert len(unseen) > 80
    assert np.mean([r.language.lang == r.words for r in unseen]) > 0.97
    assert all(0 <= r.language.score <= 1 for r in unseen)
    odd = identify_languages(documents(spark, [None, "", "12 %", "x"]), model).collect()
    assert {r.doc_id for r in odd if r.language.lang == "und"} == {0, 1, 2}
    untrained = train_language_model(docs.limit(0))
    assert {r.language.lang for r in identify_languages(documents(spark, odd_texts(rng)), untrained).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(10)
    rows = [(i, sentence(rng, 80) + (f" Grobfug{rng.choice(['er', 'en', 'isch', 'a'])} " if i % 4 == 0 else "") + sentence(rng, 20),
             "en", "s", 0, "", 0, "") for i in range(2000)]  # an invented insult
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(2000)] + [(3, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = train_toxicity_model(docs, labels.where(~held_out("doc_id")))
    unseen = score_toxicity(docs.where(held_out("doc_id")), model).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id % 4 == 0) for r in unseen]) > 0.97
    odd = score_toxicity(documents(spark, odd_texts(rng)), model).collect()
    assert len(odd) == 11 and all(0 <= r.toxicity <= 1 for r in odd)
    nothing = train_toxicity_model(docs.limit(0), labels)
    assert score_toxicity(docs.limit(3), nothing).count() == 3


def test_learns_a_pair_that_only_counts_together():
    """Either word alone is harmless, so no sum of single weights can tell."""
    rng = random.Random(11)
    texts = [" ".join(["fill"] + ["insult"] * a + ["group"] * b) for a in (0, 1) for b in (0, 1) for _ in range(100)]
    toxic = np.array(["insult group" in t for t in texts])
    order = rng.sample(range(400), 400)
    model = ToxicityModel.fit([np.array(text_terms(texts[i])) for i in order], toxic[order], steps=800)
    x = np.zeros((400, len(model.terms)), dtype=np.float32)
    for row, t in zip(x, texts):
        row[[model.terms[h] for h in text_terms(t) if h in model.terms]] = 1
    assert ((model.margin(x) > 0) == toxic).all()
    assert np.abs(model.factors).max() > 0.1
