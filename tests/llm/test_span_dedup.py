"""Duplicate spans against a plain search for windows that stand in a document with a smaller id."""

import random

from clinicflow.llm.span_dedup import NO_ID, drop_duplicate_spans, duplicate_spans


def plain_cut(rows, window):
    """(id, kept text, words, removed) of each row, by looking up every window."""
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            first[key] = min(first.get(key, 1 << 62), NO_ID if i is None else i)
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s:s + window])] < (NO_ID if i is None else i):
                gone.update(range(s, s + window))
        out.append((i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return out


def made_up_rows():
    rng = random.Random(5)
    word = [f"w{i}" for i in range(60)]
    passages = [" ".join(rng.choices(word, k=k)) for k in (13, 14, 20, 60, 200)]
    rows = [(None, passages[1]), (3, None), (4, ""), (5, "  \n\t "), (6, "ünï cöde " * 40), (7, "ünï cöde " * 30), (8, "a " * 500),
            (9, "a " * 12), (10, "a " * 13), (11, passages[3]), (11, passages[3]), (11, passages[2])]
    for i in range(12, 150):
        pieces = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(word[:4 + i % 50], k=rng.randint(1, 30)))
                  for _ in range(rng.randint(1, 6))]
        rows.append((i, rng.choice([" ", "\n", " \x0b"]).join(pieces)))
    rng.shuffle(rows)
    return rows


def test_equals_a_plain_window_search(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for window in (13, 6):
        got = drop_duplicate_spans(docs, window).collect()
        assert sorted(map(tuple, got), key=str) == sorted(plain_cut(rows, window), key=str)


def test_factors_name_their_source(spark):
    text = {1: " ".join(f"x{i}" for i in range(50)), 2: " ".join(f"y{i}" for i in range(50))}
    text[3] = "new " + " ".join(text[2].split()[5:45]) + " " + " ".join(text[1].split()[:30])
    found = duplicate_spans(spark.createDataFrame(list(text.items()), "doc_id long, text string")).collect()
    assert [(r.doc_id, [tuple(f) for f in r.factors]) for r in found] == [(3, [(1, 40, 2, 5), (41, 30, 1, 0)])]


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 9)], "id long, _text string, text string, n_words int")
    assert drop_duplicate_spans(docs, id_col="id", text_col="_text").collect() == [(1, "a b", "x", 2, 0)]
    assert drop_duplicate_spans(docs.limit(0), id_col="id", text_col="_text").count() == 0
