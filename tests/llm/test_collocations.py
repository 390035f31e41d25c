"""Collocations against a plain count of all phrases."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa

from clinicflow.llm.collocations import coded_portions, collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, per_lang, least):
    pieces = defaultdict(list)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            pieces[lang or "und"].append(re.findall(r"[^\x20\x09]+", piece))
    out = []
    for lang, parts in pieces.items():
        n = sum(map(len, parts))
        f = Counter(tuple(p[i:i + k]) for p in parts for k in range(1, 6) for i in range(len(p) - k + 1))
        found = {q: a for q, a in f.items() if len(q) > 1 and a >= least}
        inside = {q[i:j] for q, a in found.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and a >= f[q[i:j]]}
        scored = []
        for q, a in found.items():
            if q not in inside:
                value, k = min((1000 * a * n // (f[q[:k]] * f[q[k:]]), k) for k in range(1, len(q)))
                scored.append((-value, -a, " ".join(q).encode(), f[q[:k]], f[q[k:]]))
        for rank, (value, a, phrase, l, r) in enumerate(sorted(scored)[:per_lang], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -value))
    return sorted(out)


def made_up_rows(seed, n):
    rng = random.Random(seed)
    words = [f"{'ÄéZ'[i % 3]}w{i}" for i in range(80)]
    fixed = [" ".join(rng.choices(words[40:], k=rng.randint(2, 9))) for _ in range(12)]
    rows = [("en", None), (None, ""), ("de", " .\n"), ("en", "same same " * 3000), (None, "Odd, ones\there " * 50)]
    for i in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.5 else rng.choice(words[:int(rng.random() ** 2 * 80) + 1]) for _ in range(40)]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", " ", "\t", ", ", "\r\n"]) for p in parts)))
    return rows


def test_equals_a_plain_count(spark):
    for seed, least, per_lang in ((1, 20, 2000), (3, 5, 7)):
        rows = made_up_rows(seed, 150)
        docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
        got = collocations(docs, per_lang=per_lang, least=least)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, per_lang, least)


def test_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), ("de", None)], "lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0


def test_texts_are_hashed_in_little_memory():
    texts = pa.array([b"a few words that fill a text. " * 5000] * 30)
    tracemalloc.start()
    try:
        words = sum(int((codes != 0).sum()) for _, _, _, codes, _ in coded_portions(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 30 * 5000 * 7
    assert peak < 50_000_000
