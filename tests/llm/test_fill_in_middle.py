"""Fill-in-the-middle examples: exact round trips and cuts that fall between tokens."""

import hashlib
import random
import re

import numpy as np
import pytest

from clinicflow.llm.boundary_sets import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from clinicflow.llm.fill_in_middle import fill_in_middle, restored_text, token_boundaries
from tests.llm.rows import documents, odd_texts

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plain_example(doc_id, text):
    """The same rules, with a list of tokens."""
    tokens = TOKEN.findall(text)
    groups = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(groups[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", len(tokens), None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return "spm", len(tokens), len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return "psm", len(tokens), len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("kind, offsets", [
    (ArrayContainer, np.arange(0, 60000, 37)),
    (BitmapContainer, np.flatnonzero(np.arange(65536) % 3)),
    (RunContainer, np.concatenate([np.arange(5, 9000), np.arange(30000, 65536)])),
])
def test_each_container_selects_every_member(kind, offsets):
    for shift in (0, 5 << 16):
        found = BoundarySet(offsets + shift)
        assert isinstance(found.containers[0], kind)
        assert [found.select(k) for k in range(len(found))] == (offsets + shift).tolist()


def test_members_in_many_ranges():
    rng = np.random.default_rng(3)
    offsets = np.unique(np.concatenate([rng.integers(0, 1 << 22, 70000), np.arange(200000, 300000)]))
    found = BoundarySet(offsets)
    assert {type(c) for c in found.containers} >= {ArrayContainer, RunContainer}
    assert [found.select(k) for k in range(0, len(found), 7)] == offsets[::7].tolist()
    with pytest.raises(IndexError):
        found.select(len(found))


def test_boundaries_of_odd_texts():
    for text in ("", "a", "é", "ab1cd", "  ", "Zz[`{@", "数据 a\U0001F600b"):
        found = token_boundaries(text)
        ends = np.cumsum([0, *map(len, TOKEN.findall(text))]).tolist()
        assert [found.select(k) for k in range(len(found))] == ends


def test_equals_plain_examples_and_restores_texts(spark):
    texts = odd_texts(random.Random(2)) + ["uses <P> itself", "ends in <", "<S", "M> and <M", "12 345 " * 20000]
    texts += [f"line {i}: some words, then <b>more</b>" * (i % 7) for i in range(300)]
    docs = documents(spark, texts)
    rows = fill_in_middle(docs).select("doc_id", "text", "fim.*", restored_text().alias("restored"), "words").collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.form, r.n, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    assert fill_in_middle(docs.limit(0)).count() == 0
