import random
import re
from itertools import combinations, product

import numpy as np
import pytest

from clinicflow.llm import line_dedup
from clinicflow.llm.line_dedup import drop_repeated_lines, edit_distances, repaired_keys, repeated_lines

from .rows import documents, odd_texts, sentence


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng, text, times, letters="abc"):
    for _ in range(times):
        i = rng.randint(0, len(text))
        text = text[:i] + rng.choice(["", rng.choice(letters)]) + text[i + rng.randint(0, 1):]
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_banded_distance_equals_the_full_table(edits):
    rng = random.Random(13)
    a = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 25))) for _ in range(800)]
    b = [edited(rng, x, rng.randint(0, 4)) for x in a]
    assert (edit_distances(a, b, edits) == np.array([min(distance(x, y), edits + 1) for x, y in zip(a, b)])).all()


@pytest.mark.parametrize("crowded", [2, 64])
def test_repeats_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(line_dedup, "CROWDED", crowded)
    rng = random.Random(14)
    stems = [sentence(rng, 10) for _ in range(6)]
    texts = ["\n".join(edited(rng, rng.choice(stems), rng.randint(0, 3), "xyé") for _ in range(rng.randint(1, 5))) for _ in range(25)]
    texts += [t for t in odd_texts(rng) if not isinstance(t, tuple)]
    lines = [(d, n, x) for d, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if re.search(r"[^\W_]", x)]
    expected = {(d, n) for k, (d, n, x) in enumerate(lines)
                if any(abs(len(x) - len(y)) <= 2 and (x == y or 40 <= min(len(x), len(y)) < 999 and distance(x, y) <= 2)
                       for _, _, y in lines[:k])}
    found = [tuple(r) for r in repeated_lines(documents(spark, texts)).collect()]
    assert sorted(found) == sorted(expected) and len(expected) > 20


def test_short_lines_repeat(spark):
    texts = ["Read more.\n\n---", "Read more.\n\n---\nRead more!", "数据\nAll rights reserved.", "数据"]
    assert sorted(map(tuple, repeated_lines(documents(spark, texts)).collect())) == [(1, 0), (3, 0)]


def test_documents_keep_everything_else(spark):
    line, other = "a line of more than forty characters, for sure", "quite another line of more than forty characters"
    docs = documents(spark, [f"{line}\nshort\n{line}!", f"short\n{line}", line, None, "", f"{other}\n\n", (None, "x")])
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {0: f"{line}\nshort", 1: "", 2: "", 3: None, 4: "", 5: f"{other}\n\n", None: "x"}
    assert drop_repeated_lines(docs).columns == docs.columns
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_within_two_edits_share_a_repaired_key():
    texts = ["".join(t) for n in range(6) for t in product("ab", repeat=n)]
    keys = {model: {t: repaired_keys(t, model) for t in texts} for model in ["", "a", "abab", "aabba", "bbbbb", "abaabab"]}
    a, b = zip(*combinations(texts, 2))
    near = [(x, y) for x, y, d in zip(a, b, edit_distances(list(a), list(b), 2)) if d <= 2]
    assert len(near) > 500
    assert all(of[x] & of[y] for of in keys.values() for x, y in near)


def test_crowd_of_lines_changed_in_places_of_their_own(spark):
    """Each of 500 documents changes one common line; few of the changes are near each other."""
    rng = random.Random(21)
    base = sentence(rng, 50)
    lines = [base] * 3
    for i in range(500):
        at = rng.randrange(len(base))
        lines.append(base[:at] + "".join(rng.choices("xyzw", k=rng.randint(1, 6))) + base[at:])
    lines += [line[:40] + "q" + line[41:] for line in lines[100:110]]
    rng.shuffle(lines)
    got = {r.doc_id for r in repeated_lines(documents(spark, lines)).collect()}
    distances = {i: edit_distances([line] * i, lines[:i], 2) for i, line in enumerate(lines) if i}
    assert got == {i for i, d in distances.items() if (d <= 2).any()}
