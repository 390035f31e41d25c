import random
import re
from collections import Counter

from clinicflow.llm.host_rules import apply_host_rules, rule_counts

from .rows import SCHEMA, documents, odd_texts, sentence


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [t for t in odd_texts(rng) if not isinstance(t, tuple)]
    texts += [" ".join(rng.choice(["a", "b", "c#", "d", "é\x0b"]) for _ in range(n)) for n in (2, 3, 5, 9, 30, 60)]
    texts += ["x y z x y z x y", "a a a", "a a a a", "\n".join([sentence(rng, 5), " ", "same", "same", " ", "same "])]
    found = {r.doc_id: tuple(r[2:]) for r in rule_counts(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [plain_counts(t) for t in texts]


def test_bad_hosts_lose_good_documents_and_small_hosts_are_given_credit(spark):
    rng = random.Random(8)
    good, bad = (lambda: sentence(rng, 80)), (lambda: "too short")
    hosts = {"fine": [good] * 40, "junk": [bad] * 36 + [good] * 4, "one": [bad], None: [bad, good]} | {f"h{i}": [good] * 20 for i in range(9)}
    rows = [(h, make()) for h, makers in hosts.items() for make in makers]
    docs = spark.createDataFrame([(i, t, "en", h, 0, "", 0, "") for i, (h, t) in enumerate(rows)], SCHEMA)
    found = apply_host_rules(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        host, text = rows[r.doc_id]
        assert r.base_failed == (text == "too short")
        assert r.kept == (not r.base_failed and host != "junk")


def test_no_rows(spark):
    assert apply_host_rules(documents(spark, ["x"]).limit(0)).count() == 0
