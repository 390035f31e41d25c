import random

import pytest
import xxhash

from clinicflow.llm import fingerprints
from clinicflow.llm.components import components
from clinicflow.llm.fingerprints import fingerprint, near_duplicate_groups, near_fingerprints, to_signed

from .rows import documents, odd_texts, sentence


def plain_fingerprint(text):
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return to_signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))


def groups(values, near):
    """Smallest reachable index of each value, by brute force."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if near(a, b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [t for t in odd_texts(rng) if not isinstance(t, tuple)]
    for _ in range(8):
        words = sentence(rng, 400).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "changed"
    prints = [plain_fingerprint(t or "") for t in texts]
    expected = groups(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    found = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == prints == [fingerprint(t or "") for t in texts]
    assert [found[i].component_id for i in range(len(texts))] == expected


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("crowded", [2, 64])
def test_crowded_cells_link_the_same_groups(spark, monkeypatch, max_bits, crowded):
    monkeypatch.setattr(fingerprints, "CROWDED", crowded)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = sorted({to_signed(c ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 4)))) for c in centres for _ in range(30)})
    links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits)
    root = {r.node: r.root for r in components(links).collect()}
    near = groups(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    assert [root.get(v, v) for v in values] == [values[i] for i in near]


def test_long_chains_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(300)] + [(500, 500), (None, 7), (601, 600), (600, 601)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {601: 600}


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, ["x"]).limit(0)).count() == 0
