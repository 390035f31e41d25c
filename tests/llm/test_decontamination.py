import random
from itertools import combinations, product

from clinicflow.llm import word_windows
from clinicflow.llm.decontamination import MASKS, find_leaks, short_mask

from .rows import documents, odd_texts, sentence


def test_masks_find_every_window_with_three_replaced_words():
    for replaced in combinations(range(15), 3):
        assert any(all(start + o not in replaced for o in mask) for mask in MASKS for start in range(15 - mask[-1]))


def test_short_masks_find_every_item_with_a_fifth_of_its_words_replaced():
    for length in range(1, 15):
        mask, differ = short_mask(length, 0.8), length // 5
        for replaced in combinations(range(length), differ):
            assert any(all(start + o not in replaced for o in mask) for start in range(length - mask[-1]))


def plain_leaks(docs, items, window=15, similarity=0.8):
    """Every way to lay each item along each text, compared word by word."""
    found = set()
    for (i, text), (j, item) in product(enumerate(docs), enumerate(items)):
        a, b = text.split(), item.split()
        width = min(window, len(b))
        for at in range(-len(b) + 1, len(a)):
            same = [0 <= at + k < len(a) and a[at + k] == b[k] for k in range(len(b))]
            if max(sum(same[s:s + width]) for s in range(len(b) - width + 1)) >= similarity * width:
                found.add((i, j, at, sum(same)))
    return found


def test_equals_a_plain_comparison_for_items_of_all_lengths(spark):
    rng = random.Random(9)
    bench = [" ".join(f"w{n}x{k}" for k in range(n)) for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 20, 31)]
    texts = []
    for item in bench:
        for share in (0, 0.1, 0.2, 0.3):
            words = item.split()
            for k in rng.sample(range(len(words)), int(share * len(words))):
                words[k] = "other"
            texts.append(" ".join([*sentence(rng, 9).split(), *words, *sentence(rng, 9).split()]))
    got = {(r.doc_id, r.item_id, r.doc_word, r.same_words) for r in find_leaks(documents(spark, texts), items(spark, bench)).collect()}
    assert got == plain_leaks(texts, bench)


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_finds_exact_replaced_and_cut_passages_only(spark):
    rng = random.Random(5)
    item = sentence(rng, 40).split()
    replaced = ["other" if i % 5 == 4 else w for i, w in enumerate(item)]
    broken = ["other" if i % 3 == 2 else w for i, w in enumerate(item)]
    around = lambda words: f"{sentence(rng, 30)}\n{' '.join(words)}! {sentence(rng, 30)}"
    texts = [around(item), around(replaced), around(broken), " ".join(item[20:]), around(item[:9]), " ".join(item).upper()]
    texts += [t for t in odd_texts(rng) if not isinstance(t, tuple)]
    found = find_leaks(documents(spark, texts), items(spark, [" ".join(item), None, "", "too short"])).collect()
    assert {(r.doc_id, r.item_id, r.doc_word, r.same_words) for r in found} == {
        (0, 0, 30, 40), (1, 0, 30, 32), (3, 0, -20, 20), (5, 0, 0, 40)}


def test_blocks_of_probes_give_the_same_leaks(spark, monkeypatch):
    rng = random.Random(6)
    texts = [sentence(rng, 30) for _ in range(12)]
    docs, bench = documents(spark, texts), items(spark, texts[:5])
    whole = {tuple(r) for r in find_leaks(docs, bench).collect()}
    monkeypatch.setattr(word_windows.join_probes, "__defaults__", (40,))
    assert {tuple(r) for r in find_leaks(docs, bench).collect()} == whole and len(whole) == 5


def test_no_rows(spark):
    docs = documents(spark, ["x"])
    assert find_leaks(docs.limit(0), items(spark, ["a b c d e f"])).count() == 0
    assert find_leaks(docs, items(spark, ["a"]).limit(0)).count() == 0
