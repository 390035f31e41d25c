import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from clinicflow.llm.curve_packing import hilbert_key, pack_along_curve

from .rows import documents, odd_texts, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(product(range(8), repeat=3)))
    keys = hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_rebuild_every_document_and_fill_their_sequences(spark):
    rng = random.Random(1)
    texts = odd_texts(rng) + [sentence(rng, rng.randint(1, 900)) for _ in range(60)]
    docs = documents(spark, [t if isinstance(t, tuple) else (100 + i, t) for i, t in enumerate(texts)])
    pieces = pack_along_curve(docs, TOKENIZER, end_id=2, capacity=512).collect()

    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((r.doc_id or -1, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id or -1].append(p)
        by_sequence[p.sequence_id].append(p)
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in expected)
    for doc, ids in expected:
        own = sorted(by_doc[doc], key=lambda p: p.start)
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 512 and at & (at - 1) == 0


def test_copies_lie_side_by_side_and_no_rows_give_no_rows(spark):
    rng = random.Random(2)
    a, b = sentence(rng, 100), sentence(rng, 100)
    docs = documents(spark, [a, b] * 10).coalesce(1)
    order = [p.doc_id % 2 for p in sorted(pack_along_curve(docs, TOKENIZER, 2).collect(), key=lambda p: (p.sequence_id, p.offset))]
    assert sum(x != y for x, y in zip(order, order[1:])) <= 8
    assert pack_along_curve(docs.limit(0), TOKENIZER, 2).count() == 0
