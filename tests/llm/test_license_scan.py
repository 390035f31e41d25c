import random

from clinicflow.llm.jobs import document_licenses
from clinicflow.llm.license_scan import NOTICES, find_licenses

from .rows import documents, odd_texts, sentence


def test_phrases_and_notices(spark):
    rng = random.Random(12)
    mit = NOTICES["mit"][0].split()
    edited = mit[:10] + ["really"] + mit[10:30] + mit[32:]
    texts = ["The MIT License. mit\nlicense; Apache-License", "GNU General Public License", "general public", "public license general",
             f"{sentence(rng, 7)} {' '.join(edited)} {sentence(rng, 9)}", " ".join(mit[:15]), "mit licenses"]
    texts += [t for t in odd_texts(rng) if not isinstance(t, tuple)]
    found = sorted((r.doc_id, r.label, r.exact, r.first_word, r.last_word) for r in find_licenses(documents(spark, texts)).collect())
    assert found[:4] == [(0, "apache", True, 5, 6), (0, "mit", True, 1, 2), (0, "mit", True, 3, 4), (1, "gpl", True, 1, 3)]
    assert [(f[0], f[1], f[2], f[3]) for f in found[4:]] == [(4, "mit", False, 7)]
    assert find_licenses(documents(spark, ["x"]).limit(0)).count() == 0


def test_each_row_has_its_own_licences(spark, tmp_path):
    rows = [(None, "mit license"), (None, "x"), (3, "x"), (3, "the apache license"), (4, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.base_labels) for r in document_licenses(spark, str(tmp_path)).collect()}
    assert found == {(None, 2, 1, 0, "mit"), (None, 1, 0, None, ""), (3, 1, 0, None, ""), (3, 3, 1, 1, "apache"), (4, 0, 0, None, "")}
