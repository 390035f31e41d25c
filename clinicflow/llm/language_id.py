"""Identify a text's language in two steps: the family first, then the language within it.

Related languages share most letter sequences, so one flat classifier spends its weights on the
easy differences. Here linear support vector machines part the families, and further machines,
one for each pair of languages in a family, only learn what sets close relatives apart. All of
them read the same profile of hashed byte trigrams and vote; ties go to the larger margin.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.training import bounded_sample

FEATURES = 4096
LETTER = re.compile(r"[^\W\d_]")
# ISO 639-1 codes by family; languages that are missing here form one more family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bg", "mk"],
}
# Bytes of ASCII that aren't letters count as a space; the bytes of other characters stay.
LETTER_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def profile(text: str) -> np.ndarray:
    """Damped counts of the hashed byte trigrams of the whole lower-cased text, scaled to length one."""
    b = LETTER_BYTES[np.frombuffer(f"  {text} ".lower().encode("utf-8", "replace"), dtype=np.uint8)]
    grams = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    counts = np.sqrt(np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def train_svm(x: np.ndarray, positive: np.ndarray, epochs: int = 20, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear support vector machine by averaged stochastic subgradients."""
    rng = np.random.default_rng(3)
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.mean(), 1e-6), 0.5 / max(1 - positive.mean(), 1e-6)).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    w, mean, step = np.zeros(x.shape[1], dtype=np.float32), np.zeros(x.shape[1]), 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // 32)):
            step += 1
            wrong = rows[y[rows] * (x[rows] @ w) < 1]
            rate = 20 / (1 + 0.01 * step)
            w = w * (1 - rate * penalty) + rate / len(rows) * ((y[wrong] * share[wrong]) @ x[wrong])
            mean += (w - mean) / step
    return mean.astype(np.float32)


@dataclass
class LanguageModel:
    """Machines that part the families, and those that part the languages of each family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray, families: dict[str, list[str]]) -> LanguageModel:
        family_of = {lang: name for name, members in families.items() for lang in members}
        groups = np.array([family_of.get(lang, "other") for lang in langs], dtype=object)
        model = cls({g: sorted(set(langs[groups == g])) for g in sorted(set(groups))})
        levels = [(groups, list(model.families))] + [(langs, members) for members in model.families.values()]
        for labels, names in levels:
            for a, b in combinations(names, 2):
                rows = (labels == a) | (labels == b)
                model.machines[a, b] = train_svm(x[rows], labels[rows] == a)
        return model

    def vote(self, names: list[str], x: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs, and how surely it won its closest one."""
        wins, margins = dict.fromkeys(names, 0.0), dict.fromkeys(names, np.inf)
        for a, b in combinations(names, 2):
            weights = self.machines[a, b]
            margin = float(x @ weights[:-1] + weights[-1])
            for name, own in ((a, margin), (b, -margin)):
                wins[name] += (own > 0) + 1e-3 * np.tanh(own)
                margins[name] = min(margins[name], own)
        best = max(names, key=lambda n: (wins[n], n))
        return best, float(1 / (1 + np.exp(-3 * margins[best])))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not LETTER.search(text or ""):
            return "und", 0.0
        x = profile(text)
        family, sure = self.vote(list(self.families), x)
        lang, surer = self.vote(self.families[family], x)
        return lang, sure * surer


def train_language_model(docs: DataFrame, per_language: int = 1500, families: dict[str, list[str]] | None = None,
                         id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on at most about ``per_language`` whole texts of each language; rows without a language are skipped.

    Without any labelled text the model answers ``und`` for all.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    to_profile = F.pandas_udf(lambda texts: pd.Series([profile(t).tobytes() for t in texts]), "binary")
    sample = (bounded_sample(rows.where("text IS NOT NULL"), "lang", "doc_id", per_language)
              .select("doc_id", "lang", to_profile("text").alias("profile")).toPandas())
    sample = sample.sort_values(["doc_id", "lang"])  # the same model however the rows arrive
    x = np.frombuffer(b"".join(sample["profile"]), dtype=np.float32).reshape(-1, FEATURES)
    return LanguageModel.fit(x, sample["lang"].to_numpy(dtype=object), FAMILIES if families is None else families)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``: a struct of the language and a score from 0 to 1.

    Null texts and those without a letter get ``und`` and score 0.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn("language", F.pandas_udf(predict, "lang string, score double")(text_col))
