"""Score texts for toxicity with a factorization machine over hashed terms.

A text's terms are its distinct words and their first letters, which catch inflected and invented
forms. A linear model adds up one weight per term. The factorization machine also gives each term
a short vector, and each pair of terms adds the product of theirs: an insult beside the mention of
a group can weigh more than both do alone.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.training import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
SPACE = 1 << 22
TERMS = 2000
FACTORS = 6
RARE = 5
CACHED_WORDS = 400_000


def word_terms(word: str) -> list[int]:
    """Hashes of a word and of its first letters, if it is longer."""
    return [zlib.crc32(t.encode()) % SPACE for t in (word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n))]


def text_terms(text: str | None) -> list[int]:
    return sorted({t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)})


@dataclass
class ToxicityModel:
    """terms: place of each known term's hash; weights and factors by place."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, present: np.ndarray) -> np.ndarray:
        """Over 0/1 rows; pairs of terms come from (sum of vectors)^2 minus the sum of squares."""
        pairs = (present @ self.factors) ** 2 - present @ self.factors ** 2
        return self.bias + present @ self.weights + pairs.sum(1) / 2

    @classmethod
    def fit(cls, docs: list[np.ndarray], toxic: np.ndarray, steps: int = 200) -> ToxicityModel:
        """Keep the terms that tell the classes apart best, then minimise the logistic loss."""
        if not len(docs) or toxic.all() or not toxic.any():
            rate = (toxic.sum() + 1) / (len(docs) + 4) if not len(docs) or not toxic.all() else 0.9
            return cls({}, float(np.log(rate / (1 - rate))), np.zeros(0, np.float32), np.zeros((0, FACTORS), np.float32))
        by_class = [np.bincount(np.concatenate([d for d, t in zip(docs, toxic) if t == c]), minlength=SPACE) / (toxic == c).sum()
                    for c in (False, True)]
        seen = np.bincount(np.concatenate(docs), minlength=SPACE)
        gap = np.where(seen < RARE, 0, np.abs(np.sqrt(by_class[1]) - np.sqrt(by_class[0])))
        chosen = np.flatnonzero(gap)[np.argsort(-gap[np.flatnonzero(gap)], kind="stable")[:TERMS]]
        terms = {int(t): i for i, t in enumerate(chosen)}
        x = np.zeros((len(docs), len(terms)), dtype=np.float32)
        for row, d in zip(x, docs):
            row[[terms[t] for t in d.tolist() if t in terms]] = 1
        rng = np.random.default_rng(5)
        model = cls(terms, 0.0, np.zeros(len(terms), np.float32), rng.normal(0, 0.01, (len(terms), FACTORS)).astype(np.float32))
        y, share = toxic.astype(np.float32), np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())).astype(np.float32)
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1, np.float32), model.weights, model.factors)]
        for step in range(1, steps + 1):
            error = share * (1 / (1 + np.exp(-np.clip(model.margin(x), -30, 30))) - y) / len(x)
            sums = x @ model.factors
            slopes = (np.array([error.sum()]), error @ x + 1e-4 * model.weights,
                      x.T @ (error[:, None] * sums) - (error @ x)[:, None] * model.factors + 1e-3 * model.factors)
            moves = []
            for slope, (first, second) in zip(slopes, state):  # Adam
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                moves.append(0.03 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8))
            model.bias -= float(moves[0][0])
            model.weights -= moves[1]
            model.factors -= moves[2]
        return model


class Scorer:
    """Scores whole texts; remembers which known terms a word has."""

    def __init__(self, model: ToxicityModel):
        self.model, self.places = model, {}

    def score(self, text: str | None) -> float:
        words, known = set(WORD.findall((text or "").lower())), self.places
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = tuple(self.model.terms[t] for t in word_terms(w) if t in self.model.terms)
        here = sorted({p for w in words for p in known[w]})
        sums, squares = self.model.factors[here].sum(0), (self.model.factors[here] ** 2).sum(0)
        margin = self.model.bias + self.model.weights[here].sum() + float((sums ** 2 - squares).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 2500, id_col: str = "doc_id",
                         text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most about ``per_class`` whole labelled texts of each class.

    Labels without a document, null labels and null texts are skipped. Without examples of both
    classes the model gives every text the same score.
    """
    marked = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where("doc_id IS NOT NULL").distinct()
    chosen = bounded_sample(marked, "label", "doc_id", per_class)  # bounded, so it can go to every task
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    to_terms = F.pandas_udf(lambda t: pd.Series([np.array(text_terms(x), dtype="<i4").tobytes() for x in t]), "binary")
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", to_terms("text").alias("terms")).toPandas()
    sample = sample.sort_values(["doc_id", "terms"])  # the same model however the rows arrive
    return ToxicityModel.fit([np.frombuffer(t, dtype="<i4") for t in sample["terms"]], sample["label"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that a text is toxic. Null and empty texts get the bias alone."""
    def score(texts: pd.Series) -> pd.Series:
        scorer = Scorer(model)
        return pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, F.pandas_udf(score, "double")(text_col))
