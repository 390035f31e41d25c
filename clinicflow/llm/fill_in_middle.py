"""Turn documents into fill-in-the-middle examples: a text with its middle moved to the end.

A document is cut at two of its token boundaries. Its boundaries are kept as a compressed set that
selects the k-th one directly, so no list of tokens is built, however long the text. What happens
to a document depends on its id alone, so every run gives the same examples.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.boundary_sets import BoundarySet

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
RESULT = "form string, n long, prefix_chars long, middle_chars long, output string"


def token_boundaries(text: str) -> BoundarySet:
    """Offsets between tokens, both ends of the text included. A run of ASCII letters is one token, any other character too."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = (codes | 32) - 97 < 26  # unsigned: smaller codes wrap around
    inside = np.zeros(len(codes) + 1, dtype=bool)
    inside[1:-1] = letter[1:] & letter[:-1]
    return BoundarySet(np.flatnonzero(~inside))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def rearrange(text: str, doc_id: int | None, seed: int, percent: int, spm_percent: int) -> tuple:
    """form, tokens, characters of prefix and middle, and output of one document."""
    boundaries = token_boundaries(text)
    n = len(boundaries) - 1
    one, two, moved, order = draws(doc_id, seed)
    if not text or any(m in text for m in MARKERS) or moved % 100 >= percent:
        return "plain", n, None, None, text
    first, last = (boundaries.select(k) for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < spm_percent:
        return "spm", n, first, last - first, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return "psm", n, first, last - first, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def restore(output: str, form: str) -> str:
    """The document that ``output`` was made from."""
    if form == "plain":
        return output
    outer, _, middle = output.partition(MIDDLE)
    if form == "psm":
        prefix, _, suffix = outer.removeprefix(PREFIX).partition(SUFFIX)
    else:
        suffix, _, prefix = outer.removeprefix(SUFFIX).partition(PREFIX)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame, percent: int = 90, spm_percent: int = 20, seed: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", out_col: str = "fim") -> DataFrame:
    """``docs`` with a struct ``out_col``: form, n, prefix_chars, middle_chars and output.

    ``n`` is the number of tokens. ``percent`` of the documents are moved around: ``spm_percent`` of
    those put the suffix first (spm), the others the prefix (psm). The rest stay plain, as do empty
    and null texts and those that hold a marker themselves; their two lengths are null. Rows that
    share an id draw the same numbers, and so do all rows without an id.
    """
    def apply(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [rearrange(text, None if i is None else int(i), seed, percent, spm_percent) for i, text in zip(ids, texts)]
        out = pd.DataFrame(rows, columns=[field.split()[0] for field in RESULT.split(", ")])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # Ids travel as text: pandas would turn whole numbers beside a null into floats.
    return docs.withColumn(out_col, F.pandas_udf(apply, RESULT)(
        F.col(id_col).cast("string"), F.coalesce(F.col(text_col), F.lit(""))))


def restored_text(fim_col: str = "fim") -> Column:
    """The original text, rebuilt from the output and form in ``fim_col``."""
    def rebuild(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f) for o, f in zip(outputs, forms)], dtype=object)

    return F.pandas_udf(rebuild, "string")(f"{fim_col}.output", f"{fim_col}.form")
