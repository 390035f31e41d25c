"""Pack documents into fixed-length token sequences along a space-filling curve.

Every text becomes a vector of hashed byte 4-grams, which a fixed random projection takes to a
few dimensions. The position of that point on a Hilbert curve is the sort key: documents with
similar wording get nearby keys, so one range sort brings them together, and sequences are cut
from the sorted stream. Neighbours in a sequence therefore share vocabulary and topic.

Only the text crosses the shuffle. Tokens are made after it, once per document, while the
sorted partition streams through the packer, which holds one unfinished sequence at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4
BITS = 12
BUCKETS = 4096
CACHED_RUNS = 500_000
UNUSUAL_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def projection(dimensions: int = DIMENSIONS) -> np.ndarray:
    """The fixed random directions, one row for each hash bucket."""
    return np.random.default_rng(7).standard_normal((BUCKETS, dimensions)).astype(np.float32)


def text_point(text: str, directions: np.ndarray) -> np.ndarray:
    """A text's hashed 4-gram counts, damped and scaled to length one, in few dimensions."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return np.zeros(directions.shape[1], dtype=np.float32)
    grams = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)
    counts = np.sqrt(np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS))
    return (counts / np.linalg.norm(counts)).astype(np.float32) @ directions


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points, one per row, with ``bits`` per axis.

    From the top bit down, the axes are reflected or swapped as the curve turns inside the
    current cube; the Gray code of what remains is the position (Skilling, 2004).
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flips ^= np.where((x[n - 1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flips
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> b & 1
    return key


def curve_keys(texts: pd.Series) -> pd.Series:
    """The Hilbert key of each text; null and very short texts share one key."""
    directions = projection()
    points = np.array([text_point(t or "", directions) for t in texts], dtype=np.float32).reshape(-1, DIMENSIONS)
    # Coordinates of random unit vectors are close to normal, so +-3 holds nearly all of them.
    cells = np.clip((points + 3) * ((1 << BITS) / 6), 0, (1 << BITS) - 1)
    return pd.Series(hilbert_key(cells))


def merge_table(path: str):
    """A tokenizer file's merges as a tiktoken encoding, and the file's id for each of its ranks.

    The file marks a token at the end of a word with ``</w>``; here a zero byte closes each word
    and first joins the byte before it, which gives the same merges in the same order.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def raw(token: str) -> bytes:
        stem = token.removesuffix("</w>")
        return bytes(byte_of[c] for c in stem) + b"\0" * (stem != token)

    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    order = [bytes([b]) for b in range(256)] + [bytes([b, 0]) for b in range(1, 256)] + [raw(a + b) for a, b in pairs]
    order = list(dict.fromkeys(order))
    ids = {raw(token): i for token, i in model["vocab"].items()}
    encoding = tiktoken.Encoding("runs", pat_str=r"[^\x00]+\x00", special_tokens={},
                                 mergeable_ranks={token: rank for rank, token in enumerate(order)})
    return encoding, np.array([ids.get(t, 0) for t in order], dtype="<u4"), np.array([t[-1] == 0 for t in order])


class WordEncoder:
    """Token ids of whole texts, for tokenizers that lower-case, drop white space and part letters from signs.

    Such a tokenizer treats each run of letters or signs alone, so the ids of a run are made once
    and joined for every later use; runs of plain characters also skip the costly normalising
    steps, which would not change them. Words with other characters go to the tokenizer itself.
    The memory is bounded: it starts again when it is full.
    """

    RUNS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
    UNUSUAL = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]|<\|")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.merges, self.id_of, self.closes = merge_table(path)
        self.known: dict[str, bytes] = {}
        trial = "Été,  it's  7x großartig"
        if self.plain(trial) != self.whole(trial):
            raise ValueError(f"{path} does not treat runs of letters and signs one by one")

    def whole(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def plain(self, text: str) -> bytes:
        runs = self.RUNS.findall(text.lower())
        try:
            return b"".join([self.known[r] for r in runs])
        except KeyError:
            self.learn(set(runs))
            return b"".join([self.known[r] for r in runs])

    def learn(self, runs: set[str]) -> None:
        if len(self.known) > CACHED_RUNS:
            self.known = {}
        new = [r for r in runs if r not in self.known]
        ranks = self.merges.encode_to_numpy("\0".join(new) + "\0", disallowed_special=())
        ids, start = self.id_of[ranks].tobytes(), 0
        for run, end in zip(new, (4 * (np.flatnonzero(self.closes[ranks]) + 1)).tolist(), strict=True):
            self.known[run] = ids[start:end]
            start = end

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if not self.UNUSUAL.search(text):
            return self.plain(text)
        if any(c in text for c in UNUSUAL_SPACE):  # Python splits at these, the tokenizer doesn't
            return self.whole(text)
        return b"".join([self.whole(w) if self.UNUSUAL.search(w) else self.plain(w) for w in text.split()])


def cut(pieces: list[tuple], sizes: list[int]) -> Iterator[list[tuple]]:
    """Deal (doc_id, start, ids, doc_tokens) pieces out to sequences of the given sizes."""
    rest = list(reversed(pieces))
    for size in sizes:
        taken, room = [], size
        while room:
            doc, start, ids, total = rest.pop()
            n = len(ids) // 4
            if n > room:
                rest.append((doc, start + room, ids[4 * room:], total))
                ids, n = ids[: 4 * room], room
            taken.append((doc, start, ids, total))
            room -= n
        yield taken


def pack_partition(documents: Iterator[tuple[int, bytes]], capacity: int) -> Iterator[list[tuple]]:
    """Sequences of exactly ``capacity`` tokens, then the rest as powers of two without padding."""
    held, filled = [], 0
    for doc, ids in documents:
        total = len(ids) // 4
        held.append((doc, 0, ids, total))
        filled += total
        if filled >= capacity:
            full, left = divmod(filled, capacity)
            *sequences, held = [*cut(held, [capacity] * full + [left])] if left else [*cut(held, [capacity] * full), []]
            filled = left
            yield from sequences
    yield from cut(held, [1 << b for b in range(filled.bit_length() - 1, -1, -1) if filled >> b & 1])


def pack_along_curve(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token sequences of at most ``capacity`` ids, cut from the documents in curve order.

    One row per piece of a document: where it starts in the document, its ids (little-endian
    unsigned 32-bit), the document's token count, and its place in its sequence. Each text ends
    with ``end_id``. Sequences are full, except that the last tokens of a partition go to
    sequences whose lengths are powers of two, so nothing is padded. ``capacity`` should be a
    power of two as well.

    A null or empty text is a document of one token. Repeated rows are packed each time they
    occur. An empty table gives no rows. The tokenizer has to be one that drops white space;
    its file has to be readable on every executor.
    """
    key = F.pandas_udf(curve_keys, "long")
    # The second key divides large groups of copies between partitions.
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
               .withColumn("curve_key", key("text"))
               .repartitionByRange("curve_key", F.xxhash64("doc_id"))
               .sortWithinPartitions("curve_key", F.xxhash64("doc_id"), "doc_id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = WordEncoder(tokenizer_path), TaskContext.get().partitionId() << 40
        end = np.array([end_id], dtype="<u4").tobytes()
        documents = ((d, encoder.ids(t) + end) for b in batches
                     for d, t in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()))
        rows, size = [], 0
        for n, pieces in enumerate(pack_partition(documents, capacity)):
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids) // 4, ids, total, first + n, offset))
                offset += len(ids) // 4
            size += offset
            if size > 2_000_000:
                yield as_batch(rows)
                rows, size = [], 0
        if rows:
            yield as_batch(rows)

    return ordered.select("doc_id", "text").mapInArrow(pack, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
