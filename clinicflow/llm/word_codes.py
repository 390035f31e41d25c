"""64-bit hashes of the words of many texts at once, and of runs of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
PORTION_BYTES = 4_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes; their order counts."""
    return mixed(left * np.uint64(BASE) + right)


def powers(count: int, base: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(max(count - 1, 0), base, dtype=np.uint64)))


def portions(texts: pa.Array, most: int = PORTION_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The texts at most ``most`` bytes at a time (or one longer text), each portion with the number of texts before it."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    begin, size = 0, 0
    for i, length in enumerate(sizes.tolist()):
        if i > begin and size + length > most:
            yield begin, texts.slice(begin, i - begin)
            begin, size = i, 0
        size += length
    if len(texts):
        yield begin, texts.slice(begin)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of string ``texts`` without a null, their hashes, and the index of the text each stands in.

    Words are parted by ASCII white space. The hash of a word is a polynomial in its bytes, taken for
    all words together as differences of running sums.
    """
    lists = pc.ascii_split_whitespace(texts)
    of_text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at either end leaves empty words
    if not filled.all():
        words, of_text = words.filter(pa.array(filled)), of_text[filled]
    if not len(words):
        return words, np.zeros(0, dtype=np.uint64), of_text
    ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]].astype(np.uint64) + np.uint64(1)
    ends = ends - ends[0]
    sums = np.append(np.uint64(0), np.cumsum(letters * powers(len(letters), BASE), dtype=np.uint64))
    shift = powers(len(letters) + 1, pow(BASE, -1, 1 << 64))[ends[:-1]]
    return words, mixed((sums[ends[1:]] - sums[ends[:-1]]) * shift), of_text
