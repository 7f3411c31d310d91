"""Helpers for reading texts inside Arrow-batched tasks.

Words are maximal runs of characters other than the space and the ASCII
control characters tab to carriage return.  ``bytes.split()`` splits UTF-8
bytes on exactly these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa

WORD = r"[^ \t-\r]+"
"""Pattern of a word, for Java's and Python's regular expressions alike."""

SLICE_CHARS = 1_000_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)
"""An odd number, so multiplying by it can be undone modulo 2**64."""
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """``(position of the first text, texts)`` in runs of about ``chars`` characters.

    Python objects for every word of a whole Arrow batch would need many times
    its size, so callers work through it in such runs.  A single longer text is
    a run of its own.  A null text is given as the empty text.
    """
    start, total, run = 0, 0, []
    for i, value in enumerate(texts):
        text = value.as_py() or ""
        if run and total + len(text) > chars:
            yield start, run
            start, total, run = i, 0, []
        run.append(text)
        total += len(text)
    if run:
        yield start, run


class Memo(dict):
    """What ``of`` gives for each key, remembered for up to ``limit`` keys or so.

    Word frequencies are steep, so most look-ups are hits.  ``trim`` is called
    between runs of texts and empties a memo that has outgrown its limit.
    """

    def __init__(self, of: Callable, limit: int = 500_000) -> None:
        super().__init__()
        self.of, self.limit = of, limit

    def __missing__(self, key: object) -> object:
        value = self[key] = self.of(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers in which every bit depends on all."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: np.uint64, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
BARE = bytes.maketrans((ascii_uppercase + punctuation).encode(), (ascii_lowercase + " " * len(punctuation)).encode())
"""Like LOWER, and ASCII punctuation separates words as spaces do."""


def word_hashes(texts: list[str], table: bytes = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, counts)``: 64-bit hashes of all words in order, and each text's number of words.

    ``table`` translates the texts' bytes first.  All words are hashed together: the hash of a word is
    a polynomial in its bytes, read off running sums over the joined texts.
    """
    encoded = [t.encode("utf-8", "surrogatepass").translate(table) for t in texts]
    joined = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    if not len(joined):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~IS_SPACE[joined]
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    bits = max(21, len(joined).bit_length())
    sums = np.cumsum(BYTE_CODES[joined] * _powers(FACTOR, bits)[:len(joined)])
    words = (sums[ends - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * _powers(
        INVERSE, bits)[starts]
    last = np.cumsum(sizes)
    upto = np.searchsorted(starts, last)
    return mix(words), np.diff(upto, prepend=0)
