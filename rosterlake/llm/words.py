"""Words: maximal runs of characters other than ASCII white space.

``word_count`` counts them in SQL.  The NumPy part works straight on the
UTF-8 bytes of an Arrow string column: white space is ASCII, so words can be
cut and hashed for thousands of texts at once without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Texts are hashed in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _room(size: int) -> int:
    return 1 << max(20, int(size).bit_length())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every ``codes[start:end]``, from one running sum."""
    up, down = _powers(_room(len(codes)))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Words:
    """Words of a slice of texts: byte ranges, hashes and each text's word range.

    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
        self.text_starts = offsets - offsets[0]
        inside = _IS_WORD[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.text_starts[(self.text_starts > 0) & (self.text_starts < len(inside))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.hashes = run_hashes((_FOLDED if fold_case else _CODES)[self.data], self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all windows of ``size`` consecutive words of one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(len(self.starts)) + size <= last)
        return at, run_hashes(self.hashes, at, at + size)

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """The text that each word position belongs to."""
        return np.searchsorted(self.first, word, side="right") - 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)
