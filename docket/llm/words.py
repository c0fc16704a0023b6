"""Words, lines and word windows of Arrow text columns, found and hashed with
numpy over whole batches instead of one text at a time.

A hash is 64 bits wide and the same in every process. Positions refer to the
UTF-8 bytes of the column's buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; numpy needs about 30 times that.
SLICE_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 19

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
NOT_NEWLINE = _BYTES != 10
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]  # A-Z hash like a-z
_STEP = 0x9E3779B97F4A7C15


class Spans(NamedTuple):
    """Runs of bytes: ``start``, ``end`` and ``hash`` of each, and ``first``,
    by text the index of its first run, with the number of runs at the end."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of the text that each run lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the step, and of its inverse modulo 2**64."""
    both = [np.full(n, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 1 << 64))]
    for x in both:
        x[0] = 1
        np.cumprod(x, out=x)
    return both


def buffer(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each text begins in them. Null is empty."""
    text = pc.fill_null(text, "") if text.null_count else text
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = text.buffers()
    kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
    at = np.frombuffer(places, kind)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def spans(text: pa.Array, inside: np.ndarray, fold_case: bool = False) -> Spans:
    """The longest runs of bytes that are ``inside``, within each text."""
    data, at = buffer(text)
    codes = _FOLDED if fold_case else _CODES
    starts, ends, hashes = [], [], []
    low, stop = at[0], at[-1]
    while low < stop:
        high = min(low + SEGMENT_BYTES, stop)
        while high < stop and inside[data[high]] and inside[data[high - 1]]:  # never cut a run
            outside = np.flatnonzero(~inside[data[high : high + SEGMENT_BYTES]])
            high = min(high + (outside[0] if len(outside) else SEGMENT_BYTES), stop)
        part = data[low:high]
        kept = inside[part]
        opens, closes = kept.copy(), kept.copy()
        opens[1:] &= ~kept[:-1]
        closes[:-1] &= ~kept[1:]
        borders = at[np.searchsorted(at, low, "right") : np.searchsorted(at, high)] - low
        opens[borders] = kept[borders]
        closes[borders - 1] = kept[borders - 1]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        powers, inverses = _powers(max(2 * SEGMENT_BYTES, 1 << int(len(part)).bit_length()))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers[: len(part)], out=total[1:])
        starts.append(s + low)
        ends.append(e + low)
        hashes.append(mix((total[e] - total[s]) * inverses[s]))
        low = high
    start, end, found = (np.concatenate(x) if x else np.zeros(0, kind)
                         for x, kind in ((starts, np.int64), (ends, np.int64), (hashes, np.uint64)))
    return Spans(start, end, found, np.searchsorted(start, at))


def windows(words: Spans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of each run of ``length`` words of
    one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = words.text
    at = np.flatnonzero(text[:n] == text[length - 1 :])
    found = np.full(len(at), length, np.uint64)
    for i in range(length):
        found = (found + words.hash[at + i]) * np.uint64(_STEP)
    return at, mix(found)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of ``text``, whole rows each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(piece)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def bytes_per_text(counted: np.ndarray, text: pa.Array) -> np.ndarray:
    """How many bytes of each text are ``counted``."""
    data, at = buffer(text)
    total, filled = np.zeros(len(at) - 1, np.int64), np.diff(at) > 0
    if filled.any():
        total[filled] = np.add.reduceat(counted[data[at[0] : at[-1]]], at[:-1][filled] - at[0], dtype=np.int64)
    return total


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's runs."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
