"""Words of many texts at once, as numpy columns.

The word operators work on Arrow batches: the texts of a batch lie in one byte
buffer, and words, shingles and windows are found with array operations over
that buffer. A word is a run of bytes other than space and 0x09-0x0D, so words
are the matches of ``[^\\x20\\x09-\\x0D]+`` in the text. Hashes are polynomial
(Rabin-Karp) modulo 2**64 over randomised byte codes, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix finaliser)."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_POWERS = powers(BASE, BLOCK + 1)
_INVERSES = powers(INVERSE, BLOCK + 1)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of a run of texts: ``begin``/``end`` bytes, ``codes`` (64-bit hashes), ``at`` (n + 1 word offsets)."""

    begin: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.at)


def split_words(raw: np.ndarray, offsets: np.ndarray, lower: bool = False, hashed: bool = True) -> Words:
    """Find and hash every word; ``lower`` treats A-Z as a-z. Memory beyond the result is bounded by a block."""
    codes = LOWER_CODES if lower else CODES
    inner = np.unique(offsets[1:-1])
    begins, ends, hashes = [], [], []
    lo, n = 0, len(raw)
    carry = None  # begin of a word that goes on over the block's end
    while lo < n:
        hi = min(lo + BLOCK, n)
        filled = np.zeros(hi - lo + 2, np.int8)
        filled[1:-1] = ~SPACE[raw[lo:hi]]
        change = np.diff(filled)
        begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        # A text's first word starts anew even where the text before ends without white space.
        cuts = inner[np.searchsorted(inner, lo, "right"): np.searchsorted(inner, hi, "left")] - lo
        cuts = cuts[(filled[cuts] == 1) & (filled[cuts + 1] == 1)]
        if len(cuts):
            begin, end = np.sort(np.concatenate([begin, cuts])), np.sort(np.concatenate([end, cuts]))
        if hi < n and len(end) and end[-1] == hi - lo:
            if begin[-1] > 0:  # leave the last word for the next block
                hi = lo + int(begin[-1])
                begin, end = begin[:-1], end[:-1]
            else:  # one word fills the block: take it whole
                rest = np.concatenate([np.flatnonzero(SPACE[raw[hi:]])[:1] + hi, inner[np.searchsorted(inner, hi):][:1], [n]])
                hi = int(rest.min())
                end = np.array([hi - lo])
        if len(begin):
            if hashed:
                m = hi - lo
                power, inverse = (_POWERS, _INVERSES) if m <= BLOCK else (powers(BASE, m), powers(INVERSE, m))
                sums = np.zeros(m + 1, np.uint64)
                np.cumsum(codes[raw[lo:hi]] * power[:m], out=sums[1:])
                hashes.append(mix((sums[end] - sums[begin]) * inverse[begin]))
            begins.append(begin + lo)
            ends.append(end + lo)
        lo = hi
    none = np.zeros(0, np.int64)
    begin = np.concatenate(begins) if begins else none
    return Words(begin, np.concatenate(ends) if ends else none,
                 np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.searchsorted(begin, offsets))


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive codes, one per start; windows may cross texts (see ``window_starts``)."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if width <= 8:
        out = codes[:n].copy()
        for k in range(1, width):
            out *= BASE
            out += codes[k: k + n]
        return mix(out)
    out = np.empty(n, np.uint64)
    for lo in range(0, n, BLOCK - width):
        part = codes[lo: lo + BLOCK - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        m = min(len(part) - width + 1, n - lo)
        out[lo: lo + m] = (sums[width: width + m] - sums[:m]) * _INVERSES[:m]
    return mix(out)


def inside(at: np.ndarray, width: int, n: int) -> np.ndarray:
    """Mask of the ``n`` window starts whose ``width`` words lie in one text."""
    out = np.ones(n, bool)
    for k in range(1, width):
        cut = at[1:-1] - k
        out[cut[(cut >= 0) & (cut < n)]] = False
    return out


def slices(offsets: np.ndarray, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Runs of texts holding at most ``most`` bytes each (one text at least)."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def join_words(raw: np.ndarray, words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts made of each text's kept words, joined by one space."""
    counts = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.at])
    begin, end = words.begin[keep], words.end[keep]
    last = np.cumsum(counts)[counts > 0] - 1
    stop = end + 1
    stop[last] -= 1  # no space after a text's last kept word
    change = np.zeros(len(raw) + 2, np.int32)
    np.add.at(change, begin, 1)
    np.add.at(change, stop, -1)
    taken = np.cumsum(change[:-2]) > 0
    out = np.where(SPACE[raw], np.uint8(0x20), raw)[taken]
    sizes = np.concatenate([[0], np.cumsum(stop - begin)])
    return out, sizes[np.concatenate([[0], np.cumsum(counts)])]


def text_array(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column over bytes and offsets."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw)))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int, weight: str | None = None) -> Iterator[pa.Table]:
    """Cut rows that are sorted by ``key`` into tables of whole groups.

    A table is passed on once its rows (or the sum of ``weight``) reach
    ``most``, so it exceeds that by one group and one batch at most.
    """
    kept: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if size >= most and batch.num_rows:
            keys = batch.column(key).to_numpy()
            last = kept[-1].column(key)[-1].as_py()
            other = keys != last
            if other.any():
                cut = int(np.argmax(other))
                yield pa.Table.from_batches([*kept, batch.slice(0, cut)]).combine_chunks()
                batch, kept, size = batch.slice(cut), [], 0
        if batch.num_rows:
            kept.append(batch)
            size += int(batch.column(weight).to_numpy().sum()) if weight else batch.num_rows
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()
