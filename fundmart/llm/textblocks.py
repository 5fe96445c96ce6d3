"""Whole texts as NumPy arrays: words, lines and hashes of a batch at once.

Operators that read every byte of a corpus do so inside ``mapInArrow``. A
``TextBlock`` views the texts of some rows as one byte array in which each text ends
with a newline of its own, so words and lines never run from one text into the next.
Polynomial prefix hashes give the 64-bit hash of any byte span in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
"""Texts are handled in blocks of about this size; a longer text forms its own block."""

LONG_BYTES = 1 << 21
"""In blocks beyond this size, which hold one very long text, hashes are made stretch by stretch."""

ROW_BITS = 14
"""A block has fewer than ``2 ** ROW_BITS`` texts, so a row fits above a 50-bit hash."""

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``count``."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers_at(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base ** e`` modulo 2**64 for each exponent, from two short tables."""
    steps = int(exponents.max(initial=0)) // BLOCK_BYTES + 1
    return _powers(base, BLOCK_BYTES)[exponents % BLOCK_BYTES] * _powers(pow(base, BLOCK_BYTES, 2**64), steps)[exponents // BLOCK_BYTES]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit hash over all of its bits."""
    h = hashes ^ (hashes >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class ByteBlock:
    """Byte strings laid end to end in ``data``, each from its start to its end."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offset: int = 0):
        self.data, self.starts, self.ends, self.rows = data, starts, ends, len(starts)
        self.offset = offset
        """Where the block begins in its text, if it is a piece of one."""
        self._prefix: dict[bool, np.ndarray] = {}

    def _hashed(self, lower: bool) -> tuple[np.ndarray, np.ndarray]:
        """Prefix hashes, and the factors that make a span's hash independent of its place."""
        size = 1 << max(len(self.data), BLOCK_BYTES).bit_length()
        if lower not in self._prefix:
            terms = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data] * _powers(_BASE, size)[: len(self.data)]
            self._prefix[lower] = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return self._prefix[lower], _powers(pow(_BASE, -1, 2**64), size)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of byte spans; ``lower`` treats A-Z as a-z."""
        prefix, factors = self._hashed(lower)
        return (prefix[ends] - prefix[starts]) * factors[starts]

    def rolling(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position on that has as many."""
        prefix, factors = self._hashed(False)
        return (prefix[size:] - prefix[:-size]) * factors[: len(prefix) - size]


class TextBlock(ByteBlock):
    """The texts of a few rows; a null text is an empty one."""

    def __init__(self, texts: pa.Array):
        ended = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()),
            null_handling="replace", null_replacement="",
        )
        _, offsets, data = ended.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
        super().__init__(np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0], bounds[1:] - bounds[0] - 1)

    def _prefix_at(self, points: np.ndarray, lower: bool) -> np.ndarray:
        """Prefix hashes at ascending byte positions, without keeping those in between."""
        values, steps = _LOWER_VALUES if lower else _BYTE_VALUES, _powers(_BASE, BLOCK_BYTES)
        out, total, done = np.zeros(len(points), np.uint64), np.zeros(1, np.uint64), 0
        for begin in range(0, len(self.data), BLOCK_BYTES):
            part = self.data[begin : begin + BLOCK_BYTES]
            terms = values[part] * steps[: len(part)] * np.uint64(pow(_BASE, begin, 2**64))
            sums = np.concatenate((total, total + np.cumsum(terms, dtype=np.uint64)))
            until = int(np.searchsorted(points, begin + len(part), side="right"))
            out[done:until] = sums[points[done:until] - begin]
            total, done = sums[-1:], until
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of byte spans whose starts and ends ascend, such as words or lines."""
        if len(self.data) <= LONG_BYTES:
            return super().hashes(starts, ends, lower)
        return (self._prefix_at(ends, lower) - self._prefix_at(starts, lower)) * _powers_at(pow(_BASE, -1, 2**64), starts)

    def pieces(self, overlap: int) -> Iterator[ByteBlock]:
        """The block itself, or pieces of its one very long text.

        Each piece repeats the first ``overlap`` bytes of the next, so every string of
        ``overlap + 1`` bytes lies whole in exactly one piece.
        """
        if len(self.data) <= LONG_BYTES:
            yield self
            return
        for begin in range(0, max(int(self.ends[0]) - overlap, 1), BLOCK_BYTES):
            data = self.data[begin : min(begin + BLOCK_BYTES + overlap, int(self.ends[0]))]
            yield ByteBlock(data, np.zeros(1, np.int64), np.array([len(data)]), begin)

    def counts(self, selected: np.ndarray) -> np.ndarray:
        """How many of the bytes marked in ``selected`` each text has."""
        if len(self.data) > LONG_BYTES:
            return np.array([np.count_nonzero(selected[a:b]) for a, b in zip(self.starts.tolist(), self.ends.tolist())])
        running = np.concatenate(([0], np.cumsum(selected, dtype=np.int64)))
        return running[self.ends] - running[self.starts]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that each byte position, in ascending order, belongs to."""
        cuts = np.searchsorted(positions, self.starts)
        return np.repeat(np.arange(self.rows), np.diff(np.append(cuts, len(positions))))

    def words(self, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes that are no separators."""
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[1:] = ~separators[self.data]
        step = np.diff(inside)
        return np.flatnonzero(step == 1), np.flatnonzero(step == -1)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every newline-separated line."""
        ends = np.flatnonzero(self.data == 0x0A)
        return np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends, ends


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[slice, TextBlock]]:
    """Cut a column into blocks of whole texts; yields the rows and their block."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        limit = (sizes[begin - 1] if begin else 0) + BLOCK_BYTES
        end = min(begin + 2**ROW_BITS, max(begin + 1, int(np.searchsorted(sizes, limit, side="right"))))
        yield slice(begin, end), TextBlock(texts[begin:end])
        begin = end


def shingles(word_hashes: np.ndarray, word_rows: np.ndarray, rows: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with their row and first word.

    A text with fewer words, but at least one, gives one shingle of all its words.
    """
    n_words = np.bincount(word_rows, minlength=rows)
    first = np.concatenate(([0], np.cumsum(n_words)[:-1]))
    count = len(word_hashes)
    if not count:
        return word_hashes, word_rows, word_rows
    padded = np.concatenate((word_hashes, np.zeros(size - 1, np.uint64)))
    combined = np.zeros(count, np.uint64)
    for k in range(size):
        combined = combined * _WORD_BASE + padded[k : k + count]
    last = (first + n_words - size)[word_rows]
    at = np.arange(count)
    keep = at <= last
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    for row in short:
        total = np.uint64(n_words[row])
        for h in word_hashes[first[row] : first[row] + n_words[row]]:
            total = np.uint64((int(total) * int(_WORD_BASE) + int(h)) % 2**64)
        combined[first[row]] = total
    keep[first[short]] = True
    return mixed(combined[keep]), word_rows[keep], at[keep]


def shingle_sets(block: TextBlock, size: int, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, as ascending 50-bit ids, and where each text's end.

    Words are compared without regard to the case of A-Z. The ids of row ``i`` lie
    between ``bounds[i]`` and ``bounds[i + 1]``.
    """
    starts, ends = block.words(separators)
    ids, rows, _ = shingles(block.hashes(starts, ends, lower=True), block.row_of(starts), block.rows, size)
    row_shift, id_shift = np.uint64(64 - ROW_BITS), np.uint64(ROW_BITS)
    keyed = np.sort((rows.astype(np.uint64) << row_shift) | (ids >> id_shift))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])] if len(keyed) else keyed
    counts = np.bincount((keyed >> row_shift).astype(np.int64), minlength=block.rows)
    return keyed & ((np.uint64(1) << row_shift) - np.uint64(1)), np.concatenate(([0], np.cumsum(counts)))
