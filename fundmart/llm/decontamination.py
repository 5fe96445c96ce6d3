"""Find benchmark items inside documents, whole or slightly changed.

A document is read through windows as long as each item. Windows and items get 64-bit
SimHash fingerprints of their five-word shingles. Two fingerprints within the radius
agree in at least one of ``RADIUS + 1`` bit blocks, so an index on each block finds every
item near a window. The weighted shingles of window and item then decide exactly.

A window can only be similar to an item if nearly all of its shingles occur in the
benchmark, so windows without them are passed over before any fingerprint is made.
An item too short for a shingle is searched for as an exact run of words.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.llm.corpus import map_texts, read_corpus, stored
from fundmart.llm.textblocks import NOT_ALPHANUMERIC, TextBlock, shingles

SHINGLE_WORDS = 5
PERCENT = 80
RADIUS = 20
"""Bits in which fingerprints may differ: 3.6 standard deviations above what a similarity of 0.8 gives."""
ITEMS_AT_ONCE = 50_000
DROPPED_BROADCAST_ROWS = 1_000_000

_BLOCK_ENDS = [64 * (k + 1) // (RADIUS + 1) for k in range(RADIUS + 1)]


def text_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every lower-cased alphanumeric word."""
    starts, ends = block.words(NOT_ALPHANUMERIC)
    return block.hashes(starts, ends, lower=True), block.row_of(starts)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each run of shingles: every bit is what most of its shingles have there."""
    out = np.zeros(len(starts), np.uint64)
    for bit in range(64):
        ones = np.concatenate(([0], np.cumsum((hashes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        out |= (2 * (ones[ends] - ones[starts]) > ends - starts).astype(np.uint64) << np.uint64(bit)
    return out


def _block_keys(prints: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """For every bit block, a key of the item size and the block's bits."""
    keys, start = [], 0
    for end in _BLOCK_ENDS:
        keys.append(sizes * 16 + ((prints >> np.uint64(start)) & np.uint64((1 << (end - start)) - 1)).astype(np.int64))
        start = end
    return keys


class ItemIndex:
    """Benchmark items with their shingles, fingerprints and one sorted index per bit block."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        block = TextBlock(texts)
        words, word_rows = text_words(block)
        n_words = np.bincount(word_rows, minlength=block.rows)
        self.short = []
        """Length in words, hash in ascending order and id of the items shorter than a shingle."""
        for size in range(1, SHINGLE_WORDS):
            runs, run_rows, _ = shingles(words, word_rows, block.rows, size)
            whole = n_words[run_rows] == size
            order = np.argsort(runs[whole], kind="stable")
            if len(order):
                self.short.append((size, runs[whole][order], ids[run_rows[whole][order]]))
        long_enough = n_words[word_rows] >= SHINGLE_WORDS
        self.hashes, rows, _ = shingles(words[long_enough], word_rows[long_enough], block.rows, SHINGLE_WORDS)
        counts = np.bincount(rows, minlength=block.rows)
        ends = np.cumsum(counts)
        filled = counts > 0
        self.ids, self.starts, self.ends, self.sizes = ids[filled], (ends - counts)[filled], ends[filled], counts[filled]
        self.known = np.unique(self.hashes)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known >> np.uint64(42)] = True
        self.prints = fingerprints(self.hashes, self.starts, self.ends)
        self.blocks = [(order := np.argsort(keys, kind="stable"), keys[order]) for keys in _block_keys(self.prints, self.sizes)]

    def is_known(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each shingle occurs in any item."""
        found = self.maybe[hashes >> np.uint64(42)] if len(self.known) else np.zeros(len(hashes), bool)
        at = np.flatnonzero(found)
        near = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        found[at] = self.known[near] == hashes[at]
        return found

    def windows(self, hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and item size of all windows with enough known shingles; a short text is one window."""
        running = np.concatenate(([0], np.cumsum(self.is_known(hashes), dtype=np.int64)))
        count = np.bincount(rows, minlength=n_rows)
        first = np.cumsum(count) - count
        active = np.flatnonzero(running[first + count] > running[first])
        count, first = count[active], first[active]
        found = [np.zeros((3, 0), np.int64)]
        for size in np.unique(self.sizes).tolist():
            near = (100 + PERCENT) * running[first + count] - (100 + PERCENT) * running[first] >= PERCENT * (size + np.minimum(size, count))
            length, begin, total = np.minimum(size, count[near]), first[near], count[near]
            each = total - length + 1
            starts = np.arange(each.sum()) + np.repeat(begin - np.cumsum(each) + each, each)
            ends = starts + np.repeat(length, each)
            enough = (100 + PERCENT) * (running[ends] - running[starts]) >= PERCENT * (size + ends - starts)
            found.append(np.stack((starts[enough], ends[enough], np.full(enough.sum(), size))))
        return tuple(np.concatenate(found, axis=1))

    def near(self, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of window and item of equal size whose fingerprints are within the radius."""
        pairs = [np.zeros(0, np.int64)]
        for keys, (order, ordered) in zip(_block_keys(prints, sizes), self.blocks):
            low, high = np.searchsorted(ordered, keys, "left"), np.searchsorted(ordered, keys, "right")
            each = high - low
            window = np.repeat(np.arange(len(keys)), each)
            item = order[np.arange(each.sum()) + np.repeat(low - np.cumsum(each) + each, each)]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.ids) + item[close])
        found = np.unique(np.concatenate(pairs))
        return found // max(len(self.ids), 1), found % max(len(self.ids), 1)

    def exact_runs(self, words: np.ndarray, word_rows: np.ndarray, n_rows: int) -> list[tuple[int, int, int, float]]:
        """Row, item, first word and similarity of the first place of each short item in a text."""
        first_word = np.searchsorted(word_rows, np.arange(n_rows))
        found: dict[tuple[int, int], int] = {}
        for size, known, ids in self.short:
            runs, rows, at = shingles(words, word_rows, n_rows, size)
            low, high = np.searchsorted(known, runs, "left"), np.searchsorted(known, runs, "right")
            for k in np.flatnonzero(high > low).tolist():
                for item in ids[low[k] : high[k]].tolist():
                    found.setdefault((int(rows[k]), item), int(at[k] - first_word[rows[k]]))
        return [(row, item, word, 1.0) for (row, item), word in found.items()]

    def search(self, block: TextBlock) -> list[tuple[int, int, int, float]]:
        """Row, item, first word and similarity of the best window for each item found in a text."""
        words, word_rows = text_words(block)
        exact = self.exact_runs(words, word_rows, block.rows)
        hashes, rows, first_words = shingles(words, word_rows, block.rows, SHINGLE_WORDS)
        if not len(hashes) or not len(self.ids):
            return exact
        starts, ends, sizes = self.windows(hashes, rows, block.rows)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for window, item in zip(*(x.tolist() for x in self.near(fingerprints(hashes, starts, ends), sizes))):
            own, own_count = np.unique(hashes[starts[window] : ends[window]], return_counts=True)
            other, other_count = np.unique(self.hashes[self.starts[item] : self.ends[item]], return_counts=True)
            _, a, b = np.intersect1d(own, other, assume_unique=True, return_indices=True)
            shared = int(np.minimum(own_count[a], other_count[b]).sum())
            union = int(ends[window] - starts[window] + sizes[window]) - shared
            key, found = (int(rows[starts[window]]), item), (shared / union, -int(first_words[starts[window]] - first_words[np.searchsorted(rows, rows[starts[window]])]))
            if 100 * shared >= PERCENT * union and found > best.get(key, (0.0, 0)):
                best[key] = found
        return exact + [(row, int(self.ids[item]), -at, similarity) for (row, item), (similarity, at) in best.items()]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``similarity`` for every item found in a document.

    Similarity is the shared share of all five-word shingles, each as often as it
    occurs, and at least 0.8. An item of fewer than five words is found wherever its words
    stand one after another, and reported at the first such place. Null and empty texts match nothing; texts of any length are searched whole. Items are searched in blocks of a fixed
    number, each against all documents.
    """
    items = stored(benchmark.select("item_id", "text").dropna().distinct())
    passes = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    schema = "doc_id long, item_id long, first_word long, similarity double"

    def found_in(part: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        index = ItemIndex(table["item_id"].to_numpy(), table["text"].combine_chunks())

        def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
            row, item, word, similarity = zip(*found) if (found := index.search(block)) else ((), (), (), ())
            ids = rows.column("doc_id").take(pa.array(row, pa.int64()))
            return {"doc_id": ids, "item_id": pa.array(item, pa.int64()), "first_word": pa.array(word, pa.int64()), "similarity": pa.array(similarity, pa.float64())}

        return map_texts(documents.select("doc_id", "text"), columns, schema)

    return reduce(DataFrame.union, [found_in(part) for part in range(passes)])


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found."""
    tainted = stored(find_benchmark_items(documents, benchmark).select("doc_id").distinct())
    return lookup_join(documents, tainted, "doc_id", "left_anti", limit=DROPPED_BROADCAST_ROWS)


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all documents for all benchmark items."""
    return find_benchmark_items(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
