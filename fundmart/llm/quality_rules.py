"""Quality rules: does a text read more like trusted documents than like the raw corpus?

Two multinomials over hashed words and word pairs are counted, one over the trusted
documents and one over the whole corpus. A document's score is the mean log-likelihood
ratio of its n-grams under the two. Documents below a fixed score, very short ones and
ones made mostly of repeated phrases are rejected.

The counts are vectors of fixed length: each task sums its own, Spark adds them per
bucket, and the finished model (half a megabyte) goes to the tasks of the scoring pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.llm.corpus import map_texts, read_corpus
from fundmart.llm.textblocks import TextBlock, mixed, shingles, text_blocks

BUCKETS = 1 << 16
SMOOTHING = 10.0
"""Added to the observed and to the expected trusted count of each bucket, so rare n-grams weigh little."""
MIN_SCORE = -0.12
MIN_WORDS = 50
TRUSTED_BROADCAST_ROWS = 1_000_000
"""Trusted ids are broadcast up to this many (8 bytes each), beyond it joined by a shuffle."""

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def ngram_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and every pair of neighbouring words."""
    starts, ends = block.words()
    rows = block.row_of(starts)
    words = block.hashes(starts, ends)
    pairs, pair_rows, _ = shingles(words, rows, block.rows, 2)
    hashed = np.concatenate((mixed(words), pairs))
    return (hashed >> np.uint64(48)).astype(np.int64) % BUCKETS, np.concatenate((rows, pair_rows))


def ngram_counts(documents: DataFrame) -> DataFrame:
    """``bucket``, ``raw`` and ``trusted`` n-gram counts over all ``documents`` (``text``, ``is_trusted``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                buckets, at = ngram_buckets(block)
                good = batch.column("is_trusted")[rows].to_numpy(zero_copy_only=False).astype(bool)
                raw += np.bincount(buckets, minlength=BUCKETS)
                trusted += np.bincount(buckets[good[at]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": seen.astype(np.int32), "raw": raw[seen], "trusted": trusted[seen]})

    counted = documents.select("text", "is_trusted").mapInArrow(count, "bucket int, raw long, trusted long")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of trusted over raw probability per bucket; all zero without trusted documents."""
    rows = counts.toArrow()
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    at = rows["bucket"].to_numpy()
    raw[at], trusted[at] = rows["raw"].to_numpy(), rows["trusted"].to_numpy()
    if not trusted.sum():
        return np.zeros(BUCKETS)
    expected = raw * (trusted.sum() / raw.sum())
    return np.log((trusted + SMOOTHING) / (expected + SMOOTHING))


def rule_columns(block: TextBlock, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """The counts, the base rule and the score of every text in a block."""
    starts, ends = block.words()
    rows = block.row_of(starts)
    n_words = np.bincount(rows, minlength=block.rows)
    in_word = np.zeros(len(block.data) + 1, np.int8)
    in_word[starts] = 1
    in_word[ends] -= 1
    first_bytes = (block.data & 0xC0) != 0x80
    word_chars = block.counts((np.cumsum(in_word[:-1], dtype=np.int8) == 1) & first_bytes)

    line_starts, line_ends = block.lines()
    words_before = np.searchsorted(starts, [line_starts, line_ends])
    with_word = words_before[1] > words_before[0]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_rows = block.row_of(line_starts)
    lines = np.rec.fromarrays((line_rows, block.hashes(line_starts, line_ends)))
    distinct_rows = np.unique(lines)["f0"] if len(lines) else line_rows
    n_dup_lines = np.bincount(line_rows, minlength=block.rows) - np.bincount(distinct_rows, minlength=block.rows)

    triples, triple_rows, at = shingles(block.hashes(starts, ends), rows, block.rows, 3)
    whole = n_words[triple_rows] >= 3
    keys, at = mixed(triples[whole] + mixed(triple_rows[whole].astype(np.uint64))), at[whole]
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(starts) + 1, bool)
    if len(repeated):
        found = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        hits = at[repeated[found] == keys]
        for k in range(3):
            covered[hits + k] = True
    n_repeat_words = np.bincount(rows[covered[:-1]], minlength=block.rows)

    buckets, ngram_rows = ngram_buckets(block)
    totals = np.bincount(ngram_rows, weights=ratios[buckets], minlength=block.rows)
    score = totals / np.maximum(np.bincount(ngram_rows, minlength=block.rows), 1)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > 50 * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": block.counts(SYMBOLS[block.data]),
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": failed,
        "score": score, "kept": ~failed & (score >= MIN_SCORE),
    }


def apply_quality_rules(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Counts, score and verdict for every document.

    ``documents`` has ``doc_id`` and ``text``; ``trusted_ids`` has ``doc_id``. A null or
    empty text has no words and fails the base rule. Repeated rows are judged alike,
    each on its own. Without any trusted document every score is 0 and only the base
    rule decides.
    """
    documents = documents.select("doc_id", "text")
    trusted = trusted_ids.select("doc_id").dropna().distinct().withColumn("is_trusted", F.lit(True))
    marked = lookup_join(documents, trusted, "doc_id", limit=TRUSTED_BROADCAST_ROWS)
    ratios = log_ratios(ngram_counts(marked.withColumn("is_trusted", F.coalesce("is_trusted", F.lit(False)))))
    return map_texts(
        documents,
        lambda block, rows: {"doc_id": rows.column("doc_id"), **rule_columns(block, ratios)},
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, score double",
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents against those labelled as good and not toxic."""
    labels = read_corpus(spark, tables_dir, "labels")
    return apply_quality_rules(read_corpus(spark, tables_dir, "documents"), labels.where("quality = 1 and toxic = 0"))
