"""Grade documents with an ordinal regression on hashed text features.

Rated documents carry one of three ordered grades: toxic, poor and good. One set of
weights over hashed words and word shapes gives every text a position on a line, and two
ordered thresholds cut the line into the grades (a cumulative-link model). The model
yields the expected grade and the probability of each upper tail; documents whose
probability of being good is too low are rejected.

The model is fitted on a bounded number of rated documents, chosen by hash. Their
features, not their texts, come to the Spark driver; all other work runs in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.llm.corpus import map_texts, read_corpus, stored
from fundmart.llm.textblocks import NOT_ALPHANUMERIC, TextBlock, mixed

GRADES = 3
WORD_BUCKETS = 1 << 18
SHAPES = 512
SHAPE_WEIGHT = 8.0
RATED_DOCUMENTS = 12_000
"""At most this many rated documents are used to fit the model."""
MIN_DOCUMENTS = 10
"""Words of fewer rated documents get no weight."""
STEPS, STEP_SIZE, PENALTY = 100, 0.1, 3e-4
MIN_GOOD = 0.5

_SHAPE_BITS = np.full(256, 64, np.uint8)
for _bit, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#*$%&|<>", b".,;:'\"()-")):
    _SHAPE_BITS[list(_bytes)] = 1 << _bit
_SHAPE_BITS[0x80:] = 1


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every feature that a text has, ordered by row.

    Each distinct word counts once, however long the text. Each word shape (which kinds
    of characters occur in a word, and whether it repeats the word before) counts by
    its share of the text's words.
    """
    starts, ends = block.words(NOT_ALPHANUMERIC)
    rows = block.row_of(starts).astype(np.uint64)
    buckets = mixed(block.hashes(starts, ends, lower=True)) % np.uint64(WORD_BUCKETS)
    words = np.unique(rows * np.uint64(WORD_BUCKETS) + buckets)

    starts, ends = block.words()
    rows = block.row_of(starts)
    shapes = np.zeros(0, np.int64)
    if len(starts):
        kinds = np.append(_SHAPE_BITS[block.data], np.uint8(0))
        kinds[:-1][block.data <= 0x20] = 0
        shapes = np.bitwise_or.reduceat(kinds, starts).astype(np.int64)
        hashes = block.hashes(starts, ends)
        shapes[1:] += 128 * ((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
    shared, count = np.unique(rows * SHAPES + shapes, return_counts=True)
    share = count / np.bincount(rows, minlength=block.rows)[shared // SHAPES]

    row = np.concatenate(((words // np.uint64(WORD_BUCKETS)).astype(np.int64), shared // SHAPES))
    feature = np.concatenate(((words % np.uint64(WORD_BUCKETS)).astype(np.int64), WORD_BUCKETS + shared % SHAPES))
    value = np.concatenate((np.ones(len(words)), SHAPE_WEIGHT * share))
    return row, feature, value


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    """Feature weights and ascending thresholds; grade > k has probability logistic(position - threshold k)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, positions: np.ndarray) -> np.ndarray:
        """Probability of a grade above 0, above 1 and so on, per row."""
        return _logistic(positions[:, None] - self.thresholds)

    def positions(self, block: TextBlock) -> np.ndarray:
        row, feature, value = features(block)
        return np.bincount(row, weights=self.weights[feature] * value, minlength=block.rows)


def fit_ordinal(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by Adam steps over all rows.

    The second threshold is the first plus an exponential, which keeps them in order.
    """
    used, columns = np.unique(feature, return_inverse=True)
    often = np.bincount(columns) >= MIN_DOCUMENTS
    kept = often[columns]
    row, columns, value = row[kept], columns[kept], value[kept]
    counts = np.array([(grades > k).mean() for k in range(GRADES - 1)]).clip(0.01, 0.99)
    starts = np.log(1 / counts - 1)
    theta = np.concatenate((np.zeros(len(used)), [starts[0], np.log(max(starts[1] - starts[0], 0.1))]))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    n = len(grades)
    for step in range(1, STEPS + 1):
        position = np.bincount(row, weights=theta[columns] * value, minlength=n)
        cuts = np.array([theta[-2], theta[-2] + np.exp(theta[-1])])
        above = np.column_stack((np.ones(n), _logistic(position[:, None] - cuts), np.zeros(n)))
        slope = above * (1 - above)
        chance = np.maximum(above[np.arange(n), grades] - above[np.arange(n), grades + 1], 1e-9)
        lower, upper = slope[np.arange(n), grades] / chance, slope[np.arange(n), grades + 1] / chance
        by_position = -(lower - upper) / n
        by_cut = [(np.sum(lower[grades == k + 1]) - np.sum(upper[grades == k])) / n for k in range(GRADES - 1)]
        gradient = np.bincount(columns, weights=by_position[row] * value, minlength=len(used)) + PENALTY * theta[:-2]
        gradient = np.concatenate((gradient, [by_cut[0] + by_cut[1], by_cut[1] * np.exp(theta[-1])]))
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= STEP_SIZE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(WORD_BUCKETS + SHAPES)
    weights[used] = theta[:-2]
    return OrdinalModel(weights, np.array([theta[-2], theta[-2] + np.exp(theta[-1])]))


def rated_features(documents: DataFrame, ratings: DataFrame, limit: int = RATED_DOCUMENTS) -> pa.Table:
    """``grade``, ``features`` and ``values`` of at most ``limit`` rated documents, chosen by hash.

    A document with several ratings gets the lowest; ratings with nulls are left out.
    """
    ratings = ratings.select("doc_id", "grade").dropna().groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = stored(ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        row, feature, value = features(block)
        order = np.argsort(row, kind="stable")
        ends = np.cumsum(np.bincount(row, minlength=block.rows))
        offsets = np.concatenate(([0], ends)).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values[order]))
        return {"grade": rows.column("grade"), "features": lists(feature.astype(np.int32)), "values": lists(value.astype(np.float32))}

    return map_texts(texts, columns, "grade int, features array<int>, values array<float>").toArrow()


def train_classifier(documents: DataFrame, ratings: DataFrame, limit: int = RATED_DOCUMENTS) -> OrdinalModel | None:
    """The fitted model, or None when the rated documents don't show at least two grades."""
    rated = rated_features(documents, ratings, limit)
    grades = rated["grade"].to_numpy().astype(np.int64)
    if len(np.unique(grades)) < 2:
        return None
    lists = rated["features"].combine_chunks()
    row = np.repeat(np.arange(len(grades)), lists.value_lengths().to_numpy())
    model = fit_ordinal(row, lists.flatten().to_numpy(), rated["values"].combine_chunks().flatten().to_numpy(), grades)
    del rated, lists, row
    pa.default_memory_pool().release_unused()  # the driver goes on to plan other jobs
    return model


def grade_documents(documents: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``expected_grade`` (0 to 2), ``p_not_toxic``, ``p_good`` and ``kept`` of every document.

    A null or empty text is rated by the thresholds alone. Without a model nothing is
    known: the estimates are null and every document is kept.
    """
    if model is None:
        unknown = [F.lit(None).cast("double").alias(name) for name in ("expected_grade", "p_not_toxic", "p_good")]
        return documents.select("doc_id", *unknown, F.lit(True).alias("kept"))

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        tails = model.tails(model.positions(block))
        return {
            "doc_id": rows.column("doc_id"), "expected_grade": tails.sum(axis=1), "p_not_toxic": tails[:, 0], "p_good": tails[:, 1],
            "kept": tails[:, 1] >= MIN_GOOD,
        }

    schema = "doc_id long, expected_grade double, p_not_toxic double, p_good double, kept boolean"
    return map_texts(documents.select("doc_id", "text"), columns, schema)


def keep_good(documents: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """The documents, with their own columns, that ``grade_documents`` would keep."""
    documents = documents.select("doc_id", "text", "lang", "source", "n_chars")
    if model is None:
        return documents

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        good = pa.array(model.tails(model.positions(block))[:, 1] >= MIN_GOOD)
        return {name: rows.column(name).filter(good) for name in rows.schema.names}

    return map_texts(documents, columns, "doc_id long, text string, lang string, source string, n_chars long")


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for toxic documents, 1 for poor ones, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade all documents with a model fitted on the labelled ones."""
    documents = read_corpus(spark, tables_dir, "documents")
    return grade_documents(documents, train_classifier(documents, label_grades(read_corpus(spark, tables_dir, "labels"))))
