"""Mix sources to target weights with nested hash thresholds.

Every document has a fixed hash. A source's share is the documents below a threshold,
plus whole repeats where its target exceeds its size. The threshold comes from a
histogram of words by source and hash bucket: the budget is crossed in one bucket, and
only that bucket is split further. Nothing is sorted, reruns agree, and a smaller budget
always takes a subset of a larger one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.llm.corpus import map_texts, read_corpus, stored
from fundmart.llm.textblocks import TextBlock

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
LEVEL_BITS = (16, 16, 31)
"""Bits of the 63-bit hash that each histogram level resolves; the last level is exact."""
ROUNDS = 4
TOLERANCE = 0.001


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and a 63-bit ``position`` for every document.

    ``key`` stands for the source in joins, where a null source equals itself.
    """
    hashed = documents.select("doc_id", "source", "text", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("position"))

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        size = np.bincount(block.row_of(block.words()[0]), minlength=block.rows)
        return {"doc_id": rows.column("doc_id"), "source": rows.column("source"), "position": rows.column("position"), "size": size}

    sized = map_texts(hashed, columns, "doc_id long, source string, position long, size long")
    return sized.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))


def ranked_sources(sizes: DataFrame) -> DataFrame:
    """Total size and rank of every source, in code point order with null last.

    Ranks come from range partitions and their row counts, so a table of many sources
    is never gathered in one task.
    """
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    placed = stored(totals.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before, n = [], 0
    for row in placed.groupBy("part").count().orderBy("part").collect():
        before += [F.lit(row["part"]), F.lit(n)]
        n += row["count"]
    offset = F.element_at(F.create_map(*before), F.col("part")) if before else F.lit(0)
    in_part = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return placed.select("key", "source_size", (in_part + offset).alias("rank"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target``; the targets add up to the size of all sources.

    Targets are in proportion to the weights but stop at ``max_repeats`` times the
    source's size. What is cut off goes to the other sources by weight, until none is
    above its limit.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stored(sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats)))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    unit, at_limit = 0.0, -1
    while True:
        above = F.col("limit") <= unit * F.col("weight")
        row = sources.agg(
            F.count_if(above).alias("at_limit"),
            F.sum(F.when(above, F.col("limit")).otherwise(0.0)).alias("limited"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row["at_limit"] == at_limit or not row["open"]:
            return sources.select("key", "source_size", F.least("limit", unit * F.col("weight")).alias("target"))
        at_limit, unit = row["at_limit"], (total - row["limited"]) / row["open"]


def hash_thresholds(documents: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per ``key`` the ``threshold`` whose lower documents fill the ``budget``, and what is ``left`` of it.

    ``documents`` has ``key``, ``position`` and ``size``. A key whose documents all fit
    gets no row. Each level sums words by bucket and goes on with the one bucket in
    which the budget is crossed.
    """
    bits_left = sum(LEVEL_BITS)
    for bits in LEVEL_BITS:
        bits_left -= bits
        bucketed = documents.withColumn("bucket", F.shiftright("position", bits_left))
        histogram = bucketed.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
        running = histogram.withColumn("before", F.sum("words").over(Window.partitionBy("key").orderBy("bucket")) - F.col("words"))
        crossed = running.join(budgets, "key").where("before + words > budget").groupBy("key").agg(F.min_by(F.struct("bucket", "before", "budget"), "bucket").alias("at"))
        edge = stored(crossed.select("key", F.col("at.bucket").alias("bucket"), (F.col("at.budget") - F.col("at.before")).alias("budget")))
        documents = lookup_join(bucketed, edge.select("key", "bucket"), ["key", "bucket"], "inner").select("key", "position", "size")
        budgets = edge.select("key", "budget")
    return edge.select("key", F.col("bucket").alias("threshold"), F.col("budget").alias("left"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted.

    A document is taken once for every whole time that its source's target exceeds the
    source's size, and once more below the source's thresholds. A long document may
    leave a gap to the target; up to three further thresholds fill it with documents
    that fit, until every source is within a thousandth. A null text has no words, a
    null source is a source of its own, and rows equal in id and text share their fate.
    """
    sizes = stored(document_sizes(documents.select("doc_id", "source", "text")))
    targets = source_targets(ranked_sources(sizes), weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(targets.withColumn("repeats", repeats).select(
        "*", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("left"), F.array().cast("array<struct<fits:double,below:bigint>>").alias("cuts")
    ))
    is_taken = F.exists("cuts", lambda cut: (F.col("size") <= cut["fits"]) & (F.col("position") < cut["below"]))
    for _ in range(ROUNDS):
        gap = sources.agg(F.max(F.when(F.col("target") > 0, F.col("left") / F.col("target")))).first()[0]
        if not gap or gap <= TOLERANCE:
            break
        fits = F.when(F.size("cuts") == 0, F.lit(float("inf"))).otherwise(F.col("left"))
        limits = sources.select("key", "cuts", fits.alias("fits"))
        open_documents = lookup_join(sizes, limits, "key", "inner").where((F.col("size") > 0) & (F.col("size") <= F.col("fits")) & ~is_taken)
        open_documents = open_documents.select("key", "position", "size")
        found = hash_thresholds(open_documents, sources.select("key", F.col("left").alias("budget")))
        fitting = open_documents.groupBy("key").agg(F.sum("size").alias("fitting"))
        cut = F.struct(fits.alias("fits"), F.coalesce("threshold", F.lit(2**63 - 1)).alias("below"))
        sources = stored(
            sources.join(found.withColumnRenamed("left", "rest"), "key", "left").join(fitting, "key", "left")
            .withColumn("cuts", F.array_append("cuts", cut))
            .withColumn("left", F.coalesce("rest", F.col("left") - F.coalesce("fitting", F.lit(0)))).select(*sources.columns)
        )
    taken = F.col("size") * (F.col("repeats") + is_taken.cast("long"))
    return lookup_join(sizes, sources, "key", "inner").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents, weighing the sources 5, 2, 1 and so on in code point order."""
    return mix_sources(read_corpus(spark, tables_dir, "documents"))
