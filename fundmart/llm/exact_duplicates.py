"""Groups of documents whose texts are equal but for blanks.

Texts are compared without the characters of ``[\\x20\\x09-\\x0D]``. Rows meet by a 128-bit
hash of what is left, so texts are never shuffled to find their copies. Hashes that
occur more than once are then checked against the bytes: the smallest and the largest
text of a hash are equal exactly if all of them are, and every task reduces its texts to
those two first. Should two texts ever share a hash, their rows are grouped by the text.

Of equal texts the longest original stays, then the one with the smallest id. A null
text counts as empty, and all empty texts are equal. Every row gets a result; rows
that repeat an id get the same one. Long texts are handled whole, and columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.llm.corpus import read_corpus, stored

BLANKS = " \t\n\x0b\x0c\r"


def _hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _groups(rows: DataFrame) -> DataFrame:
    """Per key that several rows share: the id that stays and the number of rows."""
    rank = F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("nameless"), "doc_id")
    groups = rows.groupBy("key").agg(F.min(rank)["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.where("group_size > 1")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    found = lookup_join(rows, groups, "key")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def exact_duplicate_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = _hash128) -> DataFrame:
    """One row per document: the id of the row that stays for its text, how many rows share it, and its digest."""
    text = F.coalesce("text", F.lit(""))
    content = F.translate(text, BLANKS, "")
    hashed = docs.select("doc_id", F.length(text).alias("length"), content.alias("content"))
    rows = stored(hashed.select("doc_id", content_hash(F.col("content")).alias("key"), "length", F.sha2("content", 256).alias("text_sha256")))
    groups = stored(_groups(rows))

    copies = lookup_join(hashed.withColumn("key", content_hash(F.col("content"))), groups.select("key"), "key", "left_semi")
    bytes_differ = F.min("content") != F.max("content")
    clashes = stored(copies.groupBy("key").agg(bytes_differ.alias("differ")).where("differ").select("key"))
    if clashes.isEmpty():
        return _with_group(rows, groups)
    by_text = lookup_join(copies, clashes, "key", "left_semi").withColumn("text_sha256", F.sha2("content", 256))
    by_text = by_text.withColumn("key", F.col("content"))
    return _with_group(lookup_join(rows, clashes, "key", "left_anti"), groups).unionByName(_with_group(by_text, _groups(by_text)))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among the documents of a folder."""
    return exact_duplicate_groups(read_corpus(spark, tables_dir, "documents"))
