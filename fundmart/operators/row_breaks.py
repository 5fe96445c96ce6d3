"""Finding the rows in which two versions of a table differ, where totals may agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.session import shared_dir

# Rows per bucket. A few rows each keep most buckets free of errors however large the table
# is; a small table has as many buckets as fit one small aggregation.
ROWS_PER_BUCKET = 64
LEAST_BUCKETS = 1 << 16


def _buckets_for(rows: DataFrame) -> int:
    return max(LEAST_BUCKETS, rows.count() // ROWS_PER_BUCKET)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _fingerprints(rows: DataFrame, key: str, buckets: int, sign: int) -> DataFrame:
    """Row count and sums of two row hashes per bucket; none depends on the order of rows."""
    # Nulls leave Spark's hashes unchanged, so each column also tells whether it is null.
    values = [*[F.col(c) for c in rows.columns], *[F.col(c).isNull() for c in rows.columns]]
    hashes = [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]
    return rows.groupBy(_bucket(key, buckets).alias("bucket")).agg(
        (F.count(F.lit(1)) * sign).alias("n"),
        *[(F.sum(h.cast("decimal(20,0)")) * sign).cast("decimal(38,0)").alias(f"h{k}") for k, h in enumerate(hashes)])


def differing_buckets(expected: DataFrame, stored: DataFrame, key: str, buckets: int) -> DataFrame:
    """``bucket`` of the rows, dealt by a hash of ``key``, in which the two tables differ.

    Both sides are reduced to one fingerprint per bucket before anything is shuffled.
    """
    both = _fingerprints(expected, key, buckets, 1).unionByName(_fingerprints(stored, key, buckets, -1))
    return both.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("h0").alias("h0"), F.sum("h1").alias("h1")).where(
        "n <> 0 OR h0 <> 0 OR h1 <> 0").select("bucket")


def row_breaks(expected: DataFrame, stored: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Distinct rows that the two tables hold in different numbers, with both numbers.

    Whole rows are compared, null equal to null, so a changed row shows twice: as
    expected and as stored. Errors that cancel in every total are found like any other.
    Rows are shuffled only from buckets whose fingerprints differ: a table without
    errors costs one pass that shuffles no rows. The number of buckets grows with the
    stored table unless given. ``key`` must be a column of both tables.
    """
    buckets = buckets or _buckets_for(stored)
    columns = expected.columns
    shared_dir(expected.sparkSession)
    differing = differing_buckets(expected, stored.select(*columns), key, buckets).checkpoint()

    def suspects(rows: DataFrame, side: str) -> DataFrame:
        other = ({"expected_rows", "stored_rows"} - {side}).pop()
        rows = lookup_join(rows.withColumn("bucket", _bucket(key, buckets)), differing, "bucket", "left_semi", limit=buckets)
        return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(side)).withColumn(other, F.lit(0).cast("bigint"))

    both = suspects(expected, "expected_rows").unionByName(suspects(stored, "stored_rows"))
    counts = both.groupBy(*columns).agg(F.sum("expected_rows").alias("expected_rows"), F.sum("stored_rows").alias("stored_rows"))
    return counts.where("expected_rows <> stored_rows")
