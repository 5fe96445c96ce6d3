"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

- Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  which merges fixed-size register arrays across partitions. Groups whose
  estimate is small are recounted exactly in a second pass restricted to
  those groups, so small counts are exact and large ones cost a sketch.
- Quantiles use ``percentile_approx`` (a mergeable Greenwald-Khanna summary).
- Heavy hitters use Misra-Gries summaries: each partition keeps at most k
  counters while it streams its Arrow batches, and the per-partition
  summaries are merged and pruned once (Agarwal et al., "Mergeable
  Summaries", PODS 2012). The error is at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.session import shared_dir


def approx_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rsd: float = 0.01,
    exact_below: int = 1000,
) -> DataFrame:
    """Per group: exact ``records`` and an estimate ``distinct`` of non-null ``value``.

    Estimates at or below ``exact_below`` are replaced by an exact count over
    just those groups, whose distinct values are few by construction.
    """
    keys = list(keys)
    est = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(value, rsd).alias("_est"),
    )
    # One row per group, read twice (to pick the small groups and for the
    # result): written once so the pass over ``df`` is not repeated.
    shared_dir(df.sparkSession)
    est = est.checkpoint(eager=True)
    small = est.where(F.col("_est") <= exact_below).select(*keys)
    exact = lookup_join(df.select(*keys, value), small, keys, "left_semi").groupBy(*keys).agg(
        F.count_distinct(value).alias("_exact")
    )
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left").select(
        *[est[k] for k in keys], "records", "_est", "_exact"
    )
    return joined.select(*keys, "records", F.coalesce("_exact", "_est").cast("bigint").alias("distinct"))


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per group: exact count ``n`` of non-null values and approximate quantiles.

    With ``accuracy`` A the rank error is at most n / A.
    """
    v = df.where(F.col(value).isNotNull())
    agg = v.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )
    dtype = dict(df.dtypes)[value]
    return agg.select(key, "n", *[F.col("_q")[i].cast(dtype).alias(f"q{i}") for i in range(len(quantiles))])


def _misra_gries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            n += len(batch)
            vc = batch[column].dropna().astype("int64").value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"key": counts.index.astype("int64"), "cnt": counts.values.astype("int64"), "n": 0})
        total = pd.DataFrame({"key": [None], "cnt": [0], "n": [n]})
        yield pd.concat([out, total], ignore_index=True).astype({"key": "Int64", "cnt": "int64", "n": "int64"})

    return summarize


def heavy_hitters(df: DataFrame, column: str, report_share: float = 0.005, k: int = 200) -> DataFrame:
    """Values holding at least about ``report_share`` of all rows, in one pass.

    ``records`` never exceeds the exact count and is at most N / (k + 1)
    below it. With k = 200 every value with 1% of the rows is reported and
    none with less than 0.5%.
    """
    parts = df.select(column).mapInPandas(_misra_gries(column, k), "key bigint, cnt bigint, n bigint")
    merged = parts.groupBy("key").agg(F.sum("cnt").alias("cnt"), F.sum("n").alias("n"))
    # The merged summaries are small (at most k + 1 counters per partition);
    # materialize them once so the data is read in a single pass.
    shared_dir(df.sparkSession)
    merged = merged.checkpoint(eager=True)
    n_total = merged.agg(F.sum("n")).first()[0] or 0
    cands = merged.where(F.col("key").isNotNull() & (F.col("cnt") > 0)).select("key", "cnt")
    # Prune once: subtract the (k+1)-th largest merged counter (0 if there are at most k).
    top = cands.orderBy(F.col("cnt").desc()).limit(k + 1).agg(F.min("cnt"), F.count(F.lit(1))).first()
    cut = top[0] if top[1] > k else 0
    est = cands.select(F.col("key").alias(column), (F.col("cnt") - F.lit(cut)).alias("records"))
    kept = est.where((F.col("records") > 0) & (F.col("records") >= F.lit(report_share * n_total)))
    return kept.select(
        column, F.col("records").cast("bigint"), (F.col("records") / F.lit(float(max(n_total, 1)))).alias("share")
    )

