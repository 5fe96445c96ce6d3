"""Data-quality checks that return their verdict as a one-row DataFrame.

Each check reads a finished table and reports; none raises or rolls back.
The verdict is a column of the same plan, so only one row per check reaches
the driver when a caller collects it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.schemas import ACCEPTED_TYPES

SEVERITY_ERROR = "ERROR"
SEVERITY_WARN = "WARN"


def unique(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Grain check: ``duplicate_ids`` counts key values that occur more than once.

    Null is one value of its own, so two rows with a null key are one duplicate.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("duplicate_ids")).select(
        (F.col("duplicate_ids") == 0).alias("passed"), "duplicate_ids"
    )


def accepted_values(df: DataFrame, column: str, values: Iterable[str] = ACCEPTED_TYPES) -> DataFrame:
    """Accepted-values check: ``invalid_rows`` counts non-null values outside ``values``.

    Comparison is exact; null passes, as ``NOT IN`` yields unknown.
    """
    invalid = F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return df.agg(invalid.alias("invalid_rows")).select(
        (F.col("invalid_rows") == 0).alias("passed"), F.col("invalid_rows").cast("bigint")
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Not-null check: ``null_rows`` counts rows where ``column`` is null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_rows")).select(
        (F.col("null_rows") == 0).alias("passed"), F.col("null_rows").cast("bigint")
    )


def _side_totals(df: DataFrame, amount: str, side: str) -> DataFrame:
    """Rows of one side tagged for a shared aggregation: side, exact amount, non-finite flag."""
    a = F.col(amount)
    if dict(df.dtypes)[amount] in ("double", "float"):
        # Floating sums depend on partitioning; sum exactly, and treat any
        # non-finite value as a mismatch (NaN would otherwise cast to null).
        finite = ~F.isnan(a) & ~a.isin(float("inf"), float("-inf"))
        exact, bad = F.when(finite, a.cast("decimal(28,6)")), a.isNotNull() & ~finite
    else:
        exact, bad = a.cast("decimal(28,6)"), F.lit(False)
    return df.select(F.lit(side).alias("_side"), exact.alias("_amount"), bad.alias("_bad"))


def reconcile(source: DataFrame, target: DataFrame, amount: str = "amount") -> DataFrame:
    """Reconciliation: row counts and exact amount totals agree between two tables.

    Both sides feed one global aggregation (a union, partially aggregated in
    every task), so the check is a single pass with no join. Two null totals
    count as equal, so two empty tables reconcile. Amounts are reported as
    doubles; the comparison uses the exact sums.
    """
    rows = _side_totals(source, amount, "s").unionByName(_side_totals(target, amount, "t"))
    is_s, is_t = F.col("_side") == "s", F.col("_side") == "t"
    totals = rows.agg(
        F.count_if(is_s).alias("source_rows"),
        F.count_if(is_t).alias("target_rows"),
        F.sum(F.when(is_s, F.col("_amount"))).alias("source_amount"),
        F.sum(F.when(is_t, F.col("_amount"))).alias("target_amount"),
        F.count_if(F.col("_bad")).alias("_bad"),
    )
    passed = (
        (F.col("source_rows") == F.col("target_rows"))
        & F.col("source_amount").eqNullSafe(F.col("target_amount"))
        & (F.col("_bad") == 0)
    )
    return totals.select(
        passed.alias("passed"),
        F.col("source_rows").cast("bigint"),
        F.col("target_rows").cast("bigint"),
        F.col("source_amount").cast("double"),
        F.col("target_amount").cast("double"),
    )


def report(table_name: str, results: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """All check results of one table, one row per check and metric.

    ``results`` holds ``(check_name, severity, one-row result)``; every column
    of a result except ``passed`` becomes a metric row with its value as double.
    """
    parts = []
    for check_name, severity, result in results:
        metrics = [c for c in result.columns if c != "passed"]
        long = result.select(
            "passed",
            F.explode(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
            ])).alias("m"),
        )
        parts.append(long.select(
            F.lit(table_name).alias("table_name"),
            F.lit(check_name).alias("check_name"),
            F.lit(severity).alias("severity"),
            "passed",
            F.col("m.metric").alias("metric"),
            F.col("m.value").alias("value"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_checks(raw_transactions: DataFrame, fact: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """The three checks run on the cash-flow fact after each build."""
    return [
        ("fct_cash_flow_grain", SEVERITY_ERROR, unique(fact, "transaction_id")),
        ("fct_cash_flow_valid_types", SEVERITY_ERROR, accepted_values(fact, "txn_type")),
        ("fct_cash_flow_reconciles_to_source", SEVERITY_ERROR, reconcile(raw_transactions, fact)),
    ]
