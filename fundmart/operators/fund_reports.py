"""Quarterly fund reports: issued once after the quarter closes, reissued when what is known changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.columns import quarter_start
from fundmart.operators.versions import TRANSACTION_VERSION_ORDER
from fundmart.schemas import INFLOW_TYPES, MONEY_SUM

VERSION_ORDER = tuple(c for c in TRANSACTION_VERSION_ORDER if c != "memo")
SUMS = {"contributed": ("capital_call",), "fees": ("fee",), "distributed": INFLOW_TYPES}


def newest_by_month(records: DataFrame) -> DataFrame:
    """Of each transaction the newest version that became known in each ``known_month``, without the memo."""
    best = F.max(F.struct(*VERSION_ORDER)).alias("_best")
    return records.groupBy("transaction_id", "known_month").agg(best).select("transaction_id", "known_month", "_best.*")


def quarterly_issues(known: DataFrame, last_day: dt.date) -> DataFrame:
    """Every issue of every fund's quarterly report up to ``last_day``, the last day of a month.

    ``known`` comes from ``newest_by_month``. At the end of each month the newest version
    of each transaction known by then counts. A version adds its amount to its fund and
    quarter in the month it became known, or in the month after the quarter if that is
    later, and takes it out again when a newer one replaces it. A report is issued in the
    first month in which its fund has a transaction in the quarter, and then whenever the
    changes of a month do not cancel out. Rows without a fund or date belong to no report.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("known_month")
    versions = known.select(
        "known_month", F.lead("known_month").over(in_order).alias("replaced"), F.max(F.struct(*VERSION_ORDER)).over(in_order).alias("v"))
    amounts = {name: F.when(F.col("v.txn_type").isin(*types), F.col("v.amount")) for name, types in SUMS.items()}

    def change(month: str, sign: int):
        return F.struct(F.col(month).alias("month"), F.lit(sign).alias("transactions"),
                        *[(F.coalesce(a, F.lit(0)) * sign).cast(MONEY_SUM).alias(n) for n, a in amounts.items()])

    quarter_end = F.last_day(F.add_months(quarter_start("v.txn_date"), 2)).alias("quarter_end")
    changes = versions.where("v.fund_id IS NOT NULL AND v.txn_date IS NOT NULL").select(
        F.col("v.fund_id").alias("fund_id"), quarter_end, F.explode(F.array(change("known_month", 1), change("replaced", -1))).alias("c"),
    ).where("c.month IS NOT NULL").select("fund_id", "quarter_end", "c.*")

    keys = ["fund_id", "quarter_end"]
    due = F.greatest("month", F.date_add("quarter_end", 1)).alias("month")
    monthly = changes.select(*keys, due, "transactions", *SUMS).where(F.col("month") <= F.lit(last_day)).groupBy(*keys, "month").agg(
        F.sum("transactions").alias("transactions"), *[F.sum(n).cast(MONEY_SUM).alias(n) for n in SUMS])

    by_month = Window.partitionBy(*keys).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    states = monthly.select(
        *keys, "month", F.sum("transactions").over(so_far).alias("transactions"),
        *[F.sum(n).over(so_far).cast(MONEY_SUM).alias(n) for n in SUMS],
        F.expr(" OR ".join(f"{n} <> 0" for n in SUMS)).alias("changed"))
    opened = F.coalesce(F.max(F.col("transactions") > 0).over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    issues = states.withColumn("opened", opened).where("(opened AND changed) OR (NOT opened AND transactions > 0)")
    return issues.select(
        *keys, F.row_number().over(by_month).cast("bigint").alias("revision"), F.last_day("month").alias("issued_on"), *SUMS)
