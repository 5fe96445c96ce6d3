"""What the books showed at an earlier date: two time axes, booking month and month of knowledge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.columns import month_start, signed_amount, utc_date
from fundmart.operators.positions import LAST_MONTH
from fundmart.operators.series import running_series
from fundmart.operators.versions import TRANSACTION_VERSION_ORDER
from fundmart.schemas import CALENDAR_START, MONEY_SUM


def cash_flow_as_known(transactions: DataFrame, first: dt.date = CALENDAR_START, last: dt.date = LAST_MONTH) -> DataFrame:
    """Each booking month's net cash flow as the books showed it at every later month-end.

    Only versions that had arrived by then count, and of each transaction the newest of
    them. A version is valid from the month it arrived in until the month of the next
    one, so it adds its cash flow to its booking month in the former and takes it out
    again in the latter. These changes are summed per booking month and month of
    knowledge, and running totals over them give the books of every month-end, however
    far apart the two months are. ``first`` and ``last`` bound the booking months; the
    months of knowledge end with the latest arrival.
    """
    arrived = month_start(utc_date("received_at"))
    order = [c for c in TRANSACTION_VERSION_ORDER if c != "memo"]
    versions = transactions.groupBy("transaction_id", arrived.alias("known")).agg(F.max(F.struct(*order)).alias("v"))
    replaced = F.lead("known").over(Window.partitionBy("transaction_id").orderBy("known"))
    versions = versions.select(
        month_start("v.txn_date").alias("month"), signed_amount("v.txn_type", "v.amount").alias("cash_flow"), "known",
        replaced.alias("replaced"))
    changes = versions.where(F.col("month").between(F.lit(first), F.lit(last))).select("month", F.explode(F.array(
        F.struct("known", F.lit(1).alias("transactions"), F.col("cash_flow").cast(MONEY_SUM).alias("net_cash_flow")),
        F.struct(F.col("replaced").alias("known"), F.lit(-1).alias("transactions"), (-F.col("cash_flow")).cast(MONEY_SUM).alias("net_cash_flow")),
    )).alias("c")).select(
        "month", F.greatest("month", "c.known").alias("day"), F.lit(False).alias("opens"), "c.transactions", "c.net_cash_flow",
        F.col("c.net_cash_flow").alias("change"), F.col("c.known").alias("known")).where("known IS NOT NULL").drop("known")

    latest = transactions.select(F.max(arrived)).first()[0]
    months = transactions.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    seeds = months.select("month", F.col("month").alias("day"), F.lit(True).alias("opens"))
    books = running_series(
        changes.unionByName(seeds, allowMissingColumns=True), ["month"], "month", first, latest or dt.date.min,
        totals=["transactions", "net_cash_flow"], amounts=["change"])
    return books.select(
        "month", F.col("period").alias("known_month"), F.col("transactions").cast("bigint"),
        F.col("net_cash_flow").cast(MONEY_SUM), F.col("change").cast(MONEY_SUM))
