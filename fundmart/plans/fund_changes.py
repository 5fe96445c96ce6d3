"""Keeping the stored fund dimension and cash-flow fact up to date when the fund feed changes.

The fact depends on the fund feed only through how often a fund is listed. When that
changes, the rows of the funds concerned are written anew into a table of their own,
``fct_cash_flow_changes``; every other row stays where it is, in ``fct_cash_flow_base``. The
view ``fct_cash_flow`` reads a fund's rows from the former if it is there, and from the
latter otherwise. ``store_fact`` builds the base anew and with it takes all changes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.operators import marts
from fundmart.plans.warehouse import Warehouse

BASE, CHANGES, FACT = "fct_cash_flow_base", "fct_cash_flow_changes", "fct_cash_flow"


def _fact_with_fund(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """The fact's columns and the ``fund_id`` that each row was booked on, also where no such fund is listed."""
    named = transactions.select("*", F.struct("transaction_id", "fund_id").alias("_booked"))
    return marts.fct_cash_flow(named.withColumn("transaction_id", F.col("_booked")), dim).select(
        F.col("transaction_id.fund_id").alias("fund_id"), F.col("transaction_id.transaction_id").alias("transaction_id"),
        *marts.FCT_CASH_FLOW_COLUMNS[1:])


def store_fact(wh: Warehouse) -> DataFrame:
    """Store ``fct_cash_flow`` from the stored ``raw_transactions`` and ``dim_fund``, ready for changes."""
    rows = _fact_with_fund(wh.table("raw_transactions"), wh.table("dim_fund"))
    wh.replace_table(rows, BASE)
    wh.replace_table(rows.limit(0), CHANGES)
    columns, db = ", ".join(marts.FCT_CASH_FLOW_COLUMNS), f"`{wh.database}`"
    wh.spark.sql(f"""
        CREATE OR REPLACE VIEW {db}.{FACT} AS
        SELECT {columns} FROM {db}.{BASE} b LEFT ANTI JOIN (SELECT DISTINCT fund_id FROM {db}.{CHANGES}) c ON b.fund_id = c.fund_id
        UNION ALL SELECT {columns} FROM {db}.{CHANGES}""")
    return wh.table(FACT)


def _listings(dim: DataFrame, name: str) -> DataFrame:
    return dim.where("fund_id IS NOT NULL").groupBy("fund_id").agg(F.count(F.lit(1)).alias(name))


def apply_fund_changes(wh: Warehouse, funds: DataFrame) -> DataFrame:
    """Bring ``dim_fund`` and ``fct_cash_flow`` up to date with the fund feed ``funds``.

    Transactions of a new fund gain its key, those of a removed fund stay once without
    one, and those of a fund listed several times appear as often. The load log gets the
    fact rows removed and added. New versions are written before a view names them, so a
    failed run leaves the earlier tables readable; repeating a run changes nothing.
    """
    dim = marts.dim_fund(funds)
    copies = _listings(wh.table("dim_fund"), "before").join(_listings(dim, "after"), "fund_id", "full").na.fill(0)
    changed = wh.replace_table(copies.where("before <> after"), "changed_funds")
    if not changed.isEmpty():
        transactions = wh.table("raw_transactions")
        touched = changed.select("fund_id").union(wh.table(CHANGES).select("fund_id")).distinct()
        rows = lookup_join(transactions, touched, "fund_id", "left_semi", materialize=True)
        counts = lookup_join(transactions.select("fund_id"), changed, "fund_id", "inner").agg(
            *[F.coalesce(F.sum(F.greatest(c, F.lit(1))), F.lit(0)).cast("bigint").alias(c) for c in ("before", "after")]).first()
        wh.replace_table(_fact_with_fund(rows, dim), CHANGES)
        wh.log([{"table_name": FACT, "rows": counts["before"], "source": "fund changes: rows removed"},
                {"table_name": FACT, "rows": counts["after"], "source": "fund changes: rows added"}])
    wh.replace_table(dim, "dim_fund")
    return wh.table(FACT)
