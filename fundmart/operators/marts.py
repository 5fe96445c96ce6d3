"""The star schema: the fund dimension and the signed cash-flow fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.functions.columns import signed_amount, surrogate_key
from fundmart.functions.joins import lookup_join

DIM_FUND_COLUMNS = ("fund_key", "fund_id", "fund_name", "asset_class", "structure", "manager", "vintage_year")
FCT_CASH_FLOW_COLUMNS = ("transaction_id", "investor_id", "fund_key", "txn_date", "txn_type", "amount", "cash_flow")


def dim_fund(funds: DataFrame) -> DataFrame:
    """One row per fund row, with a hashed surrogate key and without the inception date.

    Not deduplicated: a fund listed twice gives two rows.
    """
    return funds.select(
        surrogate_key("fund_id").alias("fund_key"),
        "fund_id", "fund_name", "asset_class", "structure", "manager", "vintage_year",
    )


def fct_cash_flow(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Each transaction with its fund's key and a cash flow signed from the investor's view.

    A left join on ``fund_id``: a fund listed twice doubles its transactions,
    and a transaction without a matching fund keeps one row with a null key.
    """
    keys = dim.select("fund_id", "fund_key").where(F.col("fund_id").isNotNull())
    joined = lookup_join(transactions, keys, "fund_id", "left")
    return joined.select(
        "transaction_id", "investor_id", "fund_key", "txn_date", "txn_type", "amount",
        signed_amount("txn_type", "amount").alias("cash_flow"),
    )


def cash_flow_from_funds(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """The fact built straight from the transaction and fund feeds."""
    return fct_cash_flow(transactions, dim_fund(funds))


def net_cash_flow(fact: DataFrame) -> DataFrame:
    """One row: the number of fact rows and the exact net cash flow, as a double."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("cash_flow").cast("double").alias("net_cash_flow"),
    )
