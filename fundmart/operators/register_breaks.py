"""Matching the unit register with the transactions behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.operators.versions import current_transactions

UNIT_TYPES = ("capital_call", "redemption")


def unit_register_breaks(units: DataFrame, transactions: DataFrame) -> DataFrame:
    """Register entries that don't match their transaction, and capital calls without an entry.

    ``reason`` names the first mismatch of an entry: ``no_transaction``, ``wrong_type``
    (only capital calls and redemptions change units), ``wrong_investor`` or
    ``wrong_fund``; ``no_units`` marks a capital call that no entry names. Two nulls
    match each other. Restated transactions count by their newest version.

    Both sides are joined on the transaction id that the newest versions are already
    grouped by. Entries without an id never reach the join, however many there are.
    """
    entries = units.select("unit_entry_id", "transaction_id", "units", F.col("investor_id").alias("_investor"), F.col("fund_id").alias("_fund"))
    current = current_transactions(transactions).select("transaction_id", "investor_id", "fund_id", "txn_type", "amount", F.lit(True).alias("_booked"))
    joined = entries.where("transaction_id IS NOT NULL").join(current, "transaction_id", "full")
    reason = (
        F.when(F.col("_booked").isNull(), "no_transaction")
        .when(F.col("unit_entry_id").isNull(), F.when(F.col("txn_type") == "capital_call", "no_units"))
        .when(~F.coalesce(F.col("txn_type").isin(*UNIT_TYPES), F.lit(False)), "wrong_type")
        .when(~F.col("investor_id").eqNullSafe(F.col("_investor")), "wrong_investor")
        .when(~F.col("fund_id").eqNullSafe(F.col("_fund")), "wrong_fund")
    )
    columns = ["reason", "unit_entry_id", "transaction_id", "units", "amount"]
    breaks = joined.withColumn("reason", reason).where("reason IS NOT NULL").select(*columns)
    nameless = entries.where("transaction_id IS NULL").select(
        F.lit("no_transaction").alias("reason"), "unit_entry_id", "transaction_id", "units", F.lit(None).cast("decimal(18,2)").alias("amount"))
    return breaks.unionByName(nameless)
