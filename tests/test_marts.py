"""The fund dimension and the signed cash-flow fact on hand-written rows."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from fundmart.functions.columns import signed_amount
from fundmart.operators import marts
from fundmart.plans import cash_flow_reports
from fundmart.schemas import FEEDS

from conftest import FUNDS, TXNS


def _fact(spark, funds=FUNDS, txns=TXNS):
    t = spark.createDataFrame(txns, FEEDS["transaction_feed"])
    f = spark.createDataFrame(funds, FEEDS["fund_feed"])
    return marts.cash_flow_from_funds(t, f)


def test_sign_rule_is_exact_and_takes_the_investors_view(spark):
    rows = [("capital_call", "5.00"), ("fee", "5.00"), ("distribution", "5.00"), ("redemption", "5.00"),
            ("subscription", "5.00"), ("Capital_Call", "5.00"), (" fee", "5.00"), ("transfer", "5.00"),
            (None, "5.00"), ("fee", "-4.00"), ("capital_call", None), ("subscription", None)]
    df = spark.createDataFrame(rows, "kind string, amount string").select(
        "kind", F.col("amount").cast("decimal(18,2)").alias("amount"))
    got = [r[0] for r in df.select(signed_amount("kind", "amount")).collect()]
    want = [Decimal("-5.00"), Decimal("-5.00"), Decimal("5.00"), Decimal("5.00"), Decimal("0.00"), Decimal("0.00"),
            Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("4.00"), None, Decimal("0.00")]
    assert got == want
    assert dict(df.select(signed_amount("kind", "amount").alias("c")).dtypes)["c"] == "decimal(18,2)"


def test_surrogate_key_is_md5_of_the_id_text(spark):
    dim = marts.dim_fund(spark.createDataFrame(FUNDS, FEEDS["fund_feed"]))
    keys = {r["fund_id"]: r["fund_key"] for r in dim.collect()}
    assert keys[1] == hashlib.md5(b"1").hexdigest()
    assert list(dim.columns) == list(marts.DIM_FUND_COLUMNS)
    assert "inception_date" not in dim.columns


def test_fact_keeps_orphans_with_a_null_key(spark):
    fact = {r["transaction_id"]: r for r in _fact(spark).collect()}
    assert len(fact) == len(TXNS)
    assert fact[105]["fund_key"] is None  # fund 99 is unknown
    assert fact[106]["fund_key"] is None and fact[106]["cash_flow"] == Decimal("0.00")
    assert fact[109]["cash_flow"] is None  # null amount of a signed type
    assert fact[108]["cash_flow"] == Decimal("4.00")  # negative fee becomes an inflow
    assert fact[107]["cash_flow"] == Decimal("0.00")  # case matters


def test_repeated_fund_multiplies_its_transactions(spark):
    doubled = FUNDS + [FUNDS[0]]
    fact = _fact(spark, funds=doubled)
    per_txn = {r["transaction_id"]: r["count"] for r in fact.groupBy("transaction_id").count().collect()}
    assert per_txn[100] == 2 and per_txn[103] == 1 and per_txn[105] == 1


def test_net_cash_flow_by_fund(spark, feeds_dir):
    got = {r["fund_key"]: (r["transactions"], r["net_cash_flow"])
           for r in cash_flow_reports.net_cash_flow_by_fund(spark, feeds_dir).collect()}
    k1 = hashlib.md5(b"1").hexdigest()
    k2 = hashlib.md5(b"2").hexdigest()
    # fund 1: -1000 - 10 + 300 + null; fund 2: 50 + 0 + 0 + 4; orphans: -5 + 0
    assert got[k1] == (4, Decimal("-710.00"))
    assert got[k2] == (4, Decimal("54.00"))
    assert got[None] == (2, Decimal("-5.00"))
