"""Hand-written edge cases with expected totals: signs, orphans, duplicates, checks, month replacement, CSV errors."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundmart.operators import checks, marts
from fundmart.plans.warehouse import Warehouse
from fundmart.schemas import FEEDS, FUND_FEED, INVESTOR_FEED, NAV_FEED
from fundmart.sources.delimited import read_delimited, write_delimited

D = Decimal


def _d(s):
    return dt.date.fromisoformat(s)


# Made-up funds for the test: ids 1 and 3 share a name.
FUNDS = [
    (1, "Same Name Fund", "Private Equity", "Drawdown", "M1", 2021, _d("2021-03-01")),
    (2, "Other Fund", "Real Estate", "Evergreen", "M2", 2022, _d("2022-01-01")),
    (3, "Same Name Fund", "Venture Capital", "Drawdown", "M3", 2023, _d("2023-01-01")),
]
AT = dt.datetime(2024, 4, 1)
TXNS = [
    (1, 10, 1, _d("2024-01-05"), "capital_call", D("1000.00")),
    (2, 10, 1, _d("2024-01-31"), "fee", D("12.50")),
    (3, 11, 2, _d("2024-02-29"), "distribution", D("300.25")),
    (4, 11, 2, _d("2024-03-01"), "redemption", D("200.00")),
    (5, 12, 3, _d("2024-03-02"), "subscription", D("5000.00")),
    (6, 12, 99, _d("2024-03-03"), "fee", D("-2.50")),
    (7, 13, None, _d("2024-03-04"), "transfer", D("40.00")),
    (8, 13, 1, _d("2024-03-05"), None, D("7.00")),
    (9, 14, 2, _d("2024-03-06"), "Fee", D("1.00")),
    (9, 14, 2, _d("2024-03-06"), "fee", None),
    (9, 14, 2, _d("2024-03-06"), "subscription", None),
    (None, 15, 3, _d("2024-03-07"), "distribution", D("10.00")),
    (None, 15, 3, _d("2024-03-08"), "distribution", D("20.00")),
]
EXPECTED_FLOW = [D("-1000.00"), D("-12.50"), D("300.25"), D("200.00"), D("0.00"), D("2.50"), D("0.00"), D("0.00"),
                 D("0.00"), None, D("0.00"), D("10.00"), D("20.00")]


def _txns(spark, rows):
    full = [(*r, AT, "f.csv", None) for r in rows]
    return spark.createDataFrame(full, FEEDS["transaction_feed"])


def _one(df):
    return df.collect()[0].asDict()


def test_signed_cash_flow_per_row(spark):
    fact = marts.cash_flow_from_funds(_txns(spark, TXNS), spark.createDataFrame(FUNDS, FUND_FEED))
    got = sorted(((r["transaction_id"] or 0, r["txn_date"], r["txn_type"] or ""), r["cash_flow"]) for r in fact.collect())
    want = sorted(((t[0] or 0, t[3], t[4] or ""), f) for t, f in zip(TXNS, EXPECTED_FLOW))
    assert got == want
    key1 = {r["fund_key"] for r in fact.where("transaction_id = 1").collect()}
    assert key1 == {"c4ca4238a0b923820dcc509a6f75849b"}


@pytest.mark.parametrize("rows,funds,expect", [
    (TXNS[:5], FUNDS, (5, D("6512.75"), D("-512.25"), 0, 0, 0, True)),
    (TXNS, FUNDS, (13, D("6588.25"), D("-479.75"), 2, 2, 2, True)),
    (TXNS[:5], FUNDS + [FUNDS[0]], (7, D("7525.25"), D("-1524.75"), 0, 2, 0, False)),
    ([], FUNDS, (0, None, None, 0, 0, 0, True)),
], ids=["first_five", "all", "fund_listed_twice", "empty"])
def test_scenario_totals_and_checks(spark, rows, funds, expect):
    raw = _txns(spark, rows)
    fact = marts.cash_flow_from_funds(raw, spark.createDataFrame(funds, FUND_FEED))
    totals = _one(fact.agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.sum("cash_flow").alias("net"),
        F.count_if(F.col("fund_key").isNull()).alias("null_keys"),
    ))
    got = (
        totals["n"], totals["amount"], totals["net"], totals["null_keys"],
        _one(checks.unique(fact, "transaction_id"))["duplicate_ids"],
        _one(checks.accepted_values(fact, "txn_type"))["invalid_rows"],
        _one(checks.reconcile(raw, fact))["passed"],
    )
    assert got == expect


def test_reconcile_catches_a_cent_and_misses_cancelling_changes(spark):
    raw = _txns(spark, TXNS[:5])
    cent = raw.withColumn("amount", F.when(F.col("transaction_id") == 1, F.col("amount") + F.lit(D("0.01")).cast("decimal(18,2)"))
                          .otherwise(F.col("amount")).cast("decimal(18,2)"))
    assert _one(checks.reconcile(raw, cent))["passed"] is False
    shift = F.lit(D("0.01")).cast("decimal(18,2)")
    cancel = raw.withColumn("amount", F.when(F.col("transaction_id") == 1, F.col("amount") + shift)
                            .when(F.col("transaction_id") == 2, F.col("amount") - shift)
                            .otherwise(F.col("amount")).cast("decimal(18,2)"))
    assert _one(checks.reconcile(raw, cancel))["passed"] is True


def test_month_replacement_sequence(spark, new_dir):
    wh = Warehouse(spark, f"seq_{uuid.uuid4().hex[:8]}", new_dir("seq"))
    start, end = dt.date(2024, 1, 1), dt.date(2024, 5, 1)
    at = dt.datetime(2024, 6, 1)
    source = [(1, _d("2024-01-01"), 100.0, at), (2, _d("2024-01-01"), 50.0, at), (1, _d("2024-02-01"), 101.0, at),
              (2, _d("2024-02-15"), 51.0, at), (3, None, 9.0, at)]

    def load(rows, months):
        src = spark.createDataFrame(rows, NAV_FEED)
        keys = [dt.date.fromisoformat(m) for m in months]
        # The calendar of this test is January to April 2024.
        from fundmart.plans import warehouse as w

        for k in keys:
            w.as_month_key(k, start, end)
        wh.load_nav_months(src, months)

    def counts():
        rows = wh.nav_by_month().collect()
        return (sum(r.as_of_month == _d("2024-01-01") for r in rows), sum(r.as_of_month == _d("2024-02-01") for r in rows))

    load(source, ["2024-01-01"])
    load(source, ["2024-01-01"])
    assert counts() == (2, 0)
    load(source, ["2024-01-01", "2024-02-01", "2024-03-01"])
    assert counts() == (2, 1)
    status = {r.month: r for r in wh.month_status(start, end).collect()}
    assert status[_d("2024-03-01")].loaded and status[_d("2024-03-01")].rows == 0
    assert [m for m, r in status.items() if r.pending] == [_d("2024-04-01")]
    source = [(1, _d("2024-01-01"), 99.0, at)] + source[1:] + [(3, _d("2024-01-01"), 10.0, at)]
    load(source, ["2024-01-01"])
    assert counts() == (3, 1)
    assert {r.nav_per_unit for r in wh.nav_by_month().where("fund_id = 1 AND as_of_month = DATE'2024-01-01'").collect()} == {99.0}
    with pytest.raises(Exception):
        load(source + [(3_000_000_000, _d("2024-01-01"), 1.0, at)], ["2024-01-01"])
    assert counts() == (3, 1)
    load([r for r in source if r[1] != _d("2024-01-01")], ["2024-01-01"])
    assert counts() == (0, 1)
    for bad in ("2024-02-15", "2024-05-01"):
        with pytest.raises(ValueError):
            load(source, [bad])
    assert counts() == (0, 1)


def test_csv_with_a_declared_schema_rejects_bad_input(spark, new_dir):
    good = spark.createDataFrame([(1, "A", "B", "NY", _d("2021-01-01"), "organic", None)], INVESTOR_FEED)
    path = new_dir("csv")
    write_delimited(good, path)
    assert read_delimited(spark, path, INVESTOR_FEED).count() == 1
    reordered = new_dir("csv")
    write_delimited(good.select("first_name", "investor_id", *good.columns[2:]), reordered)
    with pytest.raises(Exception):
        read_delimited(spark, reordered, INVESTOR_FEED).collect()
    bad_number = new_dir("csv")
    write_delimited(good.withColumn("investor_id", F.lit("x1")), bad_number)
    with pytest.raises(Exception):
        read_delimited(spark, bad_number, INVESTOR_FEED).collect()
    with pytest.raises(Exception):
        read_delimited(spark, new_dir("missing"), INVESTOR_FEED).collect()
