"""Registers, values, books as known earlier, deliveries and row comparison on small tables.

All feeds and register entries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundmart.operators import cash_forecast, positions
from fundmart.operators.nav import nav_current
from fundmart.operators.row_breaks import row_breaks
from fundmart.operators.series import running_series
from fundmart.plans.deliveries import DeliveredTransactions
from fundmart.schemas import COMMITMENT_FEED, NAV_FEED, TRANSACTION_FEED, UNIT_FEED
from fundmart.sources import feeds

from conftest import D, day, ts
from sql_compare import connect


def _txn(tid, investor, fund, booked, kind, amount, at="2021-01-01 00:00:00", file="a.csv", memo=None):
    return (tid, investor, fund, day(booked) if booked else None, kind, None if amount is None else D(amount), ts(at), file, memo)


def test_series_carries_totals_and_keeps_amounts_in_their_period(spark):
    rows = [(1, day("2020-05-05"), False, 7), (1, day("2021-02-03"), True, 1), (1, day("2021-04-30"), False, None),
            (1, day("2021-04-02"), False, 10), (1, day("2300-01-01"), True, 99), (2, day("2021-01-01"), False, 5), (None, day("2021-01-01"), True, 5)]
    entries = spark.createDataFrame(rows, "k int, day date, opens boolean, n int").withColumn("m", F.col("n"))
    got = running_series(entries, ["k"], "month", dt.date(2021, 1, 1), dt.date(2021, 5, 1), totals=["n"], amounts=["m"]).orderBy("period").collect()
    assert [(r.k, r.period.month, r.n, r.m) for r in got] == [(1, 2, 8, 1), (1, 3, 8, 0), (1, 4, 18, 10), (1, 5, 18, 0)]


def test_releases_calls_before_the_first_commitment_and_calls_beyond_it(spark):
    commitments = spark.createDataFrame([
        (1, 10, 1, day("2025-03-10"), D("100.00")), (2, 10, 1, day("2025-05-31"), D("-100.00")),
        (3, 11, 1, day("2019-01-01"), None), (4, 12, 1, None, D("5.00")), (5, None, 1, day("2025-01-01"), D("5.00")),
    ], COMMITMENT_FEED)
    txns = spark.createDataFrame([
        _txn(1, 10, 1, "2025-01-05", "capital_call", "30.00"), _txn(2, 10, 1, "2025-04-05", "capital_call", "90.00"),
        _txn(2, 10, 1, "2025-04-05", "capital_call", "95.00", "2021-01-02 00:00:00"), _txn(3, 10, 1, "2025-04-05", "Capital_Call", "1.00"),
    ], TRANSACTION_FEED)
    got = positions.unfunded_commitments(commitments, txns)
    rows = {(r.investor_id, r.month): (r.committed, r.called, r.unfunded, r.called_ratio) for r in got.collect()}
    assert {k for k in rows if k[0] == 10} == {(10, dt.date(2025, m, 1)) for m in (3, 4, 5, 6)}
    assert rows[10, dt.date(2025, 3, 1)] == (D("100.00"), D("30.00"), D("70.00"), 0.3)
    assert rows[10, dt.date(2025, 4, 1)] == (D("100.00"), D("125.00"), D("-25.00"), 1.25)
    assert rows[10, dt.date(2025, 6, 1)] == (D("0.00"), D("125.00"), D("-125.00"), None)
    assert sum(k[0] == 11 for k in rows) == 54 and not any(k[0] in (12, None) for k in rows)


def test_capital_account_opens_with_units_from_before_the_calendar(spark):
    units = spark.createDataFrame([
        (1, 1, 10, 1, day("2020-06-01"), D("10.0000")), (2, 2, 10, 1, day("2021-05-01"), D("-10.0000")), (3, 3, 11, 2, day("2021-04-01"), D("4.0000")),
    ], UNIT_FEED)
    txns = spark.createDataFrame([_txn(1, 10, 1, "2021-02-01", "distribution", "30.00"), _txn(2, 10, 1, "2021-05-01", "redemption", "110.00")], TRANSACTION_FEED)
    navs = spark.createDataFrame([
        (1, day("2020-11-01"), 9.0, ts("2021-01-01 00:00:00")), (1, day("2021-03-01"), 8.0, ts("2021-04-01 00:00:00")),
        (1, day("2021-04-01"), 8000.0, ts("2021-05-01 00:00:00")),  # a thousandfold jump: passed over
    ], NAV_FEED)
    rows = {(r.investor_id, r.quarter_end): r for r in positions.capital_accounts(units, txns, nav_current(navs)).collect()}
    first, second = rows[10, dt.date(2021, 3, 31)], rows[10, dt.date(2021, 6, 30)]
    assert (first.opening_value, first.closing_value, first.gain) == (90.0, 80.0, 20.0)
    assert (second.opening_value, second.closing_value, second.nav_per_unit, second.gain) == (80.0, 0.0, 8.0, 30.0)
    unpriced = rows[11, dt.date(2021, 6, 30)]
    assert (unpriced.opening_value, unpriced.closing_value, unpriced.gain) == (0.0, None, None)


def test_forecast_beats_repeating_last_year_and_stays_within_the_unfunded_amount(spark, data_dir):
    tables = [read(spark, f"{data_dir}/sf0.01") for read in (feeds.transactions, feeds.commitments, feeds.funds)]
    for row in cash_forecast.backtest(*tables, dt.date(2024, 4, 1)).collect():
        assert 0 < row.error < row.error_of_last_year
    made = cash_forecast.forecast(*tables)
    by_fund = defaultdict(list)
    for r in made.collect():
        by_fund[r.fund_id].append(r)
        assert all(0 <= r[f"{c}_low"] <= r[c] <= r[f"{c}_high"] for c in ("calls", "distributions")) and r.calls_high <= r.unfunded
    for rows in by_fund.values():
        assert len(rows) == 4 and sum(r.calls for r in rows) <= max(r.unfunded for r in rows)


def _current(rows):
    best = {}
    for r in rows:
        rank = tuple((v is not None, v) for v in (r[6], r[7], r[5], r[4], r[3], r[2], r[1], r[8]))
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return {i: r for i, (_, r) in best.items()}


def _monthly(rows):
    months = defaultdict(list)
    for r in _current(rows).values():
        sign = {"capital_call": -1, "fee": -1, "distribution": 1, "redemption": 1}.get(r[4], 0)
        months[r[3] and r[3].replace(day=1)].append(D("0.00") if sign == 0 else None if r[5] is None else sign * r[5])
    return {m: sum(known) if (known := [v for v in values if v is not None]) else None for m, values in months.items()}


@pytest.mark.parametrize(("whole_every", "small"), [(2, 1_000), (50, 1_000), (50, 0)])
def test_deliveries_in_any_order_with_repeats_and_a_failed_run(spark, new_dir, monkeypatch, whole_every, small):
    monkeypatch.setattr("fundmart.plans.deliveries.SMALL_DELIVERY", small)
    rng = random.Random(5)
    rows = []
    for n in range(60):
        at = f"2022-0{rng.randint(1, 9)}-11 0{rng.randint(0, 9)}:00:00"
        booked = rng.choice(["2022-01-05", "2022-02-05", "2022-03-05", None])
        rows.append(_txn(n % 23, 1, 1, booked, rng.choice(["capital_call", "distribution", "other", None]), rng.choice(["5.00", "7.50", None]), at, f"f{n % 6}.csv"))
    rows += [rows[3], rows[3]]
    files = {name: spark.createDataFrame([r for r in rows if r[7] == name], TRANSACTION_FEED) for name in sorted({r[7] for r in rows})}
    store = DeliveredTransactions(spark, new_dir("deliveries"), whole_every)
    store.apply(files["f5.csv"].unionByName(files["f0.csv"]))
    store.apply(files["f3.csv"])
    with monkeypatch.context() as broken:  # the run stops before it is named in the log
        broken.setattr(store, "_month_changes", lambda *_: spark.range(1).select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            store.apply(files["f1.csv"])
    for name in ("f1.csv", "f3.csv", "f2.csv", "f4.csv", "f1.csv"):
        store.apply(files[name])
    kept = _current(rows)
    assert {r.transaction_id: tuple(r)[:9] for r in store.current().collect()} == kept
    assert sum(r.versions for r in store.current().collect()) == len(rows)
    assert {r.month: r.net_cash_flow for r in store.monthly_net_cash_flow().collect()} == _monthly(rows)
    for r in store.contributions().collect():
        own = [x for x in rows if x[7] == r.source_file]
        current = sum(x[7] == r.source_file for x in kept.values())
        assert (r.records, r.transactions, r.current, r.superseded) == (len(own), len({x[0] for x in own}), current, len({x[0] for x in own}) - current)


def test_errors_that_cancel_are_found_row_by_row(spark):
    right = [(n, "a" if n % 3 else None, D(f"{n}.00")) for n in range(300)] + [(7, "a", D("7.00"))]
    wrong = [r for r in right if r[0] not in (20, 21)] + [(20, "a", D("21.00")), (21, None, D("20.00"))]
    wrong.remove((7, "a", D("7.00")))
    schema = "id bigint, kind string, amount decimal(18,2)"
    found = row_breaks(spark.createDataFrame(right, schema), spark.createDataFrame(wrong, schema), "id", buckets=16)
    assert {tuple(r) for r in found.collect()} == {
        (7, "a", D("7.00"), 2, 1), (20, "a", D("20.00"), 1, 0), (20, "a", D("21.00"), 0, 1), (21, None, D("21.00"), 1, 0), (21, None, D("20.00"), 0, 1)}
    same = spark.createDataFrame(right, schema)
    assert row_breaks(same, same.orderBy(F.desc("id")), "id").count() == 0


def test_fund_changes_rewrite_only_their_own_rows(spark, new_dir):
    from conftest import FUNDS, TXNS
    from fundmart.operators import marts
    from fundmart.plans.fund_changes import BASE, CHANGES, apply_fund_changes, store_fact
    from fundmart.plans.warehouse import Warehouse
    from fundmart.schemas import FUND_FEED

    wh = Warehouse(spark, "changes_" + new_dir("w").rsplit("-", 1)[1], new_dir("warehouse"))
    txns = spark.createDataFrame(TXNS, TRANSACTION_FEED)
    wh.replace_table(txns, "raw_transactions")
    wh.replace_table(marts.dim_fund(spark.createDataFrame(FUNDS, FUND_FEED)), "dim_fund")
    store_fact(wh)
    base = wh.superseded_versions(BASE), sorted(map(str, wh.table(BASE).collect()))
    renamed = (1, "Alpha Renamed", *FUNDS[0][2:])
    steps = [
        ([renamed, *FUNDS[1:]], set()),                                # a name alone changes no fact row
        ([renamed, renamed, FUNDS[2]], {1, 2}),                        # fund 1 doubled, fund 2 removed
        ([FUNDS[0], FUNDS[2], (99, "New", *FUNDS[0][2:])], {1, 2, 99}),  # fund 99 gains its orphan
    ]
    for feed, touched in steps:
        funds = spark.createDataFrame(feed, FUND_FEED)
        for _ in range(2):  # repeating a change changes nothing
            got = apply_fund_changes(wh, funds)
            assert sorted(map(str, got.collect())) == sorted(map(str, marts.cash_flow_from_funds(txns, funds).collect()))
        assert {r.fund_id for r in wh.table(CHANGES).select("fund_id").distinct().collect()} == touched
        assert (wh.superseded_versions(BASE), sorted(map(str, wh.table(BASE).collect()))) == base
    logged = [(r.source.split()[-1], r.rows) for r in wh.load_log().where("table_name = 'fct_cash_flow'").orderBy("loaded_at", "rows").collect()]
    assert len(logged) == 4 and ("added", 2 * sum(t[2] == 1 for t in TXNS) + sum(t[2] == 2 for t in TXNS)) in logged


def test_a_series_tells_each_total_before_its_period(spark):
    rows = [(1, day("2022-02-10"), True, 5), (1, day("2022-09-01"), True, 2), (2, day("2022-08-01"), True, 1)]
    entries = spark.createDataFrame(rows, "id INT, day DATE, opens BOOLEAN, units INT")
    series = running_series(entries, ["id"], "quarter", day("2022-01-01"), day("2022-10-01"), totals=["units"])
    got = sorted((r["id"], r["period"].month, r["units_before"], r["units"]) for r in series.collect())
    assert got == [(1, 1, 0, 5), (1, 4, 5, 5), (1, 7, 5, 7), (1, 10, 7, 7), (2, 7, 0, 1), (2, 10, 1, 1)]


def test_a_delivery_is_stored_once(spark, new_dir):
    root = new_dir("once")
    rows = [_txn(1, 1, 1, "2021-01-05", "fee", "1.00"), _txn(2, 1, 1, "2021-01-06", "fee", "2.00", file="b.csv")]
    store = DeliveredTransactions(spark, root)
    store.apply(spark.createDataFrame(rows, TRANSACTION_FEED))
    (folder,) = [f for _, f, _ in store._runs()]
    assert sorted(p.name for p in Path(root, folder).iterdir()) == ["current", "files", "months"]


def test_a_delivery_is_read_once(spark, new_dir):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(memo):
        reads.add(1)
        return memo

    rows = [_txn(n % 4, 1, 1, "2021-01-05", "fee", "1.00", file=f"{n % 2}.csv", memo="m") for n in range(10)]
    store = DeliveredTransactions(spark, new_dir("read"))
    store.apply(spark.createDataFrame(rows, TRANSACTION_FEED).withColumn("source_file", counted.asNondeterministic()("source_file")))
    assert reads.value == len(rows)
    assert {tuple(r) for r in store.applied_files().collect()} == {("0.csv", 5, 2), ("1.csv", 5, 2)}


@pytest.mark.parametrize("small", [1_000, 0])
def test_records_without_an_id_or_a_file_add_up_run_by_run(spark, new_dir, monkeypatch, small):
    monkeypatch.setattr("fundmart.plans.deliveries.SMALL_DELIVERY", small)
    store = DeliveredTransactions(spark, new_dir("nulls"))
    store.apply(spark.createDataFrame([], TRANSACTION_FEED))
    assert store.applied_files().count() == store.current().count() == 0
    first = [_txn(None, 1, 1, "2021-01-05", "fee", "1.00"), _txn(None, 1, 1, "2021-01-05", "fee", "2.00"), _txn(1, 1, 1, "2021-01-05", "fee", "5.00", file=None)]
    second = [_txn(None, 1, 1, "2021-01-05", "fee", "4.00", file="b.csv"), _txn(1, 1, 1, "2021-02-05", "fee", "5.00", "2021-02-06 00:00:00", file=None)]
    for rows in (first, second):
        store.apply(spark.createDataFrame(rows, TRANSACTION_FEED))
    assert {(r.month.month, r.net_cash_flow) for r in store.monthly_net_cash_flow().collect()} == {(1, D("-6.00")), (2, D("-5.00"))}
    assert sorted(map(str, (tuple(r) for r in store.applied_files().collect()))) == sorted(map(str, [("a.csv", 2, 1), (None, 1, 1), ("b.csv", 1, 1), (None, 1, 1)]))


def test_buckets_of_the_row_comparison_grow_with_the_table(spark):
    from fundmart.operators.row_breaks import LEAST_BUCKETS, ROWS_PER_BUCKET, _buckets_for

    assert _buckets_for(spark.range(100)) == LEAST_BUCKETS
    assert _buckets_for(spark.range(10_000_000)) == 10_000_000 // ROWS_PER_BUCKET
