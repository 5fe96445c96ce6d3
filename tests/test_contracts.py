"""Hand-built cases for rules that a report states about dates, types and access."""

import datetime as dt

import pytest

from fundmart.operators import graphs, quality
from fundmart.operators.components import connected_components
from fundmart.plans import exports
from fundmart.plans.warehouse import Warehouse
from fundmart.plans.warehouse_jobs import run_sql
from tests.conftest import day


def test_days_off_counts_from_the_nearest_violated_bound(spark):
    funds = spark.createDataFrame([(1, day("2021-06-01"))], "fund_id bigint, inception_date date")
    txns = spark.createDataFrame([(1, 1, day("2020-12-31")), (2, 1, day("2021-05-31"))], "transaction_id bigint, fund_id bigint, txn_date date")
    found = quality.outside_fund_life(txns, funds, dt.date(2021, 1, 1), dt.date(2025, 6, 30))
    assert {r.transaction_id: (r.reason, r.days_off) for r in found.collect()} == {1: ("before_inception", 1), 2: ("before_inception", 1)}


def test_only_queries_run_over_the_warehouse(spark, new_dir):
    wh = Warehouse(spark, "readonly_" + new_dir("w").rsplit("-", 1)[1], new_dir("readonly"))
    wh.replace_table(spark.createDataFrame([(1,), (2,)], "id bigint"), "t")
    spark.sql(f"CREATE TABLE {wh.database}.target (id bigint) USING parquet")
    for text in ("WITH a AS (SELECT 1L AS id) INSERT INTO target SELECT * FROM a", "FROM t INSERT INTO target SELECT id", "DROP TABLE target", "INSERT INTO target VALUES (1)", "SELECT 1) ; DROP TABLE target; --"):
        with pytest.raises(ValueError):
            run_sql(wh, text)
    assert spark.table(f"{wh.database}.target").count() == 0
    assert run_sql(wh, "-- all ids\n(SELECT id FROM t WHERE id > :least) -- done", {"least": 1}).collect() == [(2,)]
    assert run_sql(wh, "WITH a AS (SELECT * FROM t) SELECT count(*) AS n FROM a;").first().n == 2


def test_a_quarantine_run_never_adds_to_an_earlier_one(spark, feeds_dir, new_dir):
    path = new_dir("quarantine")
    found = exports.quarantine_transactions(spark, feeds_dir, path).count()
    assert found > 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        exports.quarantine_transactions(spark, feeds_dir, path)


def _components(links):
    parent = {n: n for link in links for n in link}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in parent}


def test_a_path_of_a_thousand_nodes_converges_in_few_rounds(spark, monkeypatch):
    path = [(n * 7919 % 1009, (n + 1) * 7919 % 1009) for n in range(1000)] + [(2000, 2001), (2001, 2002), (2002, 2000), (3000, 3000)]
    rounds = []
    from fundmart.operators import components

    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda links: rounds.append(1) or step(links))
    found = connected_components(spark.createDataFrame([*path, (None, 5)], "a bigint, b bigint"))
    expected = {n: c for n, c in _components(path).items() if n != 3000}
    assert {r.node: r.component for r in found.collect()} == expected
    assert len(rounds) <= 14


def test_funds_linked_in_a_chain_of_investors_form_one_group(spark):
    rows = [(f, f) for f in range(40)] + [(f, f + 1) for f in range(39)] + [(900, 77), (None, 5), (901, None)]
    found = graphs.co_investment_components(spark.createDataFrame(rows, "investor_id bigint, fund_id bigint"))
    by_fund = {r.fund_id: (r.component_id, r.funds, r.investors) for r in found.collect()}
    assert by_fund == {f: (0, 40, 40) for f in range(40)} | {77: (77, 1, 1)}
