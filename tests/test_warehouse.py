"""Stored tables: safe replacement, raw loads, the full and partial build, and monthly NAV history."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from fundmart.plans.warehouse import SchemaMismatch, Warehouse, calendar_months, month_calendar
from fundmart.schemas import FEEDS, NAV_FEED

from conftest import FUNDS, day, ts, write_feeds


@pytest.fixture
def wh(spark, new_dir):
    return Warehouse(spark, f"wh_{uuid.uuid4().hex[:8]}", new_dir("wh"))


def _counts(df):
    return {r["table_name"]: r["rows"] for r in df.collect()}


def test_replace_table_switches_versions_and_keeps_old_on_failure(spark, wh):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, v string")
    wh.replace_table(a, "t")
    b = spark.createDataFrame([(3,)], "id bigint")
    wh.replace_table(b, "t")
    assert wh.table("t").columns == ["id"] and [r.id for r in wh.table("t").collect()] == [3]
    failing = b.select(F.raise_error(F.lit("boom")).cast("bigint").alias("id"))
    with pytest.raises(Exception):
        wh.replace_table(failing, "t")
    assert [r.id for r in wh.table("t").collect()] == [3]
    versions = [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("t__v")]
    assert len(versions) == 1
    assert wh.superseded_versions("t") == []


def test_replace_table_keeps_versions_written_by_an_earlier_run(spark, wh):
    wh.replace_table(spark.createDataFrame([(1,)], "id bigint"), "kept")
    later = Warehouse(spark, wh.database, wh.location)
    later.replace_table(spark.createDataFrame([(2,)], "id bigint"), "kept")
    later.replace_table(spark.createDataFrame([(3,)], "id bigint"), "kept")
    assert [r.id for r in later.table("kept").collect()] == [3]
    (first,) = later.superseded_versions("kept")
    assert [r.id for r in later.table(first).collect()] == [1]


def test_replace_table_by_two_writers_keeps_both_versions_readable(spark, wh, monkeypatch):
    other = Warehouse(spark, wh.database, wh.location)
    monkeypatch.setattr(Warehouse, "_versions", lambda self, name: [])  # neither sees the other's version
    wh.replace_table(spark.createDataFrame([(1,)], "id bigint"), "shared")
    failing = spark.range(1).select(F.raise_error(F.lit("boom")).cast("bigint").alias("id"))
    with pytest.raises(Exception):
        other.replace_table(failing, "shared")
    assert [r.id for r in wh.table("shared").collect()] == [1]
    other.replace_table(spark.createDataFrame([(2,)], "id bigint"), "shared")
    assert [r.id for r in wh.table("shared").collect()] == [2]


def test_raw_load_rejects_a_mismatched_feed_before_writing(spark, wh):
    good = spark.createDataFrame(FUNDS, FEEDS["fund_feed"])
    wh.load_raw("raw_funds", good, "fund_feed")
    bad = good.withColumn("vintage_year", F.col("vintage_year").cast("string"))
    with pytest.raises(SchemaMismatch):
        wh.load_raw("raw_funds", bad, "fund_feed")
    assert wh.table("raw_funds").count() == len(FUNDS)


def test_full_build_then_partial_refresh(spark, wh, feeds_dir, new_dir):
    first = _counts(wh.refresh(feeds_dir))
    assert first == {"raw_transactions": 10, "raw_funds": 3, "raw_investors": 3, "raw_nav_monthly": 6,
                     "dim_fund": 3, "fct_cash_flow": 10}
    report = {(r["check_name"], r["metric"]): r["value"] for r in wh.table("check_report").collect()}
    assert report[("fct_cash_flow_grain", "duplicate_ids")] == 0.0
    assert report[("fct_cash_flow_valid_types", "invalid_rows")] == 1.0  # 'Capital_Call'
    changed = write_feeds(spark, new_dir("feeds"), funds=FUNDS[:2])
    with pytest.raises(ValueError):
        wh.refresh(changed, ["raw_funds", "no_such_table"])
    log_before = wh.load_log().count()
    second = _counts(wh.refresh(changed, ["raw_funds", "dim_fund"]))
    assert second == {**first, "raw_funds": 2, "dim_fund": 2}
    assert wh.load_log().count() == log_before + 2


def _nav_rows(spark, rows):
    return spark.createDataFrame(rows, NAV_FEED)


def _stored(wh):
    return sorted((r.fund_id, r.as_of_month, r.nav_per_unit) for r in wh.nav_by_month().collect())


def test_month_load_replaces_only_its_month_and_is_idempotent(spark, wh):
    src = _nav_rows(spark, [
        (1, day("2021-01-01"), 100.0, ts("2021-02-01 00:00:00")),
        (1, day("2021-02-01"), 101.0, ts("2021-03-01 00:00:00")),
        (2, day("2021-02-01"), 50.0, ts("2021-03-01 00:00:00")),
        (2, day("2021-02-15"), 51.0, ts("2021-03-01 00:00:00")),  # mid-month: never loaded
        (2, None, 52.0, ts("2021-03-01 00:00:00")),
    ])
    wh.load_nav_months(src, ["2021-01-01", "2021-02-01"])
    first = _stored(wh)
    assert first == [(1, day("2021-01-01"), 100.0), (1, day("2021-02-01"), 101.0), (2, day("2021-02-01"), 50.0)]
    wh.load_nav_months(src, ["2021-02-01"])
    assert _stored(wh) == first
    changed = _nav_rows(spark, [(1, day("2021-02-01"), 111.0, ts("2021-04-01 00:00:00"))])
    loaded = {r.month: r.rows for r in wh.load_nav_months(changed, ["2021-02-01", "2021-01-01"]).collect()}
    assert loaded == {day("2021-01-01"): 0, day("2021-02-01"): 1}
    assert _stored(wh) == [(1, day("2021-02-01"), 111.0)]
    assert wh.table("nav_by_month").schema["fund_id"].dataType.simpleString() == "int"


def test_month_keys_must_be_calendar_months(spark, wh):
    src = _nav_rows(spark, [])
    for bad in ("2021-01-15", "2020-12-01", "2025-07-01"):
        with pytest.raises(ValueError):
            wh.load_nav_months(src, [bad])


def test_failed_month_load_keeps_the_earlier_rows(spark, wh):
    src = _nav_rows(spark, [(1, day("2021-03-01"), 10.0, ts("2021-04-01 00:00:00"))])
    wh.load_nav_months(src, ["2021-03-01"])
    too_big = _nav_rows(spark, [(2**40, day("2021-03-01"), 11.0, ts("2021-04-02 00:00:00"))])
    with pytest.raises(Exception):
        wh.load_nav_months(too_big, ["2021-03-01"])
    assert _stored(wh) == [(1, day("2021-03-01"), 10.0)]


def test_backfill_equals_month_by_month_in_any_order(spark, new_dir):
    rows = [(f, m, 100.0 + f + i, ts("2022-01-01 00:00:00"))
            for i, m in enumerate(calendar_months(dt.date(2021, 1, 1), dt.date(2021, 7, 1))) for f in (1, 2, 3)]
    months = [r[1] for r in rows]
    a = Warehouse(spark, f"wa_{uuid.uuid4().hex[:8]}", new_dir("wa"))
    b = Warehouse(spark, f"wb_{uuid.uuid4().hex[:8]}", new_dir("wb"))
    src = _nav_rows(spark, rows)
    a.load_nav_months(src, months)
    for m in sorted(set(months), reverse=True):
        b.load_nav_months(src, [m])
    assert _stored(a) == _stored(b) == sorted((r[0], r[1], r[2]) for r in rows)


def test_month_status_and_pending_loads(spark, wh):
    src = _nav_rows(spark, [(1, day("2021-01-01"), 1.0, ts("2021-02-01 00:00:00")),
                            (1, day("2025-06-01"), 2.0, ts("2025-07-01 00:00:00"))])
    wh.load_nav_months(src, ["2021-01-01", "2021-02-01"])
    status = {r.month: (r.loaded, r.rows, r.pending) for r in wh.month_status().collect()}
    assert len(status) == 54
    assert status[day("2021-01-01")] == (True, 1, False)
    assert status[day("2021-02-01")] == (True, 0, False)
    assert status[day("2021-03-01")] == (False, None, True)
    loaded = wh.load_pending_nav(src).collect()
    assert len(loaded) == 52 and sum(r.rows for r in loaded) == 1
    assert not wh.month_status().where("pending").count()


def test_month_calendar_bounds(spark):
    assert month_calendar(spark).count() == 54
    assert month_calendar(spark, dt.date(2021, 1, 1), dt.date(2021, 1, 1)).count() == 0


def test_month_filter_prunes_partitions(spark, wh):
    src = _nav_rows(spark, [(1, day("2021-01-01"), 1.0, ts("2021-02-01 00:00:00")),
                            (1, day("2021-02-01"), 2.0, ts("2021-03-01 00:00:00"))])
    wh.load_nav_months(src, ["2021-01-01", "2021-02-01"])
    plan = wh.nav_by_month().where(F.col("as_of_month") == F.lit("2021-02-01").cast("date"))._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "as_of_month" in partition_filters
