"""Streaming jobs: restarts apply each arrival once, and the drained stream equals the batch result."""

from __future__ import annotations

import pytest

from fundmart.operators import marts
from fundmart.schemas import FEEDS
from fundmart.streaming import jobs

from conftest import D, FUNDS, TXNS, day, ts


def _land(spark, rows, landing):
    spark.createDataFrame(rows, FEEDS["transaction_feed"]).write.mode("append").parquet(landing)


def test_cash_flow_stream_equals_the_batch_fact_across_restarts(spark, new_dir):
    base = new_dir("stream")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    funds = spark.createDataFrame(FUNDS, FEEDS["fund_feed"])
    _land(spark, TXNS[:5], landing)
    first = jobs.cash_flow(spark, landing, funds, out, ck).count()
    assert first == 5
    _land(spark, TXNS[5:], landing)
    jobs.cash_flow(spark, landing, funds, out, ck)
    got = jobs.cash_flow(spark, landing, funds, out, ck)  # nothing new: adds nothing
    want = marts.cash_flow_from_funds(spark.createDataFrame(TXNS, FEEDS["transaction_feed"]), funds)
    assert sorted(got.collect()) == sorted(want.collect())


def test_current_transactions_keeps_the_newest_version(spark, new_dir):
    base = new_dir("stream")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    old = TXNS[0]
    newer = old[:5] + (old[5] * 2,) + (ts("2022-02-01 00:00:00"), "f1_restated.csv", None)
    _land(spark, [old, old], landing)
    jobs.current_transactions(spark, landing, out, ck)
    _land(spark, [newer], landing)
    jobs.current_transactions(spark, landing, out, ck)
    _land(spark, [old], landing)  # a stale re-send arriving last
    rows = jobs.current_transactions(spark, landing, out, ck).collect()
    assert len(rows) == 1
    assert rows[0]["source_file"] == "f1_restated.csv" and rows[0]["versions"] == 4


def test_drop_resends_across_batches(spark, new_dir):
    base = new_dir("stream")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    _land(spark, TXNS[:3], landing)
    jobs.drop_resends(spark, landing, out, ck)
    _land(spark, TXNS[:3] + TXNS[3:6], landing)
    got = jobs.drop_resends(spark, landing, out, ck).collect()
    assert sorted(got) == sorted(spark.createDataFrame(TXNS[:6], FEEDS["transaction_feed"]).collect())


def test_validate_transactions_routes_each_record_once(spark, new_dir):
    base = new_dir("stream")
    funds = spark.createDataFrame(FUNDS, FEEDS["fund_feed"])
    _land(spark, TXNS, f"{base}/landing")
    q = jobs.validate_transactions(spark, f"{base}/landing", funds, f"{base}/clean", f"{base}/quarantine", f"{base}/ck")
    reasons = {r["transaction_id"]: r["reason"] for r in q.collect()}
    assert reasons == {105: "unknown_fund", 106: "null_fund", 107: "invalid_type", 109: "null_amount"}
    clean = spark.read.parquet(f"{base}/clean").count()
    assert clean + len(reasons) == len(TXNS)


def test_late_records(spark, new_dir):
    base = new_dir("stream")
    late = TXNS[0][:6] + (ts("2022-04-10 00:00:01"), "late.csv", None)  # 90 days and one second
    edge = TXNS[1][:3] + (day("2022-01-10"),) + TXNS[1][4:6] + (ts("2022-04-10 00:00:00"), "edge.csv", None)
    _land(spark, [late, edge, TXNS[2]], f"{base}/landing")
    rows = jobs.late_records(spark, f"{base}/landing", f"{base}/out", f"{base}/ck").collect()
    assert [(r["source_file"], r["delay_days"]) for r in rows] == [("late.csv", 90)]


def test_investor_sessions_split_on_an_hour_of_silence(spark, new_dir):
    base = new_dir("stream")
    t = TXNS[0]
    times = ["2022-01-01 00:00:00", "2022-01-01 00:59:59", "2022-01-01 01:59:58", "2022-01-01 02:59:58"]
    rows = [t[:6] + (ts(x), "s.csv", None) for x in times]
    _land(spark, rows[:2], f"{base}/landing")
    jobs.investor_sessions(spark, f"{base}/landing", f"{base}/out", f"{base}/ck")
    _land(spark, rows[2:], f"{base}/landing")
    got = sorted((r["session_start"], r["records"]) for r in
                 jobs.investor_sessions(spark, f"{base}/landing", f"{base}/out", f"{base}/ck").collect())
    # 01:59:58 is less than an hour after 00:59:59; 02:59:58 is exactly an hour after it.
    assert got == [(ts("2022-01-01 00:00:00"), 3), (ts("2022-01-01 02:59:58"), 1)]


def test_nav_alerts_flag_jumps_and_unusable_reports_across_runs(spark, new_dir):
    base = new_dir("alerts")
    jan, feb, mar, apr = day("2024-01-01"), day("2024-02-01"), day("2024-03-01"), day("2024-04-01")

    def land(rows):
        spark.createDataFrame(rows, FEEDS["nav_feed"]).write.mode("append").parquet(f"{base}/landing")

    land([(1, jan, 100.0, ts("2024-02-02 00:00:00")), (1, feb, 1500.0, ts("2024-03-02 00:00:00")),
          (2, jan, -5.0, ts("2024-02-03 00:00:00"))])
    jobs.nav_alerts(spark, f"{base}/landing", f"{base}/out", f"{base}/ck")
    land([(1, mar, float("nan"), ts("2024-04-02 00:00:00")), (1, apr, 105.0, ts("2024-05-02 00:00:00")),
          (1, feb, 110.0, ts("2024-05-03 00:00:00"))])
    rows = jobs.nav_alerts(spark, f"{base}/landing", f"{base}/out", f"{base}/ck").collect()
    got = sorted((r["fund_id"], r["as_of_month"], r["reason"], r["previous_month"], r["previous_nav"]) for r in rows)
    # April is compared with March, which is unusable, so it raises nothing; the late
    # February restatement (110) is within tenfold of January.
    assert got == [
        (1, feb, "tenfold_jump", jan, 100.0),
        (1, mar, "unusable", feb, 1500.0),
        (2, jan, "unusable", None, None),
    ]


def test_files_out_of_order_give_the_batch_result(spark, new_dir):
    """Three files, newest records first and one per micro-batch, lose no record in any job."""
    t = TXNS[0]
    times = ["2022-01-01 00:10:00", "2022-01-01 00:50:00", "2022-01-01 01:30:00", "2022-01-03 08:00:00", "2022-01-12 23:59:59"]
    rows = [(200 + i, 10, 1 + i % 2) + t[3:6] + (ts(x), "a_restated.csv" if i == 1 else "a.csv", None) for i, x in enumerate(times)]
    no_fund = (300, 11, None, None, "capital_call", None, ts("2022-01-01 12:00:00"), "b.csv", None)
    files = [[rows[4], rows[3]], [rows[2], rows[0], no_fund], [rows[1], rows[0], no_fund]]
    base = new_dir("disorder")
    for records in files:
        spark.createDataFrame(records, FEEDS["transaction_feed"]).coalesce(1).write.mode("append").parquet(f"{base}/landing")

    def run(job):
        return job(spark, f"{base}/landing", f"{base}/{job.__name__}", f"{base}/{job.__name__}_ck", files_per_batch=1)

    distinct = spark.createDataFrame([*rows, no_fund], FEEDS["transaction_feed"]).collect()
    assert sorted(run(jobs.drop_resends).collect(), key=lambda r: r[0]) == distinct

    daily = {r["window_start"]: tuple(r)[2:] for r in run(jobs.daily_arrivals).collect()}
    assert daily == {
        ts("2022-01-01 00:00:00"): (6, 4, D("4000.00"), 1),
        ts("2022-01-03 00:00:00"): (1, 1, D("1000.00"), 0),
        ts("2022-01-12 00:00:00"): (1, 1, D("1000.00"), 0),
    }

    weekly = {(r["fund_id"], r["window_start"]): (r["calls"], r["called"], r["investors"]) for r in run(jobs.fund_calls_weekly).collect()}
    assert len(weekly) == 7 + 7 + 7 + 2  # fund 1: 1 and 12 January; fund 2: 1 and 3 January, five windows shared
    assert weekly[(1, ts("2022-01-01 00:00:00"))] == (3, D("3000.00"), 1)
    assert weekly[(2, ts("2022-01-01 00:00:00"))] == (2, D("2000.00"), 1)
    assert weekly[(2, ts("2022-01-02 00:00:00"))] == (1, D("1000.00"), 1)

    sessions = [tuple(r) for r in run(jobs.investor_sessions).where("investor_id = 10").orderBy("session_start").collect()]
    # 00:50 arrives last and joins the sessions of 00:10 and 01:30.
    assert sessions[0] == (10, ts("2022-01-01 00:10:00"), ts("2022-01-01 02:30:00"), 4, 2, D("4000.00"))
    assert [s[3] for s in sessions] == [4, 1, 1]


def test_closed_days_are_published_once_and_late_records_revise_them(spark, new_dir):
    # Made-up records for the test.
    base = new_dir("published")

    def deliver(*records):
        rows = [(n, 1, 1, None, "fee", D(a), ts(at), "f.csv", None) for n, a, at in records]
        _land(spark, rows, f"{base}/landing")

    def run():
        for job, out in ((jobs.daily_arrivals, "daily"), (jobs.investor_sessions, "sessions")):
            job(spark, f"{base}/landing", f"{base}/{out}", f"{base}/{out}_ck", published_dir=f"{base}/{out}_done")
        daily = {(r.window_start.day, r.revision): r.records for r in spark.read.parquet(f"{base}/daily_done").collect()}
        sessions = {(r.session_start.hour, r.revision): r.records for r in spark.read.parquet(f"{base}/sessions_done").collect()}
        return daily, sessions

    deliver((1, "1.00", "2022-01-01 09:00:00"), (2, "1.00", "2022-01-01 11:00:00"))
    assert run() == ({}, {(9, 1): 1})
    deliver((3, "1.00", "2022-01-03 05:00:00"))
    expected = {(1, 1): 2}, {(9, 1): 1, (11, 1): 1}
    assert run() == expected and run() == expected
    deliver((4, "1.00", "2022-01-01 10:30:00"))  # late: a third record for the first day, in the session of 11:00
    assert run() == ({(1, 1): 2, (1, 2): 3}, {(9, 1): 1, (11, 1): 1, (11, 2): None, (10, 1): 2})


def test_weekly_calls_shuffle_days_and_not_windows(spark):
    # Made-up sums per fund, investor and day for the test; two batches brought calls of 1 February.
    rows = [(1, 10, 400, 1, D("5.00")), (1, 10, 400, 2, None), (1, 10, 403, 1, D("1.00")), (1, 11, 403, 1, None),
            (1, None, 408, 1, None), (2, 10, 500, 1, None), (2, 12, 506, 1, D("2.00")), (2, 10, 507, 1, D("3.00"))]
    windows = jobs.weekly_calls(spark.createDataFrame(rows, "fund_id LONG, investor_id LONG, day INT, calls LONG, called DECIMAL(28,2)"))
    expected = {}
    for fund in (1, 2):
        for start in range(390, 510):
            held = [r for r in rows if r[0] == fund and start <= r[2] < start + 7]
            if held:
                amounts = [r[4] for r in held if r[4] is not None]
                expected[fund, start] = (sum(r[3] for r in held), sum(amounts) if amounts else None, len({r[1] for r in held} - {None}))
    assert {(r["fund_id"], r["day"]): (r["calls"], r["called"], r["investors"]) for r in windows.collect()} == expected
    assert windows.count() == len(expected)
    plan = windows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.index("Generate") < plan.index("Exchange")  # printed from the top: the copies come last
