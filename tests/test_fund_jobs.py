"""Fund reports and units due: the streams equal a direct replay, whatever waits for what."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from fundmart.schemas import NAV_FEED, TRANSACTION_FEED
from fundmart.streaming import fund_jobs

from conftest import D, day, ts


def _land(spark, rows, landing, schema=TRANSACTION_FEED):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)


def _month_after(d: dt.date) -> dt.date:
    return (d.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def _replayed_reports(rows):
    """Every report issued, by replaying the records month by month."""
    kinds = {"capital_call": 0, "fee": 1, "distribution": 2, "redemption": 2}
    issued, out = {}, []
    month, latest = min(r[6] for r in rows).date().replace(day=1), max(r[6] for r in rows).date().replace(day=1)
    while month < latest:
        end = _month_after(month)
        kept = {}
        for r in sorted((r for r in rows if r[6].date() < end), key=lambda r: (r[6], r[7])):
            kept[r[0]] = r
        sums = {}
        for r in kept.values():
            if r[2] is None or r[3] is None:
                continue
            quarter_end = _month_after(r[3].replace(month=(r[3].month + 2) // 3 * 3)) - dt.timedelta(days=1)
            if quarter_end < month:
                s = sums.setdefault((r[2], quarter_end), [Decimal(0)] * 3)
                if r[4] in kinds:
                    s[kinds[r[4]]] += r[5] or 0
        for key in sums.keys() | issued.keys():
            now = sums.get(key, [Decimal(0)] * 3)
            revision, before = issued.get(key, (0, None))
            if now != before:
                issued[key] = (revision + 1, now)
                out.append((*key, revision + 1, end - dt.timedelta(days=1), *now))
        month = end
    return sorted(out)


def test_reports_equal_a_replay_in_any_number_of_runs(spark, new_dir):
    # Made-up transactions that are often restated with another fund, quarter, type or amount.
    rng = random.Random(5)
    types = ["capital_call", "fee", "distribution", "redemption", "transfer", None]
    rows = [
        (rng.randrange(25), 1, rng.choice([1, 1, 2, None]), rng.choice([None, *[day(f"2022-{m:02d}-15") for m in range(1, 13)]]),
         rng.choice(types), rng.choice([None, D("0.00"), D("5.00"), D("7.50")]),
         ts("2022-02-01 00:00:00") + dt.timedelta(hours=rng.randrange(24 * 400)), f"{n:03d}.csv", None)
        for n in range(90)
    ]
    rows.sort(key=lambda r: r[6])
    want = _replayed_reports(rows)
    assert max(r[2] for r in want) > 2
    for cuts in ([90], [20, 21, 60, 90]):
        base, begin = new_dir("reports"), 0
        for end in cuts:
            _land(spark, rows[begin:end], f"{base}/landing")
            got = fund_jobs.fund_reports(spark, f"{base}/landing", f"{base}/out", f"{base}/state", f"{base}/ck", compact_every=2)
            begin = end
        got = fund_jobs.fund_reports(spark, f"{base}/landing", f"{base}/out", f"{base}/state", f"{base}/ck")
        assert sorted(tuple(r) for r in got.collect()) == want


def test_a_record_after_its_month_is_over_gives_a_revision(spark, new_dir):
    base = new_dir("reports")

    def run(*rows):
        _land(spark, [(i, 1, 1, day("2022-01-10"), "fee", D(amount), ts(at), "f.csv", None) for i, amount, at in rows], f"{base}/landing")
        got = fund_jobs.fund_reports(spark, f"{base}/landing", f"{base}/out", f"{base}/state", f"{base}/ck")
        return sorted((r["revision"], str(r["issued_on"]), str(r["fees"])) for r in got.collect())

    assert run((1, "5.00", "2022-02-01 00:00:00")) == []
    first = [(1, "2022-04-30", "5.00")]
    assert run((9, "1.00", "2022-05-02 00:00:00")) == first
    assert run((2, "3.00", "2022-03-01 00:00:00")) == first
    assert run((3, "0.00", "2022-06-01 00:00:00")) == [*first, (2, "2022-05-31", "9.00")]


def test_units_are_due_once_call_and_nav_are_there(spark, new_dir):
    base = new_dir("units")

    def call(tid, amount, at, kind="capital_call", fund=1, booked="2022-01-20"):
        return (tid, 10, fund, booked and day(booked), kind, amount and D(amount), ts(at), "f.csv", None)

    def run(txns, navs):
        _land(spark, txns, f"{base}/txns")
        _land(spark, navs, f"{base}/navs", NAV_FEED)
        due = fund_jobs.units_due(spark, f"{base}/txns", f"{base}/navs", f"{base}/out", f"{base}/ck", compact_every=2)
        return {r["transaction_id"]: (r["nav_per_unit"], r["units"], r["priced_at"] and str(r["priced_at"])) for r in due.collect()}

    waiting = (None, None, None)
    january = day("2022-01-01")
    got = run([call(1, "100.00", "2022-01-21 00:00:00"), call(2, None, "2022-01-22 00:00:00"), call(3, "9.00", "2022-01-22 00:00:00", booked=None),
               call(4, None, "2022-01-22 00:00:00", fund=None), call(5, "1.00", "2022-01-22 00:00:00", kind="fee")],
              [(1, january, float("nan"), ts("2022-02-01 00:00:00")), (1, day("2022-01-20"), 3.0, ts("2022-02-01 00:00:00"))])
    assert got == {1: waiting, 2: waiting, 3: waiting, 4: waiting}
    got = run([call(6, "50.00", "2022-03-01 00:00:00")], [(1, january, 10.0, ts("2022-02-05 00:00:00"))])
    assert got == {1: (10.0, 10.0, "2022-02-05 00:00:00"), 2: (10.0, None, "2022-02-05 00:00:00"), 3: waiting, 4: waiting,
                   6: (10.0, 5.0, "2022-03-01 00:00:00")}
    # The NAV is restated, one call becomes a fee, and an older version of another arrives late.
    got = run([call(2, "7.00", "2022-04-01 00:00:00", kind="fee"), call(6, "1.00", "2022-02-01 00:00:00")],
              [(1, january, 20.0, ts("2022-02-06 00:00:00"))])
    assert got == {1: (20.0, 5.0, "2022-02-06 00:00:00"), 3: waiting, 4: waiting, 6: (20.0, 2.5, "2022-03-01 00:00:00")}
