"""NAV drawdown and trailing volatility against direct computations; return attribution by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from fundmart.operators import nav
from fundmart.schemas import FUND_FEED, NAV_FEED, TRANSACTION_FEED


def _m(y, mo):
    return dt.date(y, mo, 1)


AT = dt.datetime(2024, 1, 1)
LATER = dt.datetime(2024, 2, 1)


def test_drawdown_hand_built(spark):
    # Made-up NAV reports for the test.
    rows = [
        # fund 1: peak 120 in March, trough 60 in May, recovers to 90 in July
        (1, _m(2021, 1), 100.0, AT), (1, _m(2021, 2), 110.0, AT), (1, _m(2021, 3), 120.0, AT),
        (1, _m(2021, 4), 80.0, AT), (1, _m(2021, 5), 60.0, AT), (1, _m(2021, 7), 90.0, AT),
        # unusable values and a mid-month row are skipped
        (1, _m(2021, 6), float("nan"), AT), (1, _m(2021, 8), None, AT), (1, dt.date(2021, 5, 15), 1.0, AT),
        # a restated month: the later report wins (120 -> 120 stays peak; April restated to 70)
        (1, _m(2021, 4), 70.0, LATER),
        # fund 2: only rises, so no drawdown; the peak equal twice takes the later month
        (2, _m(2022, 1), 10.0, AT), (2, _m(2022, 2), 10.0, AT), (2, _m(2022, 3), 12.0, AT),
        # fund 3: a single negative value only, so no usable month and no row
        (3, _m(2022, 1), -5.0, AT),
        # fund 4: the peak is reached twice before the trough; the later one is reported
        (4, _m(2023, 1), 50.0, AT), (4, _m(2023, 2), 40.0, AT), (4, _m(2023, 3), 50.0, AT), (4, _m(2023, 4), 25.0, AT),
    ]
    df = spark.createDataFrame(rows, NAV_FEED)
    got = {r.fund_id: r for r in nav.drawdown(nav.nav_current(df)).collect()}
    assert set(got) == {1, 2, 4}
    f1 = got[1]
    assert (f1.months, f1.peak_month, f1.peak_nav_per_unit) == (6, _m(2021, 3), 120.0)
    assert (f1.trough_month, f1.trough_nav_per_unit) == (_m(2021, 5), 60.0)
    assert math.isclose(f1.max_drawdown, -0.5)
    assert f1.latest_month == _m(2021, 7) and math.isclose(f1.current_drawdown, 90.0 / 120.0 - 1)
    f2 = got[2]
    assert (f2.max_drawdown, f2.trough_month, f2.peak_month, f2.current_drawdown) == (0.0, _m(2022, 1), _m(2022, 1), 0.0)
    f4 = got[4]
    assert (f4.peak_month, f4.trough_month, f4.max_drawdown) == (_m(2023, 3), _m(2023, 4), -0.5)


def _direct(series):
    peak, peak_month = None, None
    worst = None
    for month, v in series:
        if peak is None or v >= peak:
            peak, peak_month = v, month
        dd = v / peak - 1
        if worst is None or dd < worst[0]:
            worst = (dd, month, v, peak, peak_month)
    return worst, dd


def test_drawdown_matches_a_direct_walk(spark):
    rnd = random.Random(7)
    rows, series = [], {}
    for fund in range(1, 30):
        v, month, s = 100.0, _m(2020, 1), []
        for _ in range(rnd.randint(1, 40)):
            v = round(v * rnd.uniform(0.8, 1.2), 2)
            s.append((month, v))
            rows.append((fund, month, v, AT))
            month = _m(month.year + month.month // 12, month.month % 12 + 1)
        series[fund] = s
    got = {r.fund_id: r for r in nav.drawdown(nav.nav_current(spark.createDataFrame(rows, NAV_FEED))).collect()}
    assert set(got) == set(series)
    for fund, s in series.items():
        (dd, month, v, peak, peak_month), now = _direct(s)
        r = got[fund]
        assert (r.trough_month, r.trough_nav_per_unit, r.peak_nav_per_unit, r.peak_month) == (month, v, peak, peak_month)
        assert math.isclose(r.max_drawdown, dd, abs_tol=1e-12) and math.isclose(r.current_drawdown, now, abs_tol=1e-12)
        assert r.months == len(s) and r.latest_month == s[-1][0]


def test_return_attribution_hand_built(spark):
    # Made-up funds, capital calls and NAV reports for the test.
    funds = [
        (1, "A", "Buyout", "Drawdown", "M1", 2020, _m(2020, 1)),
        (2, "B", "Buyout", "Drawdown", "M2", 2021, _m(2021, 1)),
        (3, "C", "Credit", "Evergreen", "M3", 2021, _m(2021, 1)),
        (3, "C again", "Venture", "Evergreen", "M3", 2022, _m(2021, 1)),  # listed twice: smallest class, earliest year
        (4, "D", None, "Drawdown", "M4", None, _m(2021, 1)),
    ]

    def call(tid, fund, day, amount, kind="capital_call"):
        return (tid, 1, fund, day, kind, Decimal(amount), AT, "f.csv", None)

    txns = [
        call(1, 1, dt.date(2021, 1, 10), "100.00"), call(2, 2, dt.date(2021, 1, 20), "300.00"),
        call(3, 3, dt.date(2021, 1, 5), "100.00"), call(4, 4, dt.date(2021, 1, 5), "50.00"),
        call(5, 1, dt.date(2021, 2, 3), "900.00"),          # booked in February: counts from March on
        call(6, 2, dt.date(2021, 1, 2), "999.00", "fee"),   # not a capital call
        call(7, 9, dt.date(2021, 1, 2), "500.00"),          # fund not listed: left out
    ]
    navs = [(f, _m(2021, mo), v, AT) for f, series in {
        1: [10.0, 11.0, 11.0], 2: [20.0, 18.0, 18.0], 3: [5.0, 5.5, 5.5], 4: [1.0, 1.0, 1.0], 9: [1.0, 2.0, 2.0],
    }.items() for mo, v in zip((1, 2, 3), series)]
    got = nav.return_attribution(
        nav.nav_current(spark.createDataFrame(navs, NAV_FEED)),
        spark.createDataFrame(txns, TRANSACTION_FEED),
        spark.createDataFrame(funds, FUND_FEED),
    ).collect()
    rows = {(r.month, r.dimension, r.segment): r for r in got}
    feb = _m(2021, 2)
    # February weights: fund 1 100, fund 2 300, fund 3 100, fund 4 50; returns 0.1, -0.1, 0.1, 0.0.
    total = 550.0
    port = (100 * 0.1 + 300 * -0.1 + 100 * 0.1 + 50 * 0.0) / total
    buyout = rows[(feb, "asset_class", "buyout")]
    assert buyout.funds == 2 and math.isclose(buyout.weight, 400 / total)
    assert math.isclose(buyout.segment_return, (100 * 0.1 + 300 * -0.1) / 400)
    assert math.isclose(buyout.contribution, (100 * 0.1 + 300 * -0.1) / total)
    assert math.isclose(rows[(feb, "asset_class", "credit")].weight, 100 / total)
    assert rows[(feb, "asset_class", None)].funds == 1
    assert {k[2] for k in rows if k[:2] == (feb, "vintage_year")} == {"2020", "2021", None}
    assert rows[(feb, "vintage_year", "2021")].funds == 2
    for r in got:
        if r.month == feb:
            assert math.isclose(r.portfolio_return, port)
    # March: every return is 0 and fund 1 now holds 1000.
    mar = _m(2021, 3)
    assert math.isclose(rows[(mar, "asset_class", "buyout")].weight, 1300 / 1450)
    assert all(r.portfolio_return == 0 for r in got if r.month == mar)
    # January has no earlier calls and no earlier month: no rows.
    assert {r.month for r in got} == {feb, mar}
    for dim in ("asset_class", "vintage_year"):
        for month in (feb, mar):
            parts = [r for r in got if r.month == month and r.dimension == dim]
            assert math.isclose(sum(r.contribution for r in parts), parts[0].portfolio_return, abs_tol=1e-12)
            assert math.isclose(sum(r.weight for r in parts), 1.0)


def test_rolling_volatility_matches_a_direct_computation(spark):
    import statistics

    rnd = random.Random(11)
    rows, series = [], {}
    for fund in range(1, 15):
        v, month, s = 50.0, _m(2021, 1), {}
        for _ in range(rnd.randint(2, 40)):
            v = round(v * rnd.uniform(0.9, 1.1), 3)
            if rnd.random() < 0.1:
                rows.append((fund, month, float("nan"), AT))  # an unusable month breaks the return chain
            else:
                rows.append((fund, month, v, AT))
                s[month] = v
            month = _m(month.year + month.month // 12, month.month % 12 + 1)
        series[fund] = s
    got = {(r.fund_id, r.as_of_month): r for r in nav.rolling_volatility(
        nav.nav_current(spark.createDataFrame(rows, NAV_FEED))).collect()}

    def index(d):
        return d.year * 12 + d.month

    want = {}
    for fund, s in series.items():
        rets = {}
        for month, v in s.items():
            prev = _m(month.year - (month.month == 1), (month.month - 2) % 12 + 1)
            if prev in s:
                rets[month] = v / s[prev] - 1
        for month in rets:
            window = [r for m, r in rets.items() if 0 <= index(month) - index(m) <= 11]
            if len(window) >= 6:
                want[(fund, month)] = (len(window), statistics.fmean(window), statistics.stdev(window) * math.sqrt(12))
    assert set(got) == set(want) and want
    for key, (n, mean, vol) in want.items():
        r = got[key]
        assert r.return_months == n
        assert math.isclose(r.mean_return, mean, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.annualized_volatility, vol, rel_tol=1e-9, abs_tol=1e-12)
