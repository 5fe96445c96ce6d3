"""NAV history operators: restatement resolution, usable series, returns,
gaps, forward-filled series, anomaly flags, drawdowns, trailing volatility,
return attribution, as-of lookup and trend forecast.

Every operator first reduces the feed to one row per fund and month
(``nav_current``), so windows partition by fund over at most a few hundred
months each; no window ever sees a large group. Series are expanded with
``sequence``/``explode`` between known months instead of joining against a
calendar grid.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.columns import is_month_start, month_start, quarter_start, usable_nav
from fundmart.functions.joins import lookup_join
from fundmart.functions.text import strip_ws



def _one_month():
    return F.expr("INTERVAL 1 MONTH")


def nav_current(nav: DataFrame) -> DataFrame:
    """Latest reported value per (fund_id, as_of_month), with version counts.

    The kept row has the greatest ``reported_at``; ties go to the largest
    value, null lowest and NaN highest (Spark orders NaN above every number).
    A single aggregation with map-side partial combine: restatements of one
    key are merged before the shuffle.
    """
    v = F.col("nav_per_unit")
    rank_key = F.struct(
        F.col("reported_at").alias("r"),
        v.isNotNull().cast("int").alias("has_value"),
        v.alias("v"),
    )
    agg = nav.where(F.col("as_of_month").isNotNull()).groupBy("fund_id", "as_of_month").agg(
        F.max(rank_key).alias("_best"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(v).alias("distinct_values"),
    )
    return agg.select(
        "fund_id", "as_of_month",
        F.col("_best.v").alias("nav_per_unit"),
        F.col("_best.r").alias("reported_at"),
        "versions", "distinct_values",
    )


def usable_months(current: DataFrame) -> DataFrame:
    """Resolved rows dated on a month's first day with a usable value."""
    return current.where(is_month_start("as_of_month") & usable_nav("nav_per_unit")).select(
        "fund_id", "as_of_month", "nav_per_unit"
    )


def latest_per_fund(current: DataFrame) -> DataFrame:
    """Each fund's greatest usable month and its value."""
    best = usable_months(current).groupBy("fund_id").agg(
        F.max(F.struct("as_of_month", "nav_per_unit")).alias("_b")
    )
    return best.select("fund_id", F.col("_b.as_of_month").alias("as_of_month"), F.col("_b.nav_per_unit").alias("nav_per_unit"))


def monthly_returns(current: DataFrame) -> DataFrame:
    """Return over the previous calendar month, where both months are usable."""
    w = Window.partitionBy("fund_id").orderBy("as_of_month")
    u = usable_months(current).select(
        "*",
        F.lag("as_of_month").over(w).alias("_prev_month"),
        F.lag("nav_per_unit").over(w).alias("prev_nav_per_unit"),
    )
    return u.where(F.col("_prev_month") == F.add_months("as_of_month", -1)).select(
        "fund_id", "as_of_month", "nav_per_unit", "prev_nav_per_unit",
        (F.col("nav_per_unit") / F.col("prev_nav_per_unit") - 1).alias("monthly_return"),
    )


def gaps(nav: DataFrame) -> DataFrame:
    """Months missing between each fund's first and last reported month.

    A month is reported by any first-of-month row, whatever its value.
    Each pair of consecutive reported months more than one month apart
    expands into its run of missing months.
    """
    reported = nav.where(F.col("as_of_month").isNotNull() & is_month_start("as_of_month")).select(
        "fund_id", "as_of_month"
    ).distinct()
    w = Window.partitionBy("fund_id").orderBy("as_of_month")
    pairs = reported.select("fund_id", "as_of_month", F.lag("as_of_month").over(w).alias("_prev"))
    runs = pairs.where(F.col("_prev").isNotNull()).select(
        "fund_id",
        F.add_months("_prev", 1).alias("gap_start"),
        F.add_months("as_of_month", -1).alias("_gap_end"),
    ).where(F.col("gap_start") <= F.col("_gap_end"))
    length = (F.months_between("_gap_end", "gap_start") + 1).cast("int")
    return runs.select(
        "fund_id",
        F.explode(F.sequence("gap_start", "_gap_end", _one_month())).alias("missing_month"),
        "gap_start",
        length.alias("gap_length"),
    )


def filled_series(current: DataFrame) -> DataFrame:
    """Gap-free monthly series per fund, carrying the last usable value forward."""
    w = Window.partitionBy("fund_id").orderBy("as_of_month")
    u = usable_months(current).select("*", F.lead("as_of_month").over(w).alias("_next"))
    last = F.coalesce(F.add_months("_next", -1), F.col("as_of_month"))
    exploded = u.select(
        "fund_id",
        F.explode(F.sequence("as_of_month", last, _one_month())).alias("month"),
        "nav_per_unit",
        F.col("as_of_month").alias("source_month"),
    )
    return exploded.select(
        "fund_id", "month", "nav_per_unit",
        (F.col("month") != F.col("source_month")).alias("is_filled"),
        "source_month",
    )


def _with_reason(current: DataFrame) -> DataFrame:
    """First-of-month rows with why the value is implausible, or null, and the usable value before it."""
    v = F.col("nav_per_unit")
    rows = current.where(is_month_start("as_of_month")).select("fund_id", "as_of_month", "nav_per_unit")
    w = Window.partitionBy("fund_id").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(usable_nav(v), v), ignorenulls=True).over(w)
    rows = rows.withColumn("_prev", prev)
    ratio = v / F.col("_prev")
    reason = (
        F.when(v.isNull(), "null")
        .when(F.isnan(v), "nan")
        .when(v <= 0, "non_positive")
        .when(F.col("_prev").isNotNull() & ((ratio > 10) | (ratio < 0.1)), "jump")
    )
    return rows.withColumn("reason", reason)


def anomalies(current: DataFrame) -> DataFrame:
    """Unusable values and tenfold jumps from the previous usable value."""
    return _with_reason(current).where(F.col("reason").isNotNull()).select(
        "fund_id", "as_of_month", "nav_per_unit", "reason",
        F.when(F.col("reason") == "jump", F.col("_prev")).alias("prev_nav_per_unit"),
    )


def nav_at_quarter_ends(current: DataFrame, start: dt.date, last: dt.date) -> DataFrame:
    """Each fund's latest plausible value at the end of every quarter from its first one on.

    Values that ``anomalies`` lists are passed over. ``start`` and ``last`` are the first
    days of the first and last quarter wanted; the first one takes all earlier months.
    """
    months = _with_reason(current).where(F.col("reason").isNull())
    months = months.withColumn("quarter", F.greatest(quarter_start("as_of_month"), F.lit(start))).where(F.col("quarter") <= F.lit(last))
    latest = months.groupBy("fund_id", "quarter").agg(F.max(F.struct("as_of_month", "nav_per_unit")).alias("_latest"))
    following = F.lead("quarter").over(Window.partitionBy("fund_id").orderBy("quarter"))
    until = F.coalesce(F.add_months(following, -3), F.lit(last))
    steps = latest.select("fund_id", "quarter", until.alias("_until"), F.col("_latest.nav_per_unit").alias("nav_per_unit"))
    return steps.select("fund_id", F.explode(F.sequence("quarter", "_until", F.expr("INTERVAL 3 MONTH"))).alias("quarter"), "nav_per_unit")


def drawdown(current: DataFrame) -> DataFrame:
    """Deepest peak-to-trough fall of each fund's usable NAV series, and the fall now.

    A running maximum per fund (a window over at most a few hundred months)
    carries the peak and the latest month that reached it; the drawdown of a
    month is its value over that peak, less one. One aggregation per fund
    keeps the deepest month (earliest on ties) and the latest month.
    """
    u = usable_months(current)
    w = Window.partitionBy("fund_id").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct(F.col("nav_per_unit").alias("v"), F.col("as_of_month").alias("m"))).over(w)
    rows = u.select("fund_id", "as_of_month", "nav_per_unit", peak.alias("_peak"))
    rows = rows.withColumn("_dd", F.col("nav_per_unit") / F.col("_peak.v") - 1)
    agg = rows.groupBy("fund_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min(F.struct(F.col("_dd").alias("dd"), F.col("as_of_month").alias("m"), "nav_per_unit", "_peak")).alias("_worst"),
        F.max(F.struct(F.col("as_of_month").alias("m"), F.col("_dd").alias("dd"))).alias("_now"),
    )
    return agg.select(
        "fund_id", "months",
        F.col("_worst._peak.m").alias("peak_month"),
        F.col("_worst._peak.v").alias("peak_nav_per_unit"),
        F.col("_worst.m").alias("trough_month"),
        F.col("_worst.nav_per_unit").alias("trough_nav_per_unit"),
        F.col("_worst.dd").alias("max_drawdown"),
        F.col("_now.m").alias("latest_month"),
        F.col("_now.dd").alias("current_drawdown"),
    )


def rolling_volatility(current: DataFrame, months: int = 12, min_returns: int = 6) -> DataFrame:
    """Trailing volatility of each fund's monthly NAV returns.

    For each month with a return, the returns of that month and the
    ``months - 1`` calendar months before it (a month without a return simply
    adds nothing) give their count, mean and sample standard deviation; the
    deviation times sqrt(12) is the annualized volatility. Months whose window
    holds fewer than ``min_returns`` returns are left out. The window is a
    range frame over a month number within one fund, so it sees at most a few
    hundred rows.
    """
    r = monthly_returns(current).withColumn("_mi", F.year("as_of_month") * 12 + F.month("as_of_month"))
    w = Window.partitionBy("fund_id").orderBy("_mi").rangeBetween(-(months - 1), 0)
    rows = r.select(
        "fund_id", "as_of_month",
        F.count(F.lit(1)).over(w).cast("int").alias("return_months"),
        F.avg("monthly_return").over(w).alias("mean_return"),
        (F.stddev_samp("monthly_return").over(w) * F.lit(math.sqrt(12))).alias("annualized_volatility"),
    )
    return rows.where(F.col("return_months") >= min_returns)


def return_attribution(current: DataFrame, transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Each month's portfolio NAV return, weighted by paid-in capital, split by
    asset class and by vintage year.

    A fund counts in month m when it has a monthly return for m and capital
    calls booked in earlier months; its weight is that paid-in capital. For
    each dimension the segments' contributions (segment weight times segment
    return) add up to the portfolio return. A fund listed more than once takes
    its smallest asset class, without regard to case and outer blanks, and its
    earliest vintage year.

    Paid-in capital before each month is a running sum per fund over its
    months (calls pre-summed per fund and month, so a fund holding much of
    the feed is reduced before the shuffle); every later step works on one
    row per fund and month.
    """
    returns = monthly_returns(current).select(
        "fund_id", F.col("as_of_month").alias("month"), F.col("monthly_return").alias("_r")
    )
    calls = transactions.where(
        (F.col("txn_type") == "capital_call") & F.col("amount").isNotNull()
        & F.col("fund_id").isNotNull() & F.col("txn_date").isNotNull()
    ).groupBy("fund_id", month_start("txn_date").alias("month")).agg(F.sum("amount").alias("_called"))
    w = Window.partitionBy("fund_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    held = returns.join(calls, ["fund_id", "month"], "full").select(
        "fund_id", "month", "_r", F.sum("_called").over(w).alias("_w")
    ).where(F.col("_r").isNotNull() & (F.col("_w") > 0))
    attrs = funds.where(F.col("fund_id").isNotNull()).groupBy("fund_id").agg(
        F.min(F.lower(strip_ws("asset_class"))).alias("asset_class"), F.min("vintage_year").cast("string").alias("vintage_year")
    )
    rows = lookup_join(held, attrs, "fund_id", "inner").select(
        "month", "_w", (F.col("_w").cast("double") * F.col("_r")).alias("_wr"),
        F.explode(F.array(
            F.struct(F.lit("asset_class").alias("dimension"), F.col("asset_class").alias("segment")),
            F.struct(F.lit("vintage_year").alias("dimension"), F.col("vintage_year").alias("segment")),
        )).alias("_s"),
    )
    seg = rows.groupBy("month", "_s.dimension", "_s.segment").agg(
        F.count(F.lit(1)).cast("int").alias("funds"), F.sum("_w").alias("_sw"), F.sum("_wr").alias("_swr")
    )
    # Every fund appears once per dimension, so the asset-class rows of a month
    # give its totals; a month has only as many rows as segments.
    by_month = Window.partitionBy("month")
    first_dim = F.col("dimension") == "asset_class"
    tw = F.sum(F.when(first_dim, F.col("_sw"))).over(by_month).cast("double")
    twr = F.sum(F.when(first_dim, F.col("_swr"))).over(by_month)
    return seg.select(
        "month", "dimension", "segment", "funds",
        (F.col("_sw").cast("double") / tw).alias("weight"),
        (F.col("_swr") / F.col("_sw").cast("double")).alias("segment_return"),
        (F.col("_swr") / tw).alias("contribution"),
        (twr / tw).alias("portfolio_return"),
    )


def asof_nav(transactions: DataFrame, current: DataFrame) -> DataFrame:
    """Each transaction with its fund's latest usable NAV on or before its date.

    An as-of join expressed as an equi-join: the filled series maps every
    month between a fund's first and last usable month to the latest usable
    month at or before it, and a transaction looks up the month of its date,
    capped at the fund's last usable month. A hot fund's transactions spread
    over many (fund, month) keys, and the lookup side has one row per fund
    and month, so it is broadcast when small and shuffled otherwise.
    """
    filled = filled_series(current).select(
        "fund_id", F.col("month").alias("_key"),
        F.col("source_month").alias("nav_month"), "nav_per_unit",
    )
    last = usable_months(current).groupBy("fund_id").agg(F.max("as_of_month").alias("_last"))
    t = transactions.select("transaction_id", "fund_id", "txn_date")
    t = lookup_join(t, last, "fund_id", "left")
    # least() skips nulls, so a null date must stay null explicitly.
    t = t.withColumn("_key", F.when(F.col("txn_date").isNotNull(), F.least(month_start("txn_date"), F.col("_last"))))
    out = lookup_join(t, filled, ["fund_id", "_key"], "left")
    return out.select("transaction_id", "fund_id", "txn_date", "nav_month", "nav_per_unit")


def trend_forecast(current: DataFrame, points: int = 12, min_points: int = 3) -> DataFrame:
    """Next-month NAV from an ordinary least-squares fit of ln(value) on month.

    Uses each fund's last ``points`` usable months; m is the distance in months
    from the last one (0, -1, ...). The fit is closed-form from five sums, so it
    is one aggregation per fund.
    """
    u = usable_months(current)
    w = Window.partitionBy("fund_id").orderBy(F.col("as_of_month").desc())
    ranked = u.select("*", F.row_number().over(w).alias("_rn"), F.first("as_of_month").over(w).alias("_last"),
                      F.first("nav_per_unit").over(w).alias("_last_nav"))
    kept = ranked.where(F.col("_rn") <= points).select(
        "fund_id", "_last", "_last_nav",
        F.months_between("as_of_month", "_last").cast("double").alias("m"),
        F.log("nav_per_unit").alias("y"),
    )
    s = kept.groupBy("fund_id", "_last", "_last_nav").agg(
        F.count(F.lit(1)).alias("n"), F.sum("m").alias("sm"), F.sum("y").alias("sy"),
        F.sum(F.col("m") * F.col("m")).alias("smm"), F.sum(F.col("m") * F.col("y")).alias("smy"),
    ).where(F.col("n") >= min_points)
    n, sm, sy, smm, smy = (F.col(c) for c in ("n", "sm", "sy", "smm", "smy"))
    b = (n * smy - sm * sy) / (n * smm - sm * sm)
    s = s.withColumn("b", b).withColumn("a", (sy - F.col("b") * sm) / n)
    return s.select(
        "fund_id",
        F.add_months("_last", 1).alias("forecast_month"),
        F.exp(F.col("a") + F.col("b")).alias("forecast_nav"),
        (F.exp("b") - 1).alias("monthly_growth"),
        F.col("n").cast("int").alias("points"),
        F.col("_last_nav").alias("last_nav"),
    )
