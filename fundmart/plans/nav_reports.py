"""Report jobs over the NAV feed: restatement resolution, usable series,
returns, gaps, forward fill, anomalies, drawdowns, trailing volatility,
paid-in-weighted return attribution, as-of lookup and trend forecast.

Every job first reduces the feed to one row per fund and reported month
(``nav_current``), so later windows partition by fund over bounded groups.
Each job has the same result written as SQL beside it, over views named after the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmart.operators import nav
from fundmart.sources import feeds

# Latest report per fund and month: greatest reported_at, then the largest
# value with null lowest and NaN highest; version and distinct value counts.
NAV_CURRENT_CTE = """
WITH cur AS (
  SELECT fund_id, as_of_month,
         arg_max_null(nav_per_unit, (reported_at, CASE WHEN nav_per_unit IS NULL THEN 0 ELSE 1 END, nav_per_unit)) AS nav_per_unit,
         MAX(reported_at) AS reported_at, COUNT(*) AS versions, COUNT(DISTINCT nav_per_unit) AS distinct_values
  FROM nav_feed WHERE as_of_month IS NOT NULL GROUP BY fund_id, as_of_month
),
usable AS (
  SELECT fund_id, as_of_month, nav_per_unit FROM cur
  WHERE day(as_of_month) = 1 AND nav_per_unit IS NOT NULL AND NOT isnan(nav_per_unit) AND nav_per_unit > 0
)
"""


def current(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return nav.nav_current(feeds.navs(spark, feeds_dir))


def nav_current(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Latest reported value per fund and reported month, with version counts."""
    return current(spark, feeds_dir)


NAV_CURRENT_SQL = NAV_CURRENT_CTE + "SELECT * FROM cur"


def nav_latest_per_fund(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each fund's most recent usable NAV per unit and its month."""
    return nav.latest_per_fund(current(spark, feeds_dir))


NAV_LATEST_PER_FUND_SQL = NAV_CURRENT_CTE + """
SELECT fund_id, MAX(as_of_month) AS as_of_month, arg_max(nav_per_unit, as_of_month) AS nav_per_unit
FROM usable GROUP BY fund_id
"""


def nav_monthly_returns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Month-over-month returns for consecutive usable months."""
    return nav.monthly_returns(current(spark, feeds_dir))


NAV_MONTHLY_RETURNS_SQL = NAV_CURRENT_CTE + """
SELECT u.fund_id, u.as_of_month, u.nav_per_unit, p.nav_per_unit AS prev_nav_per_unit,
       u.nav_per_unit / p.nav_per_unit - 1 AS monthly_return
FROM usable u JOIN usable p ON p.fund_id = u.fund_id AND p.as_of_month = CAST(u.as_of_month - INTERVAL 1 MONTH AS DATE)
"""


def nav_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missing months between each fund's first and last reported month."""
    return nav.gaps(feeds.navs(spark, feeds_dir))


NAV_GAPS_SQL = """
WITH rep AS (SELECT DISTINCT fund_id, as_of_month FROM nav_feed WHERE day(as_of_month) = 1),
pairs AS (SELECT fund_id, as_of_month, lag(as_of_month) OVER (PARTITION BY fund_id ORDER BY as_of_month) AS prev FROM rep),
runs AS (
  SELECT fund_id, CAST(prev + INTERVAL 1 MONTH AS DATE) AS gap_start, CAST(as_of_month - INTERVAL 1 MONTH AS DATE) AS gap_end
  FROM pairs WHERE prev IS NOT NULL AND prev + INTERVAL 1 MONTH < as_of_month
)
SELECT fund_id, CAST(unnest(generate_series(gap_start, gap_end, INTERVAL 1 MONTH)) AS DATE) AS missing_month, gap_start,
       CAST(date_diff('month', gap_start, gap_end) + 1 AS INTEGER) AS gap_length
FROM runs
"""


def nav_filled_series(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gap-free monthly series per fund, carrying the last usable value forward."""
    return nav.filled_series(current(spark, feeds_dir))


NAV_FILLED_SERIES_SQL = NAV_CURRENT_CTE + """
, nxt AS (SELECT *, lead(as_of_month) OVER (PARTITION BY fund_id ORDER BY as_of_month) AS next_month FROM usable)
SELECT fund_id, month, nav_per_unit, month <> as_of_month AS is_filled, as_of_month AS source_month
FROM (
  SELECT fund_id, as_of_month, nav_per_unit,
         CAST(unnest(generate_series(as_of_month, COALESCE(CAST(next_month - INTERVAL 1 MONTH AS DATE), as_of_month),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM nxt
)
"""


def nav_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Unusable values and tenfold jumps from the previous usable value."""
    return nav.anomalies(current(spark, feeds_dir))


NAV_ANOMALIES_SQL = NAV_CURRENT_CTE + """
, rows AS (
  SELECT fund_id, as_of_month, nav_per_unit,
         last_value(CASE WHEN nav_per_unit IS NOT NULL AND NOT isnan(nav_per_unit) AND nav_per_unit > 0 THEN nav_per_unit END
                    IGNORE NULLS) OVER (PARTITION BY fund_id ORDER BY as_of_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prev
  FROM cur WHERE day(as_of_month) = 1
),
flagged AS (
  SELECT *, CASE WHEN nav_per_unit IS NULL THEN 'null' WHEN isnan(nav_per_unit) THEN 'nan'
                 WHEN nav_per_unit <= 0 THEN 'non_positive'
                 WHEN prev IS NOT NULL AND (nav_per_unit / prev > 10 OR nav_per_unit / prev < 0.1) THEN 'jump' END AS reason
  FROM rows
)
SELECT fund_id, as_of_month, nav_per_unit, reason, CASE WHEN reason = 'jump' THEN prev END AS prev_nav_per_unit
FROM flagged WHERE reason IS NOT NULL
"""


def nav_drawdown(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per fund: the deepest fall of NAV per unit from an earlier peak, and the fall now."""
    return nav.drawdown(current(spark, feeds_dir))


NAV_DRAWDOWN_SQL = NAV_CURRENT_CTE + """
, r AS (
  SELECT fund_id, as_of_month, nav_per_unit,
         max(nav_per_unit) OVER (PARTITION BY fund_id ORDER BY as_of_month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM usable
),
d AS (SELECT *, nav_per_unit / peak - 1 AS dd FROM r),
worst AS (
  SELECT fund_id, CAST(COUNT(*) AS INTEGER) AS months, arg_min(as_of_month, (dd, as_of_month)) AS trough_month,
         MIN(dd) AS max_drawdown, MAX(as_of_month) AS latest_month, arg_max(dd, as_of_month) AS current_drawdown
  FROM d GROUP BY fund_id
)
SELECT w.fund_id, w.months,
       (SELECT MAX(p.as_of_month) FROM usable p
        WHERE p.fund_id = w.fund_id AND p.as_of_month <= w.trough_month AND p.nav_per_unit = t.peak) AS peak_month,
       t.peak AS peak_nav_per_unit, w.trough_month, t.nav_per_unit AS trough_nav_per_unit, w.max_drawdown,
       w.latest_month, w.current_drawdown
FROM worst w JOIN d t ON t.fund_id = w.fund_id AND t.as_of_month = w.trough_month
"""


def nav_rolling_volatility(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per fund and month: count, mean and annualized volatility of the monthly returns of the trailing year."""
    return nav.rolling_volatility(current(spark, feeds_dir))


NAV_ROLLING_VOLATILITY_SQL = NAV_CURRENT_CTE + """
, ret AS (
  SELECT u.fund_id, u.as_of_month, u.nav_per_unit / p.nav_per_unit - 1 AS r,
         year(u.as_of_month) * 12 + month(u.as_of_month) AS mi
  FROM usable u JOIN usable p ON p.fund_id = u.fund_id AND p.as_of_month = CAST(u.as_of_month - INTERVAL 1 MONTH AS DATE)
),
win AS (
  SELECT fund_id, as_of_month, CAST(COUNT(*) OVER w AS INTEGER) AS return_months, AVG(r) OVER w AS mean_return,
         STDDEV_SAMP(r) OVER w * sqrt(12) AS annualized_volatility
  FROM ret WINDOW w AS (PARTITION BY fund_id ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT * FROM win WHERE return_months >= 6
"""


def nav_return_attribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly portfolio NAV return weighted by paid-in capital, split into asset class and vintage contributions."""
    return nav.return_attribution(
        current(spark, feeds_dir), feeds.transactions(spark, feeds_dir), feeds.funds(spark, feeds_dir)
    )


NAV_RETURN_ATTRIBUTION_SQL = NAV_CURRENT_CTE + """
, ret AS (
  SELECT u.fund_id, u.as_of_month AS month, u.nav_per_unit / p.nav_per_unit - 1 AS r
  FROM usable u JOIN usable p ON p.fund_id = u.fund_id AND p.as_of_month = CAST(u.as_of_month - INTERVAL 1 MONTH AS DATE)
),
calls AS (
  SELECT fund_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, SUM(amount) AS called
  FROM transaction_feed
  WHERE txn_type = 'capital_call' AND amount IS NOT NULL AND fund_id IS NOT NULL AND txn_date IS NOT NULL
  GROUP BY 1, 2
),
held AS (
  SELECT r.fund_id, r.month, r.r, SUM(c.called) AS w
  FROM ret r JOIN calls c ON c.fund_id = r.fund_id AND c.month < r.month
  GROUP BY r.fund_id, r.month, r.r HAVING SUM(c.called) > 0
),
attrs AS (
  SELECT fund_id, MIN(LOWER(TRIM(asset_class))) AS asset_class, CAST(MIN(vintage_year) AS VARCHAR) AS vintage_year
  FROM fund_feed WHERE fund_id IS NOT NULL GROUP BY fund_id
),
x AS (SELECT h.month, h.w, CAST(h.w AS DOUBLE) * h.r AS wr, a.asset_class, a.vintage_year FROM held h JOIN attrs a USING (fund_id)),
tot AS (SELECT month, CAST(SUM(w) AS DOUBLE) AS tw, SUM(wr) AS twr FROM x GROUP BY month),
seg AS (
  SELECT month, 'asset_class' AS dimension, asset_class AS segment, COUNT(*) AS funds, SUM(w) AS sw, SUM(wr) AS swr
  FROM x GROUP BY month, asset_class
  UNION ALL
  SELECT month, 'vintage_year', vintage_year, COUNT(*), SUM(w), SUM(wr) FROM x GROUP BY month, vintage_year
)
SELECT s.month, s.dimension, s.segment, CAST(s.funds AS INTEGER) AS funds, CAST(s.sw AS DOUBLE) / t.tw AS weight,
       s.swr / CAST(s.sw AS DOUBLE) AS segment_return, s.swr / t.tw AS contribution, t.twr / t.tw AS portfolio_return
FROM seg s JOIN tot t USING (month)
"""


def asof_nav_for_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each transaction with its fund's latest usable NAV on or before its date."""
    return nav.asof_nav(feeds.transactions(spark, feeds_dir), current(spark, feeds_dir))


ASOF_NAV_FOR_TRANSACTIONS_SQL = NAV_CURRENT_CTE + """
SELECT t.transaction_id, t.fund_id, t.txn_date, u.as_of_month AS nav_month, u.nav_per_unit
FROM transaction_feed t ASOF LEFT JOIN usable u ON u.fund_id = t.fund_id AND u.as_of_month <= t.txn_date
"""


def nav_trend_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Next-month NAV from a log-linear fit to each fund's last twelve usable months."""
    return nav.trend_forecast(current(spark, feeds_dir), points=12, min_points=3)


NAV_TREND_FORECAST_SQL = NAV_CURRENT_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY as_of_month DESC) AS rn,
         first_value(as_of_month) OVER (PARTITION BY fund_id ORDER BY as_of_month DESC) AS last_month,
         first_value(nav_per_unit) OVER (PARTITION BY fund_id ORDER BY as_of_month DESC) AS last_nav
  FROM usable
),
pts AS (
  SELECT fund_id, last_month, last_nav, CAST(date_diff('month', last_month, as_of_month) AS DOUBLE) AS m, ln(nav_per_unit) AS y
  FROM ranked WHERE rn <= 12
),
fit AS (
  SELECT fund_id, last_month, last_nav, COUNT(*) AS n, regr_slope(y, m) AS b, regr_intercept(y, m) AS a
  FROM pts GROUP BY fund_id, last_month, last_nav HAVING COUNT(*) >= 3
)
SELECT fund_id, CAST(last_month + INTERVAL 1 MONTH AS DATE) AS forecast_month, exp(a + b) AS forecast_nav,
       exp(b) - 1 AS monthly_growth, CAST(n AS INTEGER) AS points, last_nav
FROM fit
"""
