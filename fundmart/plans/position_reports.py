"""Report jobs over the registers: commitments, units held, values and what the books showed.

Each job takes the session and the folder of the feeds and returns a DataFrame. The SQL
beside a job states its result over views named after the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmart.operators import books, cash_forecast, nav, positions, register_breaks
from fundmart.sources import feeds

# One row per transaction id: the version that replaces all earlier ones.
CURRENT_CTE = """
WITH cur AS (
  SELECT * FROM transaction_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, source_file DESC,
    amount DESC NULLS LAST, txn_type DESC NULLS LAST, txn_date DESC NULLS LAST, fund_id DESC NULLS LAST,
    investor_id DESC NULLS LAST) = 1
)
"""

# Each fund's plausible NAV per first-of-month date.
PLAUSIBLE_NAV_CTE = """
, nav_rows AS (
  SELECT fund_id, as_of_month, nav_per_unit AS v, nav_per_unit > 0 AND NOT isnan(nav_per_unit) AS usable FROM nav_feed
  WHERE day(as_of_month) = 1
  QUALIFY ROW_NUMBER() OVER (PARTITION BY fund_id, as_of_month ORDER BY reported_at DESC, nav_per_unit DESC NULLS LAST) = 1
), nav_before AS (
  SELECT *, LAST_VALUE(CASE WHEN usable THEN v END IGNORE NULLS)
    OVER (PARTITION BY fund_id ORDER BY as_of_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM nav_rows
), plausible AS (
  SELECT fund_id, as_of_month, v FROM nav_before WHERE usable AND (prev IS NULL OR (v / prev <= 10 AND v / prev >= 0.1))
)
"""

QUARTERS = "(SELECT CAST(range AS DATE) AS q, CAST(range + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS qe FROM range(DATE '{}', DATE '2025-07-01', INTERVAL 3 MONTH))"


def investor_unfunded_commitments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Capital committed, called and still to be called, per investor, fund and month."""
    return positions.unfunded_commitments(feeds.commitments(spark, feeds_dir), feeds.transactions(spark, feeds_dir))


INVESTOR_UNFUNDED_COMMITMENTS_SQL = CURRENT_CTE + """
, pairs AS (
  SELECT investor_id, fund_id, GREATEST(MIN(date_trunc('month', commitment_date)), DATE '2021-01-01') AS first
  FROM commitment_feed WHERE investor_id IS NOT NULL AND fund_id IS NOT NULL AND commitment_date IS NOT NULL GROUP BY 1, 2
), grid AS (
  SELECT investor_id, fund_id, month, month + INTERVAL 1 MONTH AS upto FROM pairs,
    (SELECT CAST(range AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)) WHERE month >= first
), s AS (
  SELECT g.investor_id, g.fund_id, g.month,
    COALESCE((SELECT SUM(amount) FROM commitment_feed c WHERE c.investor_id = g.investor_id AND c.fund_id = g.fund_id AND c.commitment_date < g.upto), 0) AS committed,
    COALESCE((SELECT SUM(amount) FROM cur c WHERE c.investor_id = g.investor_id AND c.fund_id = g.fund_id AND c.txn_type = 'capital_call' AND c.txn_date < g.upto), 0) AS called
  FROM grid g
)
SELECT *, committed - called AS unfunded, CASE WHEN committed <> 0 THEN CAST(called AS DOUBLE) / CAST(committed AS DOUBLE) END AS called_ratio FROM s
"""


def fund_tvpi(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Value given back and still held over capital paid in, per fund and quarter."""
    return positions.fund_values(
        feeds.transactions(spark, feeds_dir), feeds.units(spark, feeds_dir), nav.nav_current(feeds.navs(spark, feeds_dir)))


TVPI_CTE = CURRENT_CTE + PLAUSIBLE_NAV_CTE + f"""
, funds AS (SELECT fund_id, MIN(txn_date) AS first FROM cur WHERE fund_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1),
sums AS (
  SELECT fund_id, qe AS quarter_end,
    COALESCE((SELECT SUM(amount) FROM cur c WHERE c.fund_id = f.fund_id AND c.txn_type = 'capital_call' AND c.txn_date <= qe), 0) AS paid_in,
    COALESCE((SELECT SUM(amount) FROM cur c WHERE c.fund_id = f.fund_id AND c.txn_type IN ('distribution', 'redemption') AND c.txn_date <= qe), 0) AS distributed,
    COALESCE((SELECT SUM(units) FROM unit_feed u WHERE u.fund_id = f.fund_id AND u.effective_date <= qe), 0) AS units,
    (SELECT arg_max(v, as_of_month) FROM plausible p WHERE p.fund_id = f.fund_id AND p.as_of_month <= qe) AS nav_per_unit
  FROM funds f, {QUARTERS.format('2021-01-01')} WHERE qe >= first
), valued AS (SELECT *, CASE WHEN units = 0 THEN 0 ELSE CAST(units AS DOUBLE) * nav_per_unit END AS residual_value FROM sums),
tvpi AS (
  SELECT *, CASE WHEN paid_in <> 0 THEN CAST(distributed AS DOUBLE) / CAST(paid_in AS DOUBLE) END AS dpi,
    CASE WHEN paid_in <> 0 THEN (CAST(distributed AS DOUBLE) + residual_value) / CAST(paid_in AS DOUBLE) END AS tvpi FROM valued
)
"""

FUND_TVPI_SQL = TVPI_CTE + "SELECT * FROM tvpi"


def investor_capital_account(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Roll-forward of each investor's value in each fund, quarter by quarter."""
    return positions.capital_accounts(
        feeds.units(spark, feeds_dir), feeds.transactions(spark, feeds_dir), nav.nav_current(feeds.navs(spark, feeds_dir)))


INVESTOR_CAPITAL_ACCOUNT_SQL = CURRENT_CTE + PLAUSIBLE_NAV_CTE + f"""
, pairs AS (
  SELECT investor_id, fund_id, GREATEST(MIN(date_trunc('quarter', effective_date)), DATE '2021-01-01') AS first
  FROM unit_feed WHERE investor_id IS NOT NULL AND fund_id IS NOT NULL AND effective_date IS NOT NULL GROUP BY 1, 2
), held AS (
  SELECT investor_id, fund_id, q, qe AS quarter_end, first,
    COALESCE((SELECT SUM(units) FROM unit_feed u WHERE u.investor_id = p.investor_id AND u.fund_id = p.fund_id AND u.effective_date <= qe), 0) AS units,
    (SELECT arg_max(v, as_of_month) FROM plausible n WHERE n.fund_id = p.fund_id AND n.as_of_month <= qe) AS nav_per_unit,
    COALESCE((SELECT SUM(amount) FROM cur c WHERE c.investor_id = p.investor_id AND c.fund_id = p.fund_id AND c.txn_type = 'capital_call' AND c.txn_date BETWEEN q AND qe), 0) AS contributed,
    COALESCE((SELECT SUM(amount) FROM cur c WHERE c.investor_id = p.investor_id AND c.fund_id = p.fund_id AND c.txn_type IN ('distribution', 'redemption') AND c.txn_date BETWEEN q AND qe), 0) AS distributed
  FROM pairs p, {QUARTERS.format('2020-10-01')}
), valued AS (SELECT *, CASE WHEN units = 0 THEN 0 ELSE CAST(units AS DOUBLE) * nav_per_unit END AS closing_value FROM held),
rolled AS (SELECT *, LAG(closing_value) OVER (PARTITION BY investor_id, fund_id ORDER BY q) AS opening_value FROM valued)
SELECT investor_id, fund_id, quarter_end, units, nav_per_unit, opening_value, contributed, distributed,
       closing_value - opening_value - contributed + distributed AS gain, closing_value
FROM rolled WHERE q >= first
"""


def fund_accrued_carry(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Carried interest accrued by each fund's manager per quarter, and the value left to investors."""
    return positions.accrued_carry(feeds.transactions(spark, feeds_dir), fund_tvpi(spark, feeds_dir))


FUND_ACCRUED_CARRY_SQL = TVPI_CTE + """
, hurdle AS (
  SELECT t.*, COALESCE((SELECT SUM(CASE WHEN txn_type = 'capital_call' THEN 1 ELSE -1 END * CAST(amount AS DOUBLE) * pow(1.08, date_diff('day', txn_date, t.quarter_end) / 365.0))
    FROM cur c WHERE c.fund_id = t.fund_id AND c.txn_type IN ('capital_call', 'distribution', 'redemption') AND c.txn_date <= t.quarter_end), 0) AS hurdle_value,
    distributed + residual_value - paid_in AS profit FROM tvpi t
), carry AS (
  SELECT *, CASE WHEN residual_value IS NOT NULL THEN GREATEST(LEAST(residual_value - hurdle_value, 0.2 * profit), 0) END AS accrued_carry FROM hurdle
)
SELECT fund_id, quarter_end, residual_value, hurdle_value, profit, accrued_carry, residual_value - accrued_carry AS net_value FROM carry
"""


def pooled_horizon_irr(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pooled rate of return per asset class over one year, three years and since inception."""
    return positions.pooled_horizon_returns(
        feeds.transactions(spark, feeds_dir), fund_tvpi(spark, feeds_dir), feeds.funds(spark, feeds_dir))


def cash_flow_as_known(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each booking month's net cash flow as the books showed it at every later month-end."""
    return books.cash_flow_as_known(feeds.transactions(spark, feeds_dir))


CASH_FLOW_AS_KNOWN_SQL = """
WITH known AS (
  SELECT CAST(range AS DATE) AS known_month, timezone('UTC', range + INTERVAL 1 MONTH) AS upto
  FROM range(DATE '2021-01-01', (SELECT CAST(date_trunc('month', timezone('UTC', MAX(received_at))) AS DATE) + 1 FROM transaction_feed), INTERVAL 1 MONTH)
), seen AS (
  SELECT k.known_month, CAST(date_trunc('month', txn_date) AS DATE) AS month,
    CASE WHEN txn_type IN ('capital_call', 'fee') THEN -amount WHEN txn_type IN ('distribution', 'redemption') THEN amount ELSE 0 END AS cash_flow
  FROM known k JOIN transaction_feed t ON t.received_at < k.upto
  QUALIFY ROW_NUMBER() OVER (PARTITION BY known_month, transaction_id ORDER BY received_at DESC, source_file DESC, amount DESC NULLS LAST,
    txn_type DESC NULLS LAST, txn_date DESC NULLS LAST, fund_id DESC NULLS LAST, investor_id DESC NULLS LAST) = 1
), sums AS (SELECT known_month, month, COUNT(*) AS n, SUM(cash_flow) AS net FROM seen GROUP BY 1, 2),
grid AS (
  SELECT m.month, k.known_month FROM (SELECT CAST(range AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)) m
  JOIN known k ON k.known_month >= m.month
), books AS (SELECT month, known_month, COALESCE(n, 0) AS transactions, COALESCE(net, 0) AS net_cash_flow FROM grid LEFT JOIN sums USING (month, known_month))
SELECT *, net_cash_flow - COALESCE(LAG(net_cash_flow) OVER (PARTITION BY month ORDER BY known_month), 0) AS change FROM books
"""


def unit_register_breaks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Unit register entries and capital calls that don't match each other."""
    return register_breaks.unit_register_breaks(feeds.units(spark, feeds_dir), feeds.transactions(spark, feeds_dir))


UNIT_REGISTER_BREAKS_SQL = CURRENT_CTE + """
, e AS (
  SELECT CASE WHEN c.transaction_id IS NULL THEN 'no_transaction' WHEN c.txn_type IS NULL OR c.txn_type NOT IN ('capital_call', 'redemption') THEN 'wrong_type'
      WHEN u.investor_id IS DISTINCT FROM c.investor_id THEN 'wrong_investor' WHEN u.fund_id IS DISTINCT FROM c.fund_id THEN 'wrong_fund' END AS reason,
    u.unit_entry_id, u.transaction_id, u.units, c.amount
  FROM unit_feed u LEFT JOIN cur c ON c.transaction_id = u.transaction_id
)
SELECT * FROM e WHERE reason IS NOT NULL
UNION ALL SELECT 'no_units', NULL, transaction_id, NULL, amount FROM cur
WHERE txn_type = 'capital_call' AND transaction_id NOT IN (SELECT transaction_id FROM unit_feed WHERE transaction_id IS NOT NULL)
"""


def fund_cash_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Capital calls and distributions that each fund can expect in the next four quarters."""
    return cash_forecast.forecast(
        feeds.transactions(spark, feeds_dir), feeds.commitments(spark, feeds_dir), feeds.funds(spark, feeds_dir))
