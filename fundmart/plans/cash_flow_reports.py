"""Report jobs over the signed cash-flow fact.

Each job takes the session and the folder holding the four feeds and returns
a lazy DataFrame. The fact is rebuilt from ``transaction_feed`` and
``fund_feed`` exactly as the warehouse builds ``fct_cash_flow``: a fund
listed twice doubles its transactions, and orphans keep one row with a null
key.

Beside each job is the same report written as SQL over views named after
the feeds (``transaction_feed``, ``fund_feed``, ...). The SQL states the
result independently of the DataFrame plan; the tests run it in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.operators import cash_flow as cf
from fundmart.operators import marts
from fundmart.sources import feeds

# The cash-flow fact as a common table expression: one row per transaction
# per matching fund row (a null key when none matches), signed from the
# investor's view.
FACT_CTE = """
WITH fct AS (
  SELECT t.transaction_id, t.investor_id, md5(CAST(f.fund_id AS VARCHAR)) AS fund_key,
         t.txn_date, t.txn_type, t.amount,
         CAST(CASE WHEN t.txn_type IN ('capital_call', 'fee') THEN -t.amount
                   WHEN t.txn_type IN ('distribution', 'redemption') THEN t.amount
                   ELSE 0 END AS DECIMAL(18,2)) AS cash_flow
  FROM transaction_feed t LEFT JOIN fund_feed f ON f.fund_id = t.fund_id
)
"""


def fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """``fct_cash_flow`` computed from the feeds, without storing it."""
    return marts.cash_flow_from_funds(feeds.transactions(spark, feeds_dir), feeds.funds(spark, feeds_dir))


def dim_fund(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The fund dimension computed from the fund feed, without storing it."""
    return marts.dim_fund(feeds.funds(spark, feeds_dir))


DIM_FUND_SQL = """
SELECT md5(CAST(fund_id AS VARCHAR)) AS fund_key, fund_id, fund_name, asset_class, structure, manager, vintage_year
FROM fund_feed
"""

FCT_CASH_FLOW_SQL = FACT_CTE + "SELECT * FROM fct"


def net_cash_flow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows and the exact net cash flow over the whole fact."""
    return marts.net_cash_flow(fact(spark, feeds_dir))


NET_CASH_FLOW_SQL = FACT_CTE + """
SELECT COUNT(*) AS fact_rows, CAST(SUM(cash_flow) AS DOUBLE) AS net_cash_flow FROM fct
"""


def net_cash_flow_by_fund(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Transactions and net cash flow per fund key; orphans share the null key."""
    return cf.by_fund(fact(spark, feeds_dir))


NET_CASH_FLOW_BY_FUND_SQL = FACT_CTE + """
SELECT fund_key, COUNT(*) AS transactions, SUM(cash_flow) AS net_cash_flow FROM fct GROUP BY fund_key
"""


def net_cash_flow_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Transactions, inflows, outflows and net cash flow per month of the transaction date."""
    return cf.by_month(fact(spark, feeds_dir))


NET_CASH_FLOW_BY_MONTH_SQL = FACT_CTE + """
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, COUNT(*) AS transactions,
       COALESCE(SUM(cash_flow) FILTER (WHERE cash_flow > 0), 0) AS inflows,
       COALESCE(SUM(cash_flow) FILTER (WHERE cash_flow < 0), 0) AS outflows,
       SUM(cash_flow) AS net_cash_flow
FROM fct GROUP BY 1
"""


def fund_cash_flow_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Paid-in capital, fees, distributions, net cash flow and DPI per fund key."""
    return cf.fund_summary(fact(spark, feeds_dir))


FUND_CASH_FLOW_SUMMARY_SQL = FACT_CTE + """
SELECT fund_key,
       COALESCE(SUM(amount) FILTER (WHERE txn_type = 'capital_call'), 0) AS paid_in,
       COALESCE(SUM(amount) FILTER (WHERE txn_type = 'fee'), 0) AS fees,
       COALESCE(SUM(amount) FILTER (WHERE txn_type IN ('distribution', 'redemption')), 0) AS distributed,
       COALESCE(SUM(cash_flow), 0) AS net_cash_flow,
       CASE WHEN COALESCE(SUM(amount) FILTER (WHERE txn_type = 'capital_call'), 0) <> 0
            THEN CAST(COALESCE(SUM(amount) FILTER (WHERE txn_type IN ('distribution', 'redemption')), 0) AS DOUBLE)
                 / CAST(SUM(amount) FILTER (WHERE txn_type = 'capital_call') AS DOUBLE) END AS dpi
FROM fct WHERE fund_key IS NOT NULL GROUP BY fund_key
"""


def vintage_dpi_quartiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each fund's DPI ranked among the funds of its vintage year, with its quartile."""
    return cf.vintage_dpi_quartiles(fact(spark, feeds_dir), dim_fund(spark, feeds_dir))


VINTAGE_DPI_QUARTILES_SQL = FACT_CTE + """
, s AS (
  SELECT fund_key, COALESCE(SUM(amount) FILTER (WHERE txn_type = 'capital_call'), 0) AS paid_in,
         COALESCE(SUM(amount) FILTER (WHERE txn_type IN ('distribution', 'redemption')), 0) AS distributed
  FROM fct WHERE fund_key IS NOT NULL GROUP BY fund_key
), v AS (
  SELECT md5(CAST(fund_id AS VARCHAR)) AS fund_key, MIN(vintage_year) AS vintage_year
  FROM fund_feed WHERE vintage_year IS NOT NULL GROUP BY 1
), f AS (
  SELECT s.fund_key, v.vintage_year, s.paid_in, s.distributed,
         CAST(s.distributed AS DOUBLE) / CAST(s.paid_in AS DOUBLE) AS dpi
  FROM s JOIN v ON v.fund_key = s.fund_key WHERE s.paid_in > 0
), r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY vintage_year ORDER BY dpi DESC) AS INTEGER) AS rank,
         COUNT(*) OVER (PARTITION BY vintage_year) AS funds_in_vintage
  FROM f
)
SELECT *, CAST(1 + floor(4 * (rank - 1) / funds_in_vintage) AS INTEGER) AS quartile FROM r
"""


def investor_fund_positions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Called, returned, net flow, activity dates and count per investor and fund key."""
    return cf.investor_positions(fact(spark, feeds_dir))


INVESTOR_FUND_POSITIONS_SQL = FACT_CTE + """
SELECT investor_id, fund_key,
       COALESCE(SUM(amount) FILTER (WHERE txn_type IN ('capital_call', 'fee')), 0) AS called,
       COALESCE(SUM(amount) FILTER (WHERE txn_type IN ('distribution', 'redemption')), 0) AS returned,
       COALESCE(SUM(cash_flow), 0) AS net_cash_flow,
       MIN(txn_date) AS first_date, MAX(txn_date) AS last_date, COUNT(*) AS transactions
FROM fct GROUP BY investor_id, fund_key
"""


def investor_state_flows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Investors, transactions and net cash flow per investor home state."""
    return cf.state_flows(fact(spark, feeds_dir), feeds.investors(spark, feeds_dir))


INVESTOR_STATE_FLOWS_SQL = FACT_CTE + """
, st AS (SELECT investor_id, MIN(upper(trim(state))) AS state FROM investor_feed GROUP BY investor_id)
SELECT st.state, COUNT(DISTINCT fct.investor_id) AS investors, COUNT(*) AS transactions,
       SUM(cash_flow) AS net_cash_flow
FROM fct LEFT JOIN st ON st.investor_id = fct.investor_id GROUP BY st.state
"""


def asset_class_vintage_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Net cash flow and paid-in capital by asset class and vintage, with subtotals and a total."""
    return cf.asset_class_vintage_rollup(feeds.transactions(spark, feeds_dir), feeds.funds(spark, feeds_dir))


ASSET_CLASS_VINTAGE_ROLLUP_SQL = """
WITH p AS (
  SELECT lower(trim(f.asset_class)) AS asset_class, f.vintage_year, t.txn_type, t.amount,
         CASE WHEN t.txn_type IN ('capital_call', 'fee') THEN -t.amount
              WHEN t.txn_type IN ('distribution', 'redemption') THEN t.amount ELSE 0 END AS cash_flow
  FROM transaction_feed t JOIN fund_feed f ON f.fund_id = t.fund_id
)
SELECT CASE GROUPING(asset_class, vintage_year) WHEN 0 THEN 'detail' WHEN 1 THEN 'asset_class' ELSE 'total' END AS level,
       asset_class, vintage_year, COUNT(*) AS transactions,
       COALESCE(SUM(amount) FILTER (WHERE txn_type = 'capital_call'), 0) AS paid_in,
       COALESCE(SUM(cash_flow), 0) AS net_cash_flow
FROM p GROUP BY ROLLUP (asset_class, vintage_year)
"""


def top_managers_by_paid_in(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten managers with the most paid-in capital, ties at the boundary kept."""
    return cf.top_managers_by_paid_in(feeds.transactions(spark, feeds_dir), feeds.funds(spark, feeds_dir), 10)


TOP_MANAGERS_BY_PAID_IN_SQL = """
WITH m AS (SELECT lower(trim(manager)) AS manager, fund_id FROM fund_feed WHERE manager IS NOT NULL),
paid AS (
  SELECT m.manager, SUM(t.amount) AS paid_in
  FROM transaction_feed t JOIN m ON m.fund_id = t.fund_id
  WHERE t.txn_type = 'capital_call' GROUP BY m.manager
),
s AS (
  SELECT m.manager, COALESCE(MAX(paid.paid_in), 0) AS paid_in, COUNT(DISTINCT m.fund_id) AS funds
  FROM m LEFT JOIN paid ON paid.manager = m.manager GROUP BY m.manager
)
SELECT * FROM (SELECT manager, paid_in, funds, CAST(RANK() OVER (ORDER BY paid_in DESC) AS INTEGER) AS rank FROM s)
WHERE rank <= 10
"""


def top_investors_per_fund(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each fund's five largest investors by paid-in capital, ranked with ties, with their share."""
    return cf.top_investors_per_fund(fact(spark, feeds_dir), 5)


TOP_INVESTORS_PER_FUND_SQL = FACT_CTE + """
, paid AS (
  SELECT fund_key, investor_id, SUM(amount) AS paid_in FROM fct
  WHERE fund_key IS NOT NULL AND investor_id IS NOT NULL AND txn_type = 'capital_call' AND amount IS NOT NULL
  GROUP BY fund_key, investor_id
),
r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY fund_key ORDER BY paid_in DESC) AS INTEGER) AS rank,
         SUM(paid_in) OVER (PARTITION BY fund_key) AS total FROM paid
)
SELECT fund_key, investor_id, paid_in, rank,
       CASE WHEN total <> 0 THEN CAST(paid_in AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM r WHERE rank <= 5
"""


def cumulative_net_cash_flow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each fund's monthly and cumulative net cash flow over the calendar, idle months included."""
    return cf.cumulative_net(fact(spark, feeds_dir))


CUMULATIVE_NET_CASH_FLOW_SQL = FACT_CTE + """
, kept AS (SELECT * FROM fct WHERE fund_key IS NOT NULL AND txn_date BETWEEN DATE '2021-01-01' AND DATE '2025-06-30'),
monthly AS (
  SELECT fund_key, CAST(date_trunc('month', txn_date) AS DATE) AS month, COALESCE(SUM(cash_flow), 0) AS monthly_net
  FROM kept GROUP BY 1, 2
),
grid AS (
  SELECT fund_key, CAST(unnest(generate_series(MIN(month), DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM monthly GROUP BY fund_key
),
series AS (
  SELECT g.fund_key, g.month, COALESCE(m.monthly_net, 0) AS monthly_net
  FROM grid g LEFT JOIN monthly m ON m.fund_key = g.fund_key AND m.month = g.month
)
SELECT fund_key, month, monthly_net,
       SUM(monthly_net) OVER (PARTITION BY fund_key ORDER BY month ROWS UNBOUNDED PRECEDING) AS cumulative_net
FROM series
"""


def fund_concentration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per fund: investors with paid-in capital, the largest one and its share."""
    return cf.fund_concentration(fact(spark, feeds_dir))


FUND_CONCENTRATION_SQL = FACT_CTE + """
, paid AS (
  SELECT fund_key, investor_id, SUM(amount) AS paid_in FROM fct
  WHERE fund_key IS NOT NULL AND investor_id IS NOT NULL AND txn_type = 'capital_call' AND amount IS NOT NULL
  GROUP BY fund_key, investor_id
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fund_key ORDER BY paid_in DESC, investor_id) AS rn,
         COUNT(*) OVER (PARTITION BY fund_key) AS investors, SUM(paid_in) OVER (PARTITION BY fund_key) AS total
  FROM paid
)
SELECT fund_key, investors, investor_id AS top_investor_id, paid_in AS top_paid_in,
       CASE WHEN total <> 0 THEN CAST(paid_in AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM r WHERE rn = 1
"""


def signup_cohort_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per signup month: investors, how many transacted, and their paid-in capital."""
    return cf.signup_cohorts(feeds.investors(spark, feeds_dir), feeds.transactions(spark, feeds_dir))


SIGNUP_COHORT_ACTIVITY_SQL = """
WITH people AS (SELECT investor_id, MIN(signup_date) AS signup_date FROM investor_feed GROUP BY investor_id),
act AS (
  SELECT investor_id, COUNT(*) AS records, SUM(amount) FILTER (WHERE txn_type = 'capital_call') AS paid
  FROM transaction_feed WHERE investor_id IS NOT NULL GROUP BY investor_id
)
SELECT CAST(date_trunc('month', p.signup_date) AS DATE) AS cohort_month, COUNT(*) AS investors,
       COUNT(*) FILTER (WHERE a.records > 0) AS active, COALESCE(SUM(a.paid), 0) AS paid_in
FROM people p LEFT JOIN act a ON a.investor_id = p.investor_id GROUP BY 1
"""


def rolling_net_cash_flow_12m(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each fund's trailing twelve-month net cash flow at every calendar month."""
    return cf.rolling_net_12m(fact(spark, feeds_dir))


ROLLING_NET_CASH_FLOW_12M_SQL = FACT_CTE + """
, kept AS (
  SELECT * FROM fct WHERE fund_key IS NOT NULL AND cash_flow IS NOT NULL
    AND txn_date BETWEEN DATE '2021-01-01' AND DATE '2025-06-30'
),
monthly AS (SELECT fund_key, CAST(date_trunc('month', txn_date) AS DATE) AS month, SUM(cash_flow) AS month_net FROM kept GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (SELECT k.fund_key, months.month FROM (SELECT DISTINCT fund_key FROM monthly) k, months),
series AS (
  SELECT g.fund_key, g.month, COALESCE(m.month_net, 0) AS month_net, CASE WHEN m.month_net IS NULL THEN 0 ELSE 1 END AS active
  FROM grid g LEFT JOIN monthly m ON m.fund_key = g.fund_key AND m.month = g.month
)
SELECT fund_key, month, month_net,
       SUM(month_net) OVER (PARTITION BY fund_key ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_12m,
       CAST(SUM(active) OVER (PARTITION BY fund_key ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS INTEGER)
         AS active_months
FROM series
"""


def manager_asset_class_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Paid-in capital and net cash flow for every manager / asset class / year combination."""
    funds = feeds.funds(spark, feeds_dir)
    return cf.manager_asset_class_cube(fact(spark, feeds_dir), marts.dim_fund(funds))


MANAGER_ASSET_CLASS_CUBE_SQL = FACT_CTE + """
, dim AS (SELECT md5(CAST(fund_id AS VARCHAR)) AS fund_key, manager, asset_class FROM fund_feed),
j AS (
  SELECT d.manager, d.asset_class, CAST(year(fct.txn_date) AS INTEGER) AS year, fct.txn_type, fct.amount, fct.cash_flow
  FROM fct JOIN dim d ON d.fund_key = fct.fund_key
)
SELECT manager, asset_class, year, CAST(GROUPING(manager, asset_class, year) AS INTEGER) AS grouping_id,
       COALESCE(SUM(amount) FILTER (WHERE txn_type = 'capital_call'), 0) AS paid_in,
       COALESCE(SUM(cash_flow), 0) AS net, COUNT(*) AS rows
FROM j GROUP BY CUBE (manager, asset_class, year)
"""


def reconcile_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Source and fact row counts and amount totals per month, side by side."""
    return cf.reconcile_by_month(feeds.transactions(spark, feeds_dir), fact(spark, feeds_dir))


RECONCILE_BY_MONTH_SQL = FACT_CTE + """
, s AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, COUNT(*) AS n, SUM(amount) AS a FROM transaction_feed GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, COUNT(*) AS n, SUM(amount) AS a FROM fct GROUP BY 1)
SELECT COALESCE(s.month, t.month) AS month, COALESCE(s.n, 0) AS source_rows, COALESCE(t.n, 0) AS target_rows,
       s.a AS source_amount, t.a AS target_amount,
       COALESCE(s.n, 0) = COALESCE(t.n, 0) AND s.a IS NOT DISTINCT FROM t.a AS passed
FROM s FULL JOIN t ON s.month IS NOT DISTINCT FROM t.month
"""
