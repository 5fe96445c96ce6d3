"""Jobs that build, check and query a stored warehouse.

Each job creates a new warehouse (a catalog database) in its own folder
under the session's shared folder (``spark.checkpoint.dir``), runs the
load it describes and returns what it stored, read back from disk.
"""

from __future__ import annotations

import uuid

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.operators import checks
from fundmart.plans.cash_flow_reports import FACT_CTE, fact
from fundmart.plans.warehouse import Warehouse, calendar_months
from fundmart.schemas import CALENDAR_END, CALENDAR_START
from fundmart.session import run_dir
from fundmart.sources import feeds


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse in a new folder under the shared folder."""
    tag = uuid.uuid4().hex[:10]
    return Warehouse(spark, f"{label}_{tag}", run_dir(spark, f"{label}"))


def load_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the transaction feed into ``raw_transactions`` and return the stored table."""
    return new_warehouse(spark, "load").load_raw_from_feeds(feeds_dir, "raw_transactions")


def load_funds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the fund master feed into ``raw_funds`` and return the stored table."""
    return new_warehouse(spark, "load").load_raw_from_feeds(feeds_dir, "raw_funds")


def load_investors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the investor feed into ``raw_investors`` and return the stored table."""
    return new_warehouse(spark, "load").load_raw_from_feeds(feeds_dir, "raw_investors")


def load_nav_monthly(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the NAV feed into ``raw_nav_monthly`` and return the stored table."""
    return new_warehouse(spark, "load").load_raw_from_feeds(feeds_dir, "raw_nav_monthly")


def dim_fund(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load ``raw_funds``, build and store ``dim_fund``, and return it."""
    wh = new_warehouse(spark, "marts")
    wh.load_raw_from_feeds(feeds_dir, "raw_funds")
    return wh.build_dim_fund()


def fct_cash_flow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the raw tables it needs, build and store ``fct_cash_flow``, and return it."""
    wh = new_warehouse(spark, "marts")
    wh.refresh(feeds_dir, ["raw_transactions", "raw_funds", "dim_fund"])
    return wh.build_fct_cash_flow()


def build_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Full rebuild from the four feeds; rows per built table."""
    return new_warehouse(spark, "build").refresh(feeds_dir)


BUILD_WAREHOUSE_SQL = FACT_CTE + """
SELECT 'raw_transactions' AS table_name, (SELECT COUNT(*) FROM transaction_feed) AS rows
UNION ALL SELECT 'raw_funds', (SELECT COUNT(*) FROM fund_feed)
UNION ALL SELECT 'raw_investors', (SELECT COUNT(*) FROM investor_feed)
UNION ALL SELECT 'raw_nav_monthly', (SELECT COUNT(*) FROM nav_feed)
UNION ALL SELECT 'dim_fund', (SELECT COUNT(*) FROM fund_feed)
UNION ALL SELECT 'fct_cash_flow', (SELECT COUNT(*) FROM fct)
"""


def check_grain(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Grain check on the cash-flow fact."""
    return checks.unique(fact(spark, feeds_dir), "transaction_id")


CHECK_GRAIN_SQL = FACT_CTE + """
SELECT COUNT(*) = 0 AS passed, COUNT(*) AS duplicate_ids
FROM (SELECT transaction_id FROM fct GROUP BY transaction_id HAVING COUNT(*) > 1)
"""


def check_valid_types(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accepted-values check on the fact's transaction type."""
    return checks.accepted_values(fact(spark, feeds_dir), "txn_type")


CHECK_VALID_TYPES_SQL = FACT_CTE + """
SELECT COUNT(*) FILTER (WHERE txn_type NOT IN ('subscription', 'capital_call', 'distribution', 'redemption', 'fee')) = 0
         AS passed,
       COUNT(*) FILTER (WHERE txn_type NOT IN ('subscription', 'capital_call', 'distribution', 'redemption', 'fee'))
         AS invalid_rows
FROM fct
"""


def check_reconciles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reconciliation of the fact with the raw transactions."""
    return checks.reconcile(feeds.transactions(spark, feeds_dir), fact(spark, feeds_dir))


CHECK_RECONCILES_SQL = FACT_CTE + """
, s AS (SELECT COUNT(*) AS n, SUM(amount) AS a FROM transaction_feed), t AS (SELECT COUNT(*) AS n, SUM(amount) AS a FROM fct)
SELECT s.n = t.n AND s.a IS NOT DISTINCT FROM t.a AS passed, s.n AS source_rows, t.n AS target_rows,
       CAST(s.a AS DOUBLE) AS source_amount, CAST(t.a AS DOUBLE) AS target_amount
FROM s, t
"""


def check_not_null(spark: SparkSession, feeds_dir: str, column: str = "txn_type") -> DataFrame:
    """Not-null check on a column of the fact (transaction type by default)."""
    return checks.not_null(fact(spark, feeds_dir), column)


CHECK_NOT_NULL_SQL = FACT_CTE + """
SELECT COUNT(*) FILTER (WHERE txn_type IS NULL) = 0 AS passed, COUNT(*) FILTER (WHERE txn_type IS NULL) AS null_rows FROM fct
"""


def check_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build the fact, run its three checks and return the stored report."""
    wh = new_warehouse(spark, "checks")
    wh.refresh(feeds_dir, ["raw_transactions", "raw_funds", "dim_fund", "fct_cash_flow"])
    return wh.table("check_report")


CHECK_REPORT_SQL = FACT_CTE + """
, g AS (SELECT COUNT(*) AS d FROM (SELECT transaction_id FROM fct GROUP BY transaction_id HAVING COUNT(*) > 1)),
v AS (SELECT COUNT(*) FILTER (WHERE txn_type NOT IN ('subscription', 'capital_call', 'distribution', 'redemption', 'fee'))
        AS n FROM fct),
s AS (SELECT COUNT(*) AS n, SUM(amount) AS a FROM transaction_feed),
t AS (SELECT COUNT(*) AS n, SUM(amount) AS a FROM fct),
r AS (SELECT s.n = t.n AND s.a IS NOT DISTINCT FROM t.a AS ok, s.n AS sn, t.n AS tn, s.a AS sa, t.a AS ta FROM s, t)
SELECT 'fct_cash_flow' AS table_name, 'fct_cash_flow_grain' AS check_name, 'ERROR' AS severity, d = 0 AS passed,
       'duplicate_ids' AS metric, CAST(d AS DOUBLE) AS value FROM g
UNION ALL SELECT 'fct_cash_flow', 'fct_cash_flow_valid_types', 'ERROR', n = 0, 'invalid_rows', CAST(n AS DOUBLE) FROM v
UNION ALL SELECT 'fct_cash_flow', 'fct_cash_flow_reconciles_to_source', 'ERROR', ok, 'source_rows', CAST(sn AS DOUBLE) FROM r
UNION ALL SELECT 'fct_cash_flow', 'fct_cash_flow_reconciles_to_source', 'ERROR', ok, 'target_rows', CAST(tn AS DOUBLE) FROM r
UNION ALL SELECT 'fct_cash_flow', 'fct_cash_flow_reconciles_to_source', 'ERROR', ok, 'source_amount', CAST(sa AS DOUBLE) FROM r
UNION ALL SELECT 'fct_cash_flow', 'fct_cash_flow_reconciles_to_source', 'ERROR', ok, 'target_amount', CAST(ta AS DOUBLE) FROM r
"""


def load_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A full build and three NAV month loads; the load log's latest row per table and month."""
    wh = new_warehouse(spark, "metrics")
    wh.refresh(feeds_dir)
    nav = feeds.navs(spark, feeds_dir)
    for month in ("2023-01-01", "2023-02-01", "2023-01-01"):
        wh.load_nav_months(nav, [month])
    return wh.latest_log()


def nav_month_load(spark: SparkSession, feeds_dir: str, month: str = "2023-05-01") -> DataFrame:
    """Replace one month of the NAV history and return that month's stored rows."""
    wh = new_warehouse(spark, "nav")
    wh.load_nav_months(feeds.navs(spark, feeds_dir), [month])
    return wh.nav_by_month().where(F.col("as_of_month") == F.lit(month).cast("date"))


NAV_MONTH_LOAD_SQL = """
SELECT CAST(fund_id AS INTEGER) AS fund_id, as_of_month, nav_per_unit FROM nav_feed WHERE as_of_month = DATE '2023-05-01'
"""


def nav_backfill(spark: SparkSession, feeds_dir: str, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Load every month of ``[start, end)`` in one job and return the NAV history."""
    wh = new_warehouse(spark, "nav")
    wh.load_nav_months(feeds.navs(spark, feeds_dir), calendar_months(start, end))
    return wh.nav_by_month()


NAV_BACKFILL_SQL = """
SELECT CAST(fund_id AS INTEGER) AS fund_id, as_of_month, nav_per_unit FROM nav_feed
WHERE as_of_month >= DATE '2021-01-01' AND as_of_month < DATE '2025-07-01' AND day(as_of_month) = 1
"""


def nav_load_pending(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """With 2021 and 2022 already loaded, load only the months the log lacks; rows per loaded month."""
    import datetime as dt

    wh = new_warehouse(spark, "nav")
    nav = feeds.navs(spark, feeds_dir)
    wh.load_nav_months(nav, calendar_months(CALENDAR_START, dt.date(2023, 1, 1)))
    return wh.load_pending_nav(nav)


NAV_LOAD_PENDING_SQL = """
WITH m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 MONTH))
SELECT m.month, COUNT(n.fund_id) AS rows FROM m LEFT JOIN nav_feed n ON n.as_of_month = m.month GROUP BY m.month
"""


def month_status(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """With 2021 to 2023 loaded, the load status of every calendar month."""
    import datetime as dt

    wh = new_warehouse(spark, "nav")
    wh.load_nav_months(feeds.navs(spark, feeds_dir), calendar_months(CALENDAR_START, dt.date(2024, 1, 1)))
    return wh.month_status()


MONTH_STATUS_SQL = """
WITH m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)),
c AS (SELECT m.month, COUNT(n.fund_id) AS n FROM m LEFT JOIN nav_feed n ON n.as_of_month = m.month GROUP BY m.month)
SELECT month, month < DATE '2024-01-01' AS loaded, CASE WHEN month < DATE '2024-01-01' THEN n END AS rows,
       month >= DATE '2024-01-01' AS pending
FROM c
"""


# A parameterized star query over the stored warehouse: net cash flow and
# paid-in capital per asset class for the transactions booked in one year.
NET_FLOW_BY_ASSET_CLASS_FOR_YEAR = """
SELECT d.asset_class, COUNT(*) AS transactions, SUM(f.cash_flow) AS net_cash_flow,
       SUM(CASE WHEN f.txn_type = 'capital_call' THEN f.amount END) AS paid_in
FROM fct_cash_flow f JOIN dim_fund d ON d.fund_key = f.fund_key
WHERE year(f.txn_date) = :year
GROUP BY d.asset_class
"""


def run_sql(wh: Warehouse, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's read-only query over the warehouse with bound parameters.

    The text runs as a subquery, where the grammar allows queries only: any
    statement that changes data or the catalog, also one behind a ``WITH`` or
    ``FROM`` clause, raises ``ValueError`` and nothing runs. Unqualified names
    resolve in the warehouse.
    """
    catalog = wh.spark.catalog
    previous = catalog.currentDatabase()
    catalog.setCurrentDatabase(wh.database)
    try:
        # Names are resolved here, so the caller's current database is restored at once.
        return wh.spark.sql(f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)", args=args or {})
    except ParseException as error:
        raise ValueError("only read-only queries are accepted") from error
    finally:
        catalog.setCurrentDatabase(previous)


def warehouse_sql(spark: SparkSession, feeds_dir: str, sql: str = NET_FLOW_BY_ASSET_CLASS_FOR_YEAR, args=None) -> DataFrame:
    """Build the warehouse, then run a parameterized query over it (by default, 2024's flows by asset class)."""
    wh = new_warehouse(spark, "sql")
    wh.refresh(feeds_dir)
    return run_sql(wh, sql, args if args is not None else {"year": 2024})


WAREHOUSE_SQL_SQL = FACT_CTE + """
, dim AS (SELECT md5(CAST(fund_id AS VARCHAR)) AS fund_key, asset_class FROM fund_feed)
SELECT d.asset_class, COUNT(*) AS transactions, SUM(f.cash_flow) AS net_cash_flow,
       SUM(CASE WHEN f.txn_type = 'capital_call' THEN f.amount END) AS paid_in
FROM fct f JOIN dim d ON d.fund_key = f.fund_key
WHERE year(f.txn_date) = 2024
GROUP BY d.asset_class
"""
