"""Data-quality jobs over the raw feeds: orphans, referential integrity,
duplicates, profiles, type vocabularies, schema drift, arrival delays,
cleaned investors, inactive entities and look-alike names.

Each job takes the session and the feed folder and returns a lazy
DataFrame; where the result can be stated in SQL, that SQL stands beside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmart.operators import quality
from fundmart.schemas import CALENDAR_LAST_DAY, CALENDAR_START, FEEDS
from fundmart.sources import feeds


def orphan_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Transactions whose fund is unknown or missing, per missing fund id."""
    return quality.orphan_transactions(feeds.transactions(spark, feeds_dir), feeds.funds(spark, feeds_dir))


ORPHAN_TRANSACTIONS_SQL = """
SELECT fund_id, COUNT(*) AS records, SUM(amount) AS amount, MIN(received_at) AS first_received,
       MAX(received_at) AS last_received
FROM transaction_feed t
WHERE fund_id IS NULL OR NOT EXISTS (SELECT 1 FROM fund_feed f WHERE f.fund_id = t.fund_id)
GROUP BY fund_id
"""


def referential_integrity_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Nulls and unknown values of the four references between the feeds."""
    return quality.referential_integrity(
        feeds.transactions(spark, feeds_dir), feeds.funds(spark, feeds_dir),
        feeds.investors(spark, feeds_dir), feeds.navs(spark, feeds_dir),
    )


def _reference_sql(name: str, table: str, column: str, target: str, target_column: str) -> str:
    return f"""
SELECT '{name}' AS reference, COUNT(*) AS rows, COUNT(*) FILTER (WHERE r.{column} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE r.{column} IS NOT NULL AND k.id IS NULL) AS unknown_rows,
       COUNT(DISTINCT r.{column}) FILTER (WHERE r.{column} IS NOT NULL AND k.id IS NULL) AS unknown_values,
       COUNT(*) FILTER (WHERE r.{column} IS NOT NULL AND k.id IS NULL) = 0 AS passed
FROM {table} r LEFT JOIN (SELECT DISTINCT {target_column} AS id FROM {target}) k ON k.id = r.{column}
"""


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join([
    _reference_sql("transaction_feed.fund_id", "transaction_feed", "fund_id", "fund_feed", "fund_id"),
    _reference_sql("transaction_feed.investor_id", "transaction_feed", "investor_id", "investor_feed", "investor_id"),
    _reference_sql("nav_feed.fund_id", "nav_feed", "fund_id", "fund_feed", "fund_id"),
    _reference_sql("investor_feed.referred_by_investor_id", "investor_feed", "referred_by_investor_id",
                   "investor_feed", "investor_id"),
])


def fund_feed_duplicates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fund ids listed more than once in the fund feed."""
    return quality.fund_feed_duplicates(feeds.funds(spark, feeds_dir))


FUND_FEED_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM fund_feed)
SELECT f.fund_id, f.rows, d.distinct_rows, d.distinct_rows > 1 AS conflicting, f.fund_names
FROM (SELECT fund_id, COUNT(*) AS rows, COUNT(DISTINCT fund_name) AS fund_names FROM fund_feed GROUP BY fund_id
      HAVING COUNT(*) > 1) f
JOIN (SELECT fund_id, COUNT(*) AS distinct_rows FROM d GROUP BY fund_id) d ON d.fund_id = f.fund_id
"""


def duplicate_transaction_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Transaction ids delivered more than once: re-sends versus restatements."""
    return quality.duplicate_transactions(feeds.transactions(spark, feeds_dir))


DUPLICATE_TRANSACTION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM transaction_feed),
a AS (
  SELECT transaction_id, COUNT(*) AS records, COUNT(DISTINCT amount) AS amounts, COUNT(DISTINCT txn_type) AS types,
         MIN(received_at) AS first_received, MAX(received_at) AS last_received
  FROM transaction_feed GROUP BY transaction_id HAVING COUNT(*) > 1
),
b AS (SELECT transaction_id, COUNT(*) AS distinct_rows FROM d GROUP BY transaction_id)
SELECT a.transaction_id, records, distinct_rows, CASE WHEN distinct_rows = 1 THEN 'resend' ELSE 'restated' END AS kind,
       amounts, types, first_received, last_received
FROM a JOIN b ON b.transaction_id = a.transaction_id
"""


def profile_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row count, nulls, distinct values and extremes of every column of the four feeds."""
    parts = [quality.profile(feeds.read_delivered(spark, feeds_dir, name), name) for name in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def txn_type_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every delivered type value with its count, acceptance and repairability."""
    return quality.txn_type_values(feeds.transactions(spark, feeds_dir))


TXN_TYPE_VALUES_SQL = """
SELECT txn_type, COUNT(*) AS records,
       CASE WHEN txn_type IS NOT NULL THEN txn_type IN ('capital_call', 'distribution', 'fee', 'subscription', 'redemption') END
         AS accepted,
       lower(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g')) AS normalized,
       CASE WHEN txn_type IS NOT NULL THEN
         txn_type NOT IN ('capital_call', 'distribution', 'fee', 'subscription', 'redemption')
         AND lower(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g'))
             IN ('capital_call', 'distribution', 'fee', 'subscription', 'redemption') END AS repairable
FROM transaction_feed GROUP BY txn_type
"""


def feed_schema_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Declared versus delivered columns and types of the four feeds."""
    delivered = {name: feeds.read_delivered(spark, feeds_dir, name).schema for name in FEEDS}
    return quality.schema_check(spark, delivered)


def late_arrivals_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delay bands between booking and arrival, per booking month."""
    return quality.late_arrivals(feeds.transactions(spark, feeds_dir))


LATE_ARRIVALS_BY_MONTH_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month,
         date_diff('day', txn_date, CAST(timezone('UTC', received_at) AS DATE)) AS d
  FROM transaction_feed WHERE txn_date IS NOT NULL
)
SELECT month, COUNT(*) AS records, COUNT(*) FILTER (WHERE d < 0) AS ahead,
       COUNT(*) FILTER (WHERE d BETWEEN 0 AND 30) AS on_time, COUNT(*) FILTER (WHERE d BETWEEN 31 AND 365) AS late,
       COUNT(*) FILTER (WHERE d > 365) AS very_late, CAST(MAX(d) AS INTEGER) AS max_delay_days
FROM t GROUP BY month
"""


def dormant_investors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Listed investors with no transaction record."""
    return quality.dormant_investors(feeds.investors(spark, feeds_dir), feeds.transactions(spark, feeds_dir))


DORMANT_INVESTORS_SQL = """
SELECT investor_id, MIN(signup_date) AS signup_date, MIN(state) AS state FROM investor_feed i
WHERE NOT EXISTS (SELECT 1 FROM transaction_feed t WHERE t.investor_id = i.investor_id)
GROUP BY investor_id
"""


def funds_without_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Listed funds with neither a transaction nor a NAV report."""
    return quality.funds_without_activity(
        feeds.funds(spark, feeds_dir), feeds.transactions(spark, feeds_dir), feeds.navs(spark, feeds_dir)
    )


FUNDS_WITHOUT_ACTIVITY_SQL = """
SELECT fund_id, MIN(fund_name) AS fund_name, MIN(vintage_year) AS vintage_year FROM fund_feed f
WHERE NOT EXISTS (SELECT 1 FROM transaction_feed t WHERE t.fund_id = f.fund_id)
  AND NOT EXISTS (SELECT 1 FROM nav_feed n WHERE n.fund_id = f.fund_id)
GROUP BY fund_id
"""


def investor_duplicate_candidates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of investor ids with equal normalized names and state."""
    return quality.investor_duplicate_candidates(feeds.investors(spark, feeds_dir))


def fund_name_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Normalized fund names held by two or more fund ids."""
    return quality.fund_name_collisions(feeds.funds(spark, feeds_dir))


def monthly_active_investors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Exact distinct investors and funds per booking month, with first-time investors."""
    return quality.monthly_active(feeds.transactions(spark, feeds_dir))


MONTHLY_ACTIVE_INVESTORS_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, investor_id, fund_id, txn_date
           FROM transaction_feed WHERE txn_date IS NOT NULL),
firsts AS (SELECT CAST(date_trunc('month', MIN(txn_date)) AS DATE) AS month, investor_id FROM t
           WHERE investor_id IS NOT NULL GROUP BY investor_id),
n AS (SELECT month, COUNT(*) AS new_investors FROM firsts GROUP BY month)
SELECT m.month, m.records, m.investors, m.funds, COALESCE(n.new_investors, 0) AS new_investors
FROM (SELECT month, COUNT(*) AS records, COUNT(DISTINCT investor_id) AS investors, COUNT(DISTINCT fund_id) AS funds
      FROM t GROUP BY month) m LEFT JOIN n ON n.month = m.month
"""


def transactions_outside_fund_life(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Transactions dated before their fund's inception or outside the activity calendar."""
    return quality.outside_fund_life(
        feeds.transactions(spark, feeds_dir), feeds.funds(spark, feeds_dir), CALENDAR_START, CALENDAR_LAST_DAY
    )


TRANSACTIONS_OUTSIDE_FUND_LIFE_SQL = """
WITH inc AS (SELECT fund_id, MIN(inception_date) AS inception_date FROM fund_feed GROUP BY fund_id),
t AS (
  SELECT t.transaction_id, t.fund_id, t.txn_date, inc.inception_date,
         CASE WHEN t.txn_date < inc.inception_date THEN 'before_inception'
              WHEN t.txn_date < DATE '2021-01-01' OR t.txn_date > DATE '2025-06-30' THEN 'outside_calendar' END AS reason
  FROM transaction_feed t LEFT JOIN inc ON inc.fund_id = t.fund_id WHERE t.txn_date IS NOT NULL
)
SELECT transaction_id, fund_id, txn_date, inception_date, reason,
       CAST(LEAST(CASE WHEN txn_date < inception_date THEN date_diff('day', txn_date, inception_date) END,
                  CASE WHEN txn_date < DATE '2021-01-01' THEN date_diff('day', txn_date, DATE '2021-01-01') END,
                  CASE WHEN txn_date > DATE '2025-06-30' THEN date_diff('day', DATE '2025-06-30', txn_date) END) AS INTEGER) AS days_off
FROM t WHERE reason IS NOT NULL
"""
