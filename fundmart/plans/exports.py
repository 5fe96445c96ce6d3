"""Jobs that write files for downstream readers: the cash-flow fact by
month, validated and quarantined transactions, the cleaned investor
dimension and the quarterly capital-account statement.

Each writes under a folder given by the caller (by default a new folder
under the session's shared folder) and returns what it wrote, read back.
The investor dimension refuses a folder that already exists rather than
replace its contents.
Partitioned writes use dynamic partition overwrite, so rewriting a
partition replaces only its files, and a rebalance by the partition column
so a large partition is split across tasks and small ones are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.columns import month_start
from fundmart.operators import cash_flow, quality
from fundmart.plans.cash_flow_reports import FACT_CTE, fact
from fundmart.session import run_dir
from fundmart.sources import feeds


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path``, one folder per value of ``column``.

    Only the partitions present in ``df`` are replaced. Returns the folder
    read back with ``df``'s schema.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_cash_flow_by_month(spark: SparkSession, feeds_dir: str, path: str | None = None) -> DataFrame:
    """The cash-flow fact written as Parquet partitioned by booking month (``txn_month``)."""
    rows = fact(spark, feeds_dir).withColumn("txn_month", month_start("txn_date"))
    return write_partitioned(rows, path or run_dir(spark, "cash_flow_by_month"), "txn_month")


EXPORT_CASH_FLOW_BY_MONTH_SQL = FACT_CTE + """
SELECT *, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month FROM fct
"""


def quarantine_transactions(spark: SparkSession, feeds_dir: str, path: str | None = None) -> DataFrame:
    """Validate the transaction feed; write clean and quarantined records; return the quarantine.

    One pass: every record is written once under ``outcome=clean`` or
    ``outcome=<first broken rule>``. Counts per outcome are written beside
    them, under ``counts``. Each run writes a complete new set; a given
    ``path`` must not exist yet.
    """
    path = (path or run_dir(spark, "validated_transactions")).rstrip("/")
    flagged = quality.validate_transactions(feeds.transactions(spark, feeds_dir), feeds.funds(spark, feeds_dir))
    out = flagged.withColumn("outcome", F.coalesce("reason", F.lit("clean")))
    out.hint("rebalance", "outcome").write.partitionBy("outcome").parquet(f"{path}/records")
    stored = spark.read.schema(out.schema).parquet(f"{path}/records").select(*out.columns)
    # The counts summarize every outcome stored under records, so they are rewritten with them.
    stored.groupBy("outcome").count().write.parquet(f"{path}/counts")
    return stored.where(F.col("outcome") != "clean").drop("outcome")


# Every feed record breaking a rule, with the first rule it breaks.
QUARANTINE_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT t.*,
         CASE WHEN t.fund_id IS NULL THEN 'null_fund'
              WHEN t.fund_id NOT IN (SELECT fund_id FROM fund_feed WHERE fund_id IS NOT NULL) THEN 'unknown_fund'
              WHEN t.txn_type IS NULL
                OR t.txn_type NOT IN ('capital_call', 'distribution', 'fee', 'subscription', 'redemption')
                THEN 'invalid_type'
              WHEN t.amount IS NULL THEN 'null_amount'
              WHEN t.txn_date IS NULL THEN 'null_date'
         END AS reason
  FROM transaction_feed t
) WHERE reason IS NOT NULL
"""


def clean_transactions(stored_dir: str, spark: SparkSession) -> DataFrame:
    """The clean records written by ``quarantine_transactions``."""
    return spark.read.parquet(f"{stored_dir.rstrip('/')}/records").where(F.col("outcome") == "clean").drop("outcome", "reason")


def investor_dim(spark: SparkSession, feeds_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned investor dimension and return it read back."""
    path = path or run_dir(spark, "investor_dim")
    quality.investor_dim(feeds.investors(spark, feeds_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def investor_quarterly_statement(spark: SparkSession, feeds_dir: str, path: str | None = None) -> DataFrame:
    """Write the capital-account statement partitioned by quarter and return it read back."""
    statement = cash_flow.quarterly_statement(fact(spark, feeds_dir))
    return write_partitioned(statement, path or run_dir(spark, "quarterly_statement"), "quarter_start")


INVESTOR_QUARTERLY_STATEMENT_SQL = FACT_CTE + """
, q AS (
  SELECT investor_id, fund_key, CAST(date_trunc('quarter', txn_date) AS DATE) AS quarter_start,
         COALESCE(SUM(amount) FILTER (WHERE txn_type = 'capital_call'), 0) AS contributed,
         COALESCE(SUM(amount) FILTER (WHERE txn_type = 'fee'), 0) AS fees,
         COALESCE(SUM(amount) FILTER (WHERE txn_type IN ('distribution', 'redemption')), 0) AS distributed,
         COALESCE(SUM(cash_flow), 0) AS net
  FROM fct WHERE investor_id IS NOT NULL AND fund_key IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, SUM(net) OVER (PARTITION BY investor_id, fund_key ORDER BY quarter_start ROWS UNBOUNDED PRECEDING) AS balance
FROM q
"""
