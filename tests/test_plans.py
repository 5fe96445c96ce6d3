"""Physical plans: the small dimension is broadcast behind a size check, scans prune columns and
push filters, and the core marts and checks stay in the JVM (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundmart.functions import joins
from fundmart.operators import checks
from fundmart.plans import cash_flow_reports
from fundmart.sources import feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_broadcasts_the_checked_dimension(spark, small_dir):
    plan = _plan(cash_flow_reports.fact(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookup_join_falls_back_beyond_the_limit(spark):
    left = spark.range(100).withColumnRenamed("id", "k")
    right = spark.range(50).withColumnRenamed("id", "k").withColumn("v", F.lit(1))
    assert joins.fits_broadcast(right, 50) and not joins.fits_broadcast(right, 49)
    with_limit = joins.lookup_join(left, right, "k", "left", limit=10)
    hinted = with_limit._jdf.queryExecution().logical().toString()
    assert "broadcast" not in hinted.lower()


def test_feed_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = feeds.transactions(spark, small_dir).where(F.col("fund_id") == 7).select("amount")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(fund_id), EqualTo(fund_id,7)]" in plan
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "amount" in read_schema and "memo" not in read_schema and "source_file" not in read_schema


def test_reconcile_is_one_aggregation_without_a_join(spark, small_dir):
    t = feeds.transactions(spark, small_dir)
    plan = _plan(checks.reconcile(t, cash_flow_reports.fact(spark, small_dir)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("HashAggregate") == 2  # partial and final
