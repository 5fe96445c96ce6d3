"""The data-quality checks: each passes on clean rows and fails with the expected counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundmart.operators import checks


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_unique_counts_repeated_keys_not_surplus_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,)], "id bigint")
    assert _one(checks.unique(df, "id")) == {"passed": False, "duplicate_ids": 2}
    assert _one(checks.unique(df.distinct(), "id")) == {"passed": True, "duplicate_ids": 0}


def test_unique_treats_null_as_one_value(spark):
    one_null = spark.createDataFrame([(None,), (1,)], "id bigint")
    two_nulls = spark.createDataFrame([(None,), (None,), (1,)], "id bigint")
    assert _one(checks.unique(one_null, "id"))["passed"] is True
    assert _one(checks.unique(two_nulls, "id")) == {"passed": False, "duplicate_ids": 1}


def test_accepted_values_passes_null_and_counts_others(spark):
    df = spark.createDataFrame([("fee",), (None,), ("Fee",), ("transfer",), ("",)], "t string")
    assert _one(checks.accepted_values(df, "t")) == {"passed": False, "invalid_rows": 3}
    assert _one(checks.accepted_values(df.where("t = 'fee' OR t IS NULL"), "t"))["passed"] is True


def test_not_null(spark):
    df = spark.createDataFrame([("fee",), (None,)], "t string")
    assert _one(checks.not_null(df, "t")) == {"passed": False, "null_rows": 1}


def test_reconcile_passes_fails_and_accepts_two_empty_tables(spark):
    src = spark.createDataFrame([("1.10",), ("2.20",), (None,)], "a string").select(F.col("a").cast("decimal(18,2)").alias("amount"))
    ok = _one(checks.reconcile(src, src))
    assert ok["passed"] is True and ok["source_rows"] == 3 and abs(ok["source_amount"] - 3.3) < 1e-9
    more = src.unionByName(src.limit(1))
    bad = _one(checks.reconcile(src, more))
    assert bad["passed"] is False and bad["target_rows"] == 4
    empty = src.where("false")
    e = _one(checks.reconcile(empty, empty))
    assert e["passed"] is True and e["source_amount"] is None


def test_reconcile_sums_doubles_exactly_and_fails_on_nan(spark):
    vals = [(0.1,), (0.2,), (0.3,)] * 50
    a = spark.createDataFrame(vals, "amount double").repartition(7)
    b = spark.createDataFrame(vals, "amount double").repartition(1)
    assert _one(checks.reconcile(a, b))["passed"] is True
    nan = spark.createDataFrame([(float("nan"),)], "amount double")
    assert _one(checks.reconcile(nan, nan))["passed"] is False


def test_report_has_one_row_per_check_and_metric(spark):
    df = spark.createDataFrame([(1, "fee", "1.00"), (1, "bad", "2.00")], "transaction_id bigint, txn_type string, amount string")
    df = df.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    rep = checks.report("t", checks.fact_checks(df, df)).collect()
    metrics = {(r["check_name"], r["metric"]): (r["passed"], r["value"]) for r in rep}
    assert metrics[("fct_cash_flow_grain", "duplicate_ids")] == (False, 1.0)
    assert metrics[("fct_cash_flow_valid_types", "invalid_rows")] == (False, 1.0)
    assert metrics[("fct_cash_flow_reconciles_to_source", "source_rows")] == (True, 2.0)
    assert len(rep) == 1 + 1 + 4
