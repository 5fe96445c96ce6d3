"""Streaming jobs that turn arriving transactions and NAV reports into fund figures.

They run and restart like the jobs in ``jobs``: on everything that has arrived, each
arrival once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.functions.columns import month_start, utc_date
from fundmart.operators import fund_reports as reports
from fundmart.operators.positions import units_due as units_of_calls
from fundmart.schemas import MONEY_SUM, TRANSACTION_FEED
from fundmart.streaming import core, jobs

UNITS_DUE = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("investor_id", T.LongType()), T.StructField("fund_id", T.LongType()),
    T.StructField("amount", TRANSACTION_FEED["amount"].dataType), T.StructField("nav_per_unit", T.DoubleType()),
    T.StructField("units", T.DoubleType()), T.StructField("priced_at", T.TimestampType()),
])


def units_due(
    spark: SparkSession, transactions_dir: str, nav_dir: str, target_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, compact_every: int | None = jobs.COMPACT_EVERY,
) -> DataFrame:
    """Units due for each capital call, as soon as the call and its fund's NAV for that month have arrived.

    Both feeds are kept as current tables of their own, so neither side has to wait in
    memory for the other, however long that takes. Each run then stores the calls whose
    result is new or changed as numbered revisions; the latest revision of a call counts.
    A call that is restated as something else drops out. A run costs one pass over the
    current tables.
    """
    target, checkpoint = target_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    current = jobs.current_transactions(
        spark, transactions_dir, f"{target}/transactions", f"{checkpoint}/transactions", files_per_batch, compact_every)
    navs = jobs.nav_upsert(spark, nav_dir, f"{target}/navs", f"{checkpoint}/navs", files_per_batch, compact_every)
    due = units_of_calls(current.where(F.col("txn_type") == "capital_call"), navs)
    # A call that is gone gets a revision of nulls, which the mark tells from a call without any values.
    marked = due.select(*UNITS_DUE.names, F.lit(True).alias("is_call"))
    core.publish_revisions(spark, marked, f"{target}/due", ["transaction_id"])
    stored = core.read_batches(spark, f"{target}/due", T.StructType([*marked.schema.fields, T.StructField("revision", T.LongType())]))
    latest = stored.groupBy("transaction_id").agg(F.max_by(F.struct("is_call", *UNITS_DUE.names[1:]), "revision").alias("r"))
    return latest.where("r.is_call").select("transaction_id", *[f"r.{c}" for c in UNITS_DUE.names[1:]])


_KNOWN = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("known_month", T.DateType()),
    *[TRANSACTION_FEED[c] for c in reports.VERSION_ORDER],
])
_ISSUE = T.StructType([
    T.StructField("fund_id", T.LongType()), T.StructField("quarter_end", T.DateType()), T.StructField("revision", T.LongType()),
    T.StructField("issued_on", T.DateType()), *[T.StructField(n, MONEY_SUM) for n in reports.SUMS],
])


def fund_reports(
    spark: SparkSession, landing_dir: str, output_dir: str, state_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, compact_every: int | None = jobs.COMPACT_EVERY,
) -> DataFrame:
    """Append each fund's quarterly cash-flow report once its quarter has closed, and a revision when it changes.

    Reports are issued at the end of every UTC month of arrival, which is over once a
    record of a later month has arrived. ``state_dir`` keeps the newest version of each
    transaction per month. A record that comes after its month of arrival is over counts
    from the month then open, so issued reports never change and no record is too late.
    A run that ends no month appends nothing and reads no stored records; one that was cut
    short while appending is completed by the next.
    """
    state = state_dir.rstrip("/")

    def latest_month(before_batch: int | None = None) -> dt.date | None:
        clock = core.read_batches(spark, f"{state}/clock", T.StructType.fromDDL("month DATE, batch_id BIGINT"))
        if before_batch is not None:
            clock = clock.where(F.col("batch_id") == before_batch - 1)
        return clock.agg(F.max("month")).first()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        open_month = F.lit(latest_month(batch_id) if batch_id else None).cast("date")
        month = F.coalesce(F.greatest(month_start(utc_date("received_at")), open_month), F.lit(dt.date(1970, 1, 1)))
        folder = f"{state}/records/batch_id={batch_id}"
        reports.newest_by_month(batch.withColumn("known_month", month)).write.mode("overwrite").parquet(folder)
        stored = batch.sparkSession.read.schema(_KNOWN).parquet(folder)
        stored.select(F.greatest(F.max("known_month"), open_month).alias("month")).write.mode("overwrite").parquet(
            f"{state}/clock/batch_id={batch_id}")

    query = core.run_available(
        core.arrivals(spark, landing_dir, TRANSACTION_FEED, files_per_batch).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    core.maybe_compact(spark, query, f"{state}/records", _KNOWN, reports.newest_by_month, compact_every)

    latest = latest_month()
    issued = core.read_batches(spark, f"{state}/issued", T.StructType.fromDDL("month DATE")).agg(F.max("month")).first()[0]
    if latest is not None and (issued is None or issued < latest):
        known = core.merged_upserts(spark, f"{state}/records", _KNOWN, reports.newest_by_month)
        issues = reports.quarterly_issues(known, latest - dt.timedelta(days=1))
        before = core.read_batches(spark, output_dir, _ISSUE).select("fund_id", "quarter_end", "revision")
        issues.join(before, before.columns, "left_anti").select(*_ISSUE.names).write.mode("append").parquet(output_dir)
        spark.range(1).select(F.lit(latest).alias("month")).coalesce(1).write.mode("append").parquet(f"{state}/issued")
    return core.read_batches(spark, output_dir, _ISSUE)
