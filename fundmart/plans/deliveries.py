"""Stored current transactions and monthly totals that delivered files keep up to date in any order.

Every call of ``DeliveredTransactions.apply`` is one run. It writes what its files change into
a folder of its own and then names that folder in ``log``; readers merge the folders
that the log names. A run that fails before it is named has changed nothing, and the
files of a named run are known by their names, so offering them again changes nothing
either. Every so many runs one run writes whole tables instead of changes, and readers
start from there. One run at a time may write to a folder.

A file may bring a newer version of a transaction that an earlier run booked, or an
older one than is stored. The changes to the monthly totals are therefore taken from
the version that counted before the run and the one that counts after it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.functions.columns import month_start, signed_amount
from fundmart.functions.joins import BROADCAST_ROW_LIMIT
from fundmart.operators.versions import TRANSACTION_VERSION_ORDER, newest
from fundmart.schemas import MONEY_SUM, TRANSACTION_FEED

CURRENT = T.StructType([*TRANSACTION_FEED.fields, T.StructField("versions", T.LongType())])
MONTHS = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("transactions", T.LongType()),
    T.StructField("amounts", T.LongType()), T.StructField("net_cash_flow", MONEY_SUM),
])
FILES = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("records", T.LongType()), T.StructField("transactions", T.LongType()),
])
LOG = T.StructType([T.StructField("run", T.LongType()), T.StructField("folder", T.StringType()), T.StructField("whole", T.BooleanType())])

# Runs between two that write whole tables.
WHOLE_EVERY = 50
# Largest delivery whose ids are sent to every task. An id takes a fifth of a lookup row or less.
SMALL_DELIVERY = 5 * BROADCAST_ROW_LIMIT


def _merged_versions(rows: DataFrame) -> DataFrame:
    return newest(rows, ["transaction_id"], TRANSACTION_VERSION_ORDER, TRANSACTION_FEED.names, F.sum("versions"))


def _merged_months(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy("month").agg(*[F.sum(c).cast(MONTHS[c].dataType).alias(c) for c in MONTHS.names if c != "month"])
    return sums.where("transactions <> 0")


class DeliveredTransactions:
    """The tables under one folder on storage that all executors share."""

    def __init__(self, spark: SparkSession, root: str, whole_every: int = WHOLE_EVERY):
        self.spark, self.root, self.whole_every = spark, root.rstrip("/"), whole_every

    def _runs(self) -> list[tuple[int, str, bool]]:
        """Number, folder and kind of the runs that count, from the last whole one on."""
        try:
            rows = self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        base = rows.where("whole").agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
        return sorted(tuple(r) for r in rows.where(F.col("run") >= base).collect())

    def _stored(self, runs: list[tuple[int, str, bool]], table: str, schema: T.StructType) -> DataFrame:
        if not runs:
            # The planner takes a table for empty, and drops joins with it, only if a filter says so.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}/{table}" for _, folder, _ in runs])

    def current(self) -> DataFrame:
        """One row per transaction id: its newest version, with the number of versions that arrived."""
        return _merged_versions(self._stored(self._runs(), "current", CURRENT))

    def monthly_net_cash_flow(self) -> DataFrame:
        """Net cash flow of the current transactions per booking month; those without a date form a month of their own."""
        months = _merged_months(self._stored(self._runs(), "months", MONTHS))
        return months.select("month", F.when(F.col("amounts") > 0, F.col("net_cash_flow")).alias("net_cash_flow"))

    def applied_files(self) -> DataFrame:
        """The files applied so far, with the records and distinct transactions that each one brought."""
        return self._stored(self._runs(), "files", FILES)

    def apply(self, delivered: DataFrame) -> None:
        """Apply the records of delivered files, skipping files that were applied before.

        ``delivered`` holds the transaction feed's columns; a file is known by its
        ``source_file`` and must be delivered whole.
        """
        runs = self._runs()
        folder = f"{len(runs)}-{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        stored_files = self._stored(runs, "files", FILES)
        new = delivered.select(*TRANSACTION_FEED.names).join(stored_files, "source_file", "left_anti").select(*TRANSACTION_FEED.names)

        # One version per transaction and file, so that what each file brought can be counted from the stored rows.
        order = [c for c in TRANSACTION_VERSION_ORDER if c != "source_file"]
        arrived = newest(new, ["transaction_id", "source_file"], order, TRANSACTION_FEED.names, F.count(F.lit(1)))
        whole = len(runs) >= self.whole_every
        # What arrived is itself the change to the current transactions, unless this run writes them all.
        changes = f"{path}/arrived" if whole else f"{path}/current"
        written = Observation()
        arrived.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(changes)
        if not written.get["rows"]:
            return

        arrived = self.spark.read.schema(CURRENT).parquet(changes)
        files = arrived.groupBy("source_file").agg(
            F.sum("versions").cast("bigint").alias("records"), F.count(F.lit(1)).cast("bigint").alias("transactions"))
        stored = self._stored(runs, "current", CURRENT)
        months = self._month_changes(arrived, stored, written.get["rows"] <= SMALL_DELIVERY)
        if whole:
            _merged_versions(stored.unionByName(arrived)).write.parquet(f"{path}/current")
            months = _merged_months(self._stored(runs, "months", MONTHS).unionByName(months))
            files = stored_files.unionByName(files)
        months.write.parquet(f"{path}/months")
        files.write.parquet(f"{path}/files")
        number = runs[-1][0] + 1 if runs else 1
        self.spark.createDataFrame([(number, folder, whole)], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    @staticmethod
    def _month_changes(arrived: DataFrame, stored: DataFrame, small: bool) -> DataFrame:
        """What the arrived versions add to each booking month, less what the versions before them had added.

        Stored transactions of which nothing arrived change no month. A ``small`` delivery
        leaves them out before the shuffle; for others that would take a shuffle of its own.
        """
        version = F.struct(*[c for c in TRANSACTION_VERSION_ORDER if c != "memo"])
        before = stored.where("transaction_id IS NOT NULL").select("transaction_id", version.alias("before"))
        if small:
            before = before.join(F.broadcast(arrived.select("transaction_id")), "transaction_id", "left_semi")
        both = before.unionByName(arrived.select("transaction_id", version.alias("new")), allowMissingColumns=True)
        kept = both.groupBy("transaction_id").agg(F.max("before").alias("before"), F.greatest(F.max("new"), F.max("before")).alias("after"))
        changes = kept.where(~F.col("after").eqNullSafe(F.col("before"))).select(F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), F.col("after").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))))
        cash = signed_amount("col.v.txn_type", "col.v.amount")
        sign = F.col("col.sign")
        return changes.where("col.v IS NOT NULL").groupBy(month_start("col.v.txn_date").alias("month")).agg(
            F.sum(sign).cast("bigint").alias("transactions"), F.sum(F.when(cash.isNotNull(), sign).otherwise(0)).cast("bigint").alias("amounts"),
            F.coalesce(F.sum(sign * cash), F.lit(0)).cast(MONEY_SUM).alias("net_cash_flow"))

    def contributions(self) -> DataFrame:
        """What each applied file brought, and how many of its transactions are still the current version."""
        # The first two columns of the version order settle which file a current version came from.
        versions = self._stored(self._runs(), "current", CURRENT).groupBy("transaction_id").agg(
            F.max(F.struct(*TRANSACTION_VERSION_ORDER[:2])).alias("_best"))
        kept = versions.groupBy("_best.source_file").agg(F.count(F.lit(1)).alias("current"))
        current = F.coalesce("current", F.lit(0)).cast("bigint")
        return self.applied_files().join(kept, "source_file", "left").select(
            "source_file", "records", "transactions", current.alias("current"), (F.col("transactions") - current).alias("superseded"))
