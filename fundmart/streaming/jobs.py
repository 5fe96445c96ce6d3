"""Structured Streaming jobs over arriving transaction and NAV records.

Every job reads a landing folder of Parquet files (see ``core``), keeps its
progress and state in a checkpoint folder, runs on everything that has
arrived (``Trigger.AvailableNow``) and returns its stored output read back.
Running a job again with the same folders continues where it stopped: each
arrival is applied exactly once, and a run without new files adds nothing.

No job relies on files arriving in order: a record that comes late, however
late, corrects the days, weeks or sessions it belongs to.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundmart.functions.columns import month_start, utc_date
from fundmart.operators import marts, quality
from fundmart.operators.versions import TRANSACTION_VERSION_ORDER, newest
from fundmart.schemas import MONEY_SUM, NAV_FEED, TRANSACTION_FEED
from fundmart.streaming import core

LATE_AFTER_DAYS = 90


def _txn_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    return core.arrivals(spark, landing_dir, TRANSACTION_FEED, files_per_batch)


def _append(df: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    core.run_available(
        df.writeStream.format("parquet").outputMode("append")
        .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    )


# -- appended outputs ----------------------------------------------------------


def cash_flow(
    spark: SparkSession, landing_dir: str, funds: DataFrame, output_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the signed cash-flow rows of arriving transactions.

    The fund dimension is static; the join is stream-static, so each record is
    keyed once with the dimension as it is when the record is processed. The
    output equals ``fct_cash_flow`` over all arrived records.
    """
    rows = marts.fct_cash_flow(_txn_stream(spark, landing_dir, files_per_batch), marts.dim_fund(funds))
    _append(rows, output_dir, checkpoint_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def late_records(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
    late_after_days: int = LATE_AFTER_DAYS, files_per_batch: int | None = None,
) -> DataFrame:
    """Append records booked more than ``late_after_days`` before their arrival.

    A record is late when ``received_at`` is strictly more than that many days
    after midnight UTC of ``txn_date``. A stateless filter: the result does
    not depend on arrival order or batch boundaries.
    """
    t = _txn_stream(spark, landing_dir, files_per_batch)
    last_day_in_time = F.unix_date("txn_date").cast("bigint") + late_after_days
    late = t.where(F.unix_micros("received_at") > last_day_in_time * 86_400_000_000)
    rows = late.select(
        *[c for c in TRANSACTION_FEED.names if c != "memo"],
        F.datediff(utc_date("received_at"), F.col("txn_date")).cast("int").alias("delay_days"),
    )
    _append(rows, output_dir, checkpoint_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def drop_resends(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each distinct delivered record once, dropping exact re-sends.

    A re-send repeats every column, ``received_at`` included. The output is
    stored by time of arrival and each micro-batch is compared with the
    stored records of its own UTC days, so a re-send is recognised however late
    it comes and no state grows with the feed.
    """
    root = output_dir.rstrip("/")
    stored_schema = T.StructType([
        *TRANSACTION_FEED.fields, T.StructField("batch_id", T.LongType()), T.StructField("period", T.IntegerType()),
    ])

    day = F.coalesce(_arrival_day(), F.lit(0))  # records without a time of arrival share day 0

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates()
        if batch_id > 0:
            days = [r["day"] for r in batch.select(day.alias("day")).distinct().collect()]
            stored = batch.sparkSession.read.schema(stored_schema).parquet(root)
            seen = stored.withColumn("day", day).where((F.col("batch_id") < batch_id) & core.in_days(days)).alias("seen")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in TRANSACTION_FEED.names]
            new = new.alias("new").join(seen, same, "left_anti")
        new.withColumn("period", core.period(day)).write.mode("overwrite").partitionBy("period").parquet(
            f"{root}/batch_id={batch_id}")

    t = _txn_stream(spark, landing_dir, files_per_batch)
    core.run_available(t.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir))
    return core.read_batches(spark, output_dir, TRANSACTION_FEED)


def _arrival_day() -> F.Column:
    """UTC day of ``received_at``, in days since 1970-01-01."""
    return F.unix_date(utc_date("received_at"))


def validate_transactions(
    spark: SparkSession, landing_dir: str, funds: DataFrame, clean_dir: str, quarantine_dir: str,
    checkpoint_dir: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Split arriving records into a clean table and a quarantine with the first broken rule.

    Each micro-batch writes its two parts under ``batch_id=<n>`` of each
    table, replacing them if the batch is replayed after a failure, so every
    record lands exactly once in exactly one table. Returns the quarantine.
    """
    flagged = quality.validate_transactions(_txn_stream(spark, landing_dir, files_per_batch), funds)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                f"{clean_dir.rstrip('/')}/batch_id={batch_id}")
            batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                f"{quarantine_dir.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    core.run_available(flagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir))
    schema = T.StructType([*TRANSACTION_FEED.fields, T.StructField("reason", T.StringType())])
    return core.read_batches(spark, quarantine_dir, schema)


# -- upserted tables -------------------------------------------------------------

# Batches written between two compactions of an upserted table.
COMPACT_EVERY = 50


def current_transactions(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Keep one current row per transaction id as records and restatements arrive.

    Each micro-batch reduces its records to the newest version per id (and a
    count of versions) and stores that delta under ``batch_id=<n>``. The
    current table merges the deltas with the same rule, so a record arriving
    after a newer version of its id never replaces it, and ``versions`` adds
    up over batches. Every ``compact_every`` batches the deltas are folded
    into a snapshot.
    """
    t = _txn_stream(spark, landing_dir, files_per_batch)
    schema = T.StructType([*TRANSACTION_FEED.fields, T.StructField("versions", T.LongType())])

    def delta(batch: DataFrame) -> DataFrame:
        return newest(batch, ["transaction_id"], TRANSACTION_VERSION_ORDER, TRANSACTION_FEED.names, F.count(F.lit(1)))

    def merge(rows: DataFrame) -> DataFrame:
        return newest(rows, ["transaction_id"], TRANSACTION_VERSION_ORDER, TRANSACTION_FEED.names, F.sum("versions"))

    query = core.run_available(
        t.writeStream.foreachBatch(core.upsert_batches(target_dir, delta)).option("checkpointLocation", checkpoint_dir)
    )
    core.maybe_compact(spark, query, target_dir, schema, merge, compact_every)
    return core.merged_upserts(spark, target_dir, schema, merge)


def nav_upsert(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Keep the current NAV per fund and reported month as reports arrive.

    The newest ``reported_at`` wins, ties to the largest value (null lowest,
    NaN highest). Reports without a month are ignored. Deltas per batch are
    merged with the same rule, so an older report never replaces a newer one,
    and are folded into a snapshot every ``compact_every`` batches.
    """
    nav = core.arrivals(spark, landing_dir, NAV_FEED, files_per_batch).where(F.col("as_of_month").isNotNull())
    keys = ["fund_id", "as_of_month"]
    order = ("reported_at", "nav_per_unit")
    schema = T.StructType([*NAV_FEED.fields, T.StructField("versions", T.LongType())])

    def delta(batch: DataFrame) -> DataFrame:
        return newest(batch, keys, order, NAV_FEED.names, F.count(F.lit(1)))

    def merge(rows: DataFrame) -> DataFrame:
        return newest(rows, keys, order, NAV_FEED.names, F.sum("versions"))

    query = core.run_available(
        nav.writeStream.foreachBatch(core.upsert_batches(target_dir, delta)).option("checkpointLocation", checkpoint_dir)
    )
    core.maybe_compact(spark, query, target_dir, schema, merge, compact_every)
    return core.merged_upserts(spark, target_dir, schema, merge).drop("versions")


# -- running totals ----------------------------------------------------------------


def monthly_net_cash_flow(
    spark: SparkSession, landing_dir: str, funds: DataFrame, target_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep monthly net cash-flow totals of the fact current as records arrive.

    A streaming aggregation without a watermark: any record, however late,
    updates its booking month. State holds one row per month. Each batch
    stores the months it changed (update mode); the current totals are the
    latest stored row per month.
    """
    fact = marts.fct_cash_flow(_txn_stream(spark, landing_dir, files_per_batch), marts.dim_fund(funds))
    totals = fact.groupBy(month_start("txn_date").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("cash_flow").cast(MONEY_SUM).alias("net_cash_flow"),
    )
    core.run_available(
        totals.writeStream.outputMode("update").foreachBatch(core.upsert_batches(target_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    schema = T.StructType([
        T.StructField("month", T.DateType()), T.StructField("transactions", T.LongType()),
        T.StructField("net_cash_flow", MONEY_SUM),
    ])
    return core.current_rows(spark, target_dir, ["month"], schema)


# -- windowed outputs --------------------------------------------------------------


def _run_windowed(
    spark: SparkSession, stream_rows: DataFrame, partial, aggregate, days: int, target_dir: str, checkpoint_dir: str,
    schema: T.StructType, keys: list[str], published_dir: str | None,
) -> DataFrame:
    """Keep the windows of ``core.window_batches`` current and return the latest row of each.

    With ``published_dir`` every window is also appended to that folder once it has closed,
    and again as a numbered revision whenever a late record changes it.
    """
    core.run_available(
        stream_rows.writeStream.foreachBatch(core.window_batches(target_dir, partial, aggregate, days))
        .option("checkpointLocation", checkpoint_dir)
    )
    windows = f"{target_dir.rstrip('/')}/windows"
    if published_dir:
        core.publish_windows(spark, windows, published_dir, keys, schema)
    return core.current_rows(spark, windows, keys, schema)


def daily_arrivals(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, published_dir: str | None = None,
) -> DataFrame:
    """Records, distinct ids, amount and restatements per UTC day of arrival.

    Distinct ids are counted by a chained aggregation: first per day and id,
    then per day, so no per-day set of ids is ever held in one place.
    """

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy(_arrival_day().alias("day"), "transaction_id").agg(
            F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount"),
            F.count_if(F.col("source_file").contains("_restated")).alias("restated"),
        )

    def aggregate(parts: DataFrame) -> DataFrame:
        per_id = parts.groupBy("day", "transaction_id").agg(
            F.sum("records").alias("records"), F.sum("amount").alias("amount"), F.sum("restated").alias("restated"),
        )
        return per_id.groupBy("day").agg(
            F.sum("records").alias("records"), F.count(F.lit(1)).alias("distinct_ids"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"), F.sum("restated").alias("restated"),
        )

    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
        T.StructField("records", T.LongType()), T.StructField("distinct_ids", T.LongType()),
        T.StructField("total_amount", MONEY_SUM), T.StructField("restated", T.LongType()),
    ])
    return _run_windowed(spark, _txn_stream(spark, landing_dir, files_per_batch), partial, aggregate, 1, target_dir,
                         checkpoint_dir, schema, ["window_start"], published_dir)


CALL_WINDOW_DAYS = 7


def weekly_calls(parts: DataFrame) -> DataFrame:
    """Capital called per fund and window from sums per fund, investor and ``day``; ``day`` becomes the window's first one."""
    by_investor = Window.partitionBy("fund_id", "investor_id").orderBy("day")
    until_next = F.least(F.lead("day").over(by_investor) - F.col("day"), F.lit(CALL_WINDOW_DAYS))
    daily = parts.withColumn("_alone", F.when(F.col("investor_id").isNotNull(), until_next)).groupBy("fund_id", "day").agg(
        F.sum("calls").alias("calls"), F.sum("called").cast(MONEY_SUM).alias("called"),
        # Entry k: investors without a later call in the window that starts k days after the first one with this day.
        F.array(*[F.count_if(F.col("_alone") > k) for k in range(CALL_WINDOW_DAYS)]).alias("investors"),
    )
    by_fund = Window.partitionBy("fund_id").orderBy("day")
    last_start = F.least(F.col("day"), F.lead("day").over(by_fund) - CALL_WINDOW_DAYS)
    recent = F.collect_list(F.struct("day", "calls", "called", "investors")).over(by_fund.rangeBetween(1 - CALL_WINDOW_DAYS, 0))
    windows = daily.select("fund_id", "day", last_start.alias("_last_start"), recent.alias("_recent")).select(
        "fund_id", "_recent", F.explode(F.sequence(F.col("day") - (CALL_WINDOW_DAYS - 1), F.col("_last_start"))).alias("day"))
    inside = F.filter("_recent", lambda d: d["day"] >= F.col("day"))
    none = F.lit(0).cast("bigint")
    return windows.select(
        "fund_id", "day", F.aggregate(inside, none, lambda total, d: total + d["calls"]).alias("calls"),
        F.aggregate(inside, F.lit(None).cast(MONEY_SUM), lambda total, d: F.coalesce(
            (total + d["called"]).cast(MONEY_SUM), total, d["called"])).alias("called"),
        F.aggregate(inside, none, lambda total, d: total + F.element_at(
            d["investors"], F.col("day") - d["day"] + CALL_WINDOW_DAYS)).alias("investors"),
    )


def fund_calls_weekly(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, published_dir: str | None = None,
) -> DataFrame:
    """Capital called per fund in seven-day windows of arrival, advancing daily.

    Calls are summed per fund, investor and day, then per fund and day, and only then
    copied into the windows: each window is made from the last of its days that has
    calls, which sees the six days before it. An investor counts on the last day that
    it has in a window, so no task holds the investors of all windows.
    """

    def partial(batch: DataFrame) -> DataFrame:
        calls = batch.where(F.col("fund_id").isNotNull() & (F.col("txn_type") == "capital_call"))
        return calls.groupBy("fund_id", "investor_id", _arrival_day().alias("day")).agg(
            F.count(F.lit(1)).alias("calls"), F.sum("amount").alias("called"),
        )

    schema = T.StructType([
        T.StructField("fund_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()), T.StructField("calls", T.LongType()),
        T.StructField("called", MONEY_SUM), T.StructField("investors", T.LongType()),
    ])
    return _run_windowed(spark, _txn_stream(spark, landing_dir, files_per_batch), partial, weekly_calls, CALL_WINDOW_DAYS,
                         target_dir, checkpoint_dir, schema, ["fund_id", "window_start"], published_dir)


SESSION_GAP_MICROS = 3_600_000_000
# Spark merges two records into one session when the later one arrives at or
# before the earlier one's time plus the gap. A record exactly one gap later
# must start a new session, so the window uses the gap less one microsecond
# (the timestamp resolution) and the reported end adds that microsecond back.
_WINDOW_GAP = f"{SESSION_GAP_MICROS - 1} microseconds"

_SESSION = T.StructType([
    T.StructField("investor_id", T.LongType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("records", T.LongType()),
    T.StructField("fund_ids", T.ArrayType(T.LongType())), T.StructField("total_amount", MONEY_SUM),
])


def investor_sessions(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, compact_every: int | None = COMPACT_EVERY, published_dir: str | None = None,
) -> DataFrame:
    """Each investor's activity sessions: records less than an hour apart share a session.

    Each micro-batch stores the sessions of its own records; readers join
    those that lie less than an hour apart, so a late record extends or joins
    sessions that looked closed. Every ``compact_every`` batches the sessions
    are folded into a snapshot. Distinct funds are kept as a set per session,
    bounded by the number of funds. With ``published_dir`` every session is also
    appended to that folder once a record has arrived after its end, and again as a
    numbered revision when a late record changes it or joins it to another.
    """

    def delta(batch: DataFrame) -> DataFrame:
        session = F.session_window("received_at", _WINDOW_GAP).alias("s")
        found = batch.where(F.col("investor_id").isNotNull()).groupBy("investor_id", session).agg(
            F.count(F.lit(1)).alias("records"), F.collect_set("fund_id").alias("fund_ids"),
            F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        )
        end = F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")
        return found.select("investor_id", F.col("s.start").alias("session_start"), end.alias("session_end"),
                            "records", "fund_ids", "total_amount")

    query = core.run_available(
        _txn_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(core.upsert_batches(target_dir, delta))
        .option("checkpointLocation", checkpoint_dir)
    )
    core.maybe_compact(spark, query, target_dir, _SESSION, _join_sessions, compact_every)
    sessions = core.merged_upserts(spark, target_dir, _SESSION, _join_sessions).select(
        "investor_id", "session_start", "session_end", "records", F.size("fund_ids").cast("bigint").alias("funds"),
        "total_amount",
    )
    if published_dir:
        # Joining sessions keeps their latest end, so it is read from the stored ones as they are.
        latest = core.merged_upserts(spark, target_dir, _SESSION, lambda stored: stored.agg(F.max("session_end"))).first()[0]
        gap = F.expr(f"INTERVAL {SESSION_GAP_MICROS // 1_000_000} SECOND")
        core.publish_revisions(spark, sessions.where(F.col("session_end") <= F.lit(latest) - gap), published_dir, ["investor_id", "session_start"])
    return sessions


def _join_sessions(sessions: DataFrame) -> DataFrame:
    """Join an investor's sessions where one starts before the end of an earlier one."""
    in_order = Window.partitionBy("investor_id").orderBy("session_start", "session_end")
    earlier_end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    is_new = F.coalesce(F.col("session_start") >= F.col("_earlier_end"), F.lit(True)).cast("int")
    numbered = sessions.withColumn("_earlier_end", earlier_end).withColumn(
        "_number", F.sum(is_new).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("investor_id", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("records").alias("records"), F.array_distinct(F.flatten(F.collect_list("fund_ids"))).alias("fund_ids"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
    ).drop("_number")


# -- stateful alerts ---------------------------------------------------------------

NAV_ALERT_RATIO = 10.0

NAV_ALERT = T.StructType([
    T.StructField("fund_id", T.LongType()),
    T.StructField("as_of_month", T.DateType()),
    T.StructField("nav_per_unit", T.DoubleType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("previous_month", T.DateType()),
    T.StructField("previous_nav", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])

_NAV_STATE = T.StructType([
    T.StructField("months", T.ArrayType(T.DateType())),
    T.StructField("reported", T.ArrayType(T.TimestampType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def _usable(v) -> bool:
    return v is not None and not pd.isna(v) and v > 0


def _nav_alerts(key, batches, state: GroupState):
    """Per fund: flag each arriving report against the latest report of the fund's latest earlier month.

    State holds, per reported month of the fund, the newest report seen so far
    (at most one entry per month).
    """
    fund_id = key[0]
    latest: dict = {}
    if state.exists:
        months, reported, values = state.get
        latest = {m: (r, v) for m, r, v in zip(months, reported, values)}
    out = []
    frames = [b for b in batches if len(b)]
    if frames:
        reports = pd.concat(frames).sort_values("reported_at", kind="stable")
        for month, nav, at in zip(reports["as_of_month"], reports["nav_per_unit"], reports["reported_at"]):
            if month is None or pd.isna(month):
                continue
            earlier = [m for m in latest if m < month]
            prev_month = max(earlier) if earlier else None
            prev = latest[prev_month][1] if prev_month is not None else None
            reason = None
            if not _usable(nav):
                reason = "unusable"
            elif _usable(prev) and (nav > NAV_ALERT_RATIO * prev or nav * NAV_ALERT_RATIO < prev):
                reason = "tenfold_jump"
            if reason:
                out.append((fund_id, month, nav, at, prev_month, prev, reason))
            seen = latest.get(month)
            if seen is None or at >= seen[0]:
                latest[month] = (at, nav)
        ordered = sorted(latest)
        state.update((ordered, [latest[m][0] for m in ordered], [latest[m][1] for m in ordered]))
    yield pd.DataFrame(out, columns=NAV_ALERT.names)


def nav_alerts(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append alerts for arriving NAV reports that are unusable or jump tenfold.

    A report is unusable when missing, NaN or not positive. Otherwise it is
    compared with the fund's newest report for the latest earlier month seen
    so far; a ratio above ten either way raises ``tenfold_jump``. Per-fund
    state (one value per reported month) lives in the checkpoint.
    """
    nav = core.arrivals(spark, landing_dir, NAV_FEED, files_per_batch)
    alerts = nav.groupBy("fund_id").applyInPandasWithState(
        _nav_alerts, NAV_ALERT, _NAV_STATE, "append", GroupStateTimeout.NoTimeout,
    )
    _append(alerts, output_dir, checkpoint_dir)
    return spark.read.schema(NAV_ALERT).parquet(output_dir)


__all__ = [
    "cash_flow", "late_records", "drop_resends", "validate_transactions", "current_transactions", "nav_upsert",
    "monthly_net_cash_flow", "daily_arrivals", "fund_calls_weekly", "investor_sessions", "nav_alerts",
]
