"""The warehouse: stored tables, safe replacement, the load log, monthly NAV
history and the full build.

A warehouse is a catalog database at a folder the caller chooses (on a
cluster, shared storage). Tables are Parquet.

- **Replacing a table** writes a new versioned table ``<name>__v<n>`` and then
  points the view ``<name>`` at it, so readers see the old version until the
  new one is complete, a failed write leaves the old one readable, and the
  schema may change. Older versions are dropped after the switch.
- **The load log** (``load_log``) is an append-only table with one row per
  table and month written. Metrics are gathered with ``observe`` during the
  write itself, so logging costs no extra pass over the data.
- **NAV history** (``nav_by_month``) is partitioned by month and replaced a
  month at a time with dynamic partition overwrite: months without source
  rows are dropped, every other month is left untouched.
- **Erased investors** are listed in ``erased_investors``; every later load of a
  raw table leaves their personal data out, whatever the feed still delivers.
"""

from __future__ import annotations

import datetime as _dt
import re
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.operators import checks, marts
from fundmart.operators.erasure import PERSONAL_COLUMNS, holds_any, without_personal_data
from fundmart.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    FEEDS,
    GRAIN_DIM_FUND,
    GRAIN_FCT_CASH_FLOW,
    LOAD_LOG,
    RAW_TABLES,
)
from fundmart.sources import feeds as feed_reader
from fundmart.sources.layouts import read_changing_layouts

# Tables of a full build, in build order.
BUILD_ORDER = ("raw_transactions", "raw_funds", "raw_investors", "raw_nav_monthly", "dim_fund", "fct_cash_flow")

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class SchemaMismatch(ValueError):
    """A delivered feed does not have the declared columns and types."""


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def validate_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """``df`` with the declared columns in declared order, or ``SchemaMismatch``.

    Names compare case-insensitively; every declared column must be present
    with exactly the declared type, and no other column may be present.
    """
    have = {f.name.lower(): f for f in df.schema.fields}
    want = {f.name.lower(): f for f in declared.fields}
    problems = []
    for name, f in want.items():
        if name not in have:
            problems.append(f"missing {f.name}")
        elif have[name].dataType != f.dataType:
            problems.append(f"{f.name} is {have[name].dataType.simpleString()}, declared {f.dataType.simpleString()}")
    problems += [f"extra {have[n].name}" for n in have if n not in want]
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[F.col(f"`{have[f.name.lower()].name}`").alias(f.name) for f in declared.fields])


def month_calendar(spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per first-of-month date in ``[start, end)``, column ``month``."""
    if start >= end:
        return spark.createDataFrame([], "month date")
    last = _add_months(end, -1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def _add_months(d: _dt.date, n: int) -> _dt.date:
    m = d.year * 12 + d.month - 1 + n
    return _dt.date(m // 12, m % 12 + 1, 1)


def calendar_months(start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> list[_dt.date]:
    """The calendar's month keys as dates, in order."""
    out, d = [], start
    while d < end:
        out.append(d)
        d = _add_months(d, 1)
    return out


def as_month_key(value: str | _dt.date, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> _dt.date:
    """A month key as a date; rejects anything that is not the first of a calendar month."""
    d = _dt.date.fromisoformat(value) if isinstance(value, str) else value
    if d.day != 1 or not (start <= d < end):
        raise ValueError(f"{value} is not a month key of the calendar [{start}, {end})")
    return d


class Warehouse:
    """Stored tables in one catalog database located at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _check_name(database)
        self.location = location.rstrip("/")
        # Table versions this object wrote; only these are ever dropped.
        self._written: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._q('load_log')} "
            f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in LOAD_LOG.fields)}) USING parquet"
        )

    # -- tables ---------------------------------------------------------------

    def _q(self, name: str) -> str:
        return f"`{self.database}`.`{_check_name(name)}`"

    def table(self, name: str) -> DataFrame:
        """The current version of a stored table."""
        return self.spark.table(f"{self.database}.{_check_name(name)}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(_check_name(name), self.database)

    def _versions(self, name: str) -> list[str]:
        """The stored versions of a table, oldest first."""
        prefix = f"{name}__v".lower()
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if t.name.lower().startswith(prefix))

    def replace_table(self, df: DataFrame, name: str, observation: Observation | None = None) -> DataFrame:
        """Replace table ``name`` by ``df``: write a new version, then switch the view to it.

        If computing or writing ``df`` fails, the view still names the old
        version and nothing else changed (the partial version is dropped).
        The written rows pass through ``observation`` when one is given.
        Every version has a name of its own, so writers at the same time never
        touch each other's; the view names the one that finished last. Older
        versions that this object wrote are dropped; versions left by earlier
        runs are kept and listed by ``superseded_versions``.
        """
        _check_name(name)
        older = [v for v in self._versions(name) if v in self._written]
        version = f"{name}__v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}".lower()
        if observation is not None:
            df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        try:
            df.write.format("parquet").saveAsTable(f"{self.database}.{version}")
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._q(version)}")
            raise
        self._written.add(version)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._q(name)} AS SELECT * FROM {self._q(version)}")
        for old in older:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._q(old)}")
            self._written.discard(old)
        return self.table(name)

    def superseded_versions(self, name: str) -> list[str]:
        """Stored versions of ``name`` other than the one its view reads."""
        versions = self._versions(name)
        if not versions:
            return []
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._q(name)}").where("col_name = 'View Text'").first()
        return [v for v in versions if described is None or v not in described["data_type"].lower()]

    # -- load log -------------------------------------------------------------

    def log(self, rows: Iterable[dict]) -> None:
        """Append rows to ``load_log``; missing fields are null, ``loaded_at`` is now."""
        now = _dt.datetime.now(_dt.timezone.utc)
        data = [
            tuple(r.get(f.name, now if f.name == "loaded_at" else None) for f in LOAD_LOG.fields) for r in rows
        ]
        if data:
            self.spark.createDataFrame(data, LOAD_LOG).write.insertInto(f"{self.database}.load_log")

    def load_log(self) -> DataFrame:
        return self.table("load_log")

    def latest_log(self) -> DataFrame:
        """The latest ``load_log`` row per table and month."""
        log = self.load_log()
        best = log.groupBy("table_name", "month").agg(F.max(F.struct(*[F.col(f.name) for f in reversed(LOAD_LOG.fields)])).alias("b"))
        return best.select(*[F.col(f"b.{f.name}").alias(f.name) for f in LOAD_LOG.fields])

    # -- raw loads ------------------------------------------------------------

    def load_raw(self, table: str, feed: DataFrame, source: str) -> DataFrame:
        """Validate a delivered feed against its declared schema and replace ``table``.

        Loads every row unchanged. A mismatch raises before anything is
        written; the earlier table stays as it was.
        """
        declared = FEEDS[RAW_TABLES[table]]
        return self._store_raw(table, validate_schema(feed, declared, f"{table} from {source}"), source)

    def _store_raw(self, table: str, rows: DataFrame, source: str) -> DataFrame:
        """Replace ``table`` by ``rows`` without the personal data of erased investors, and log the load."""
        if table in PERSONAL_COLUMNS and self.exists("erased_investors"):
            rows = without_personal_data(rows, self.erased_investors(), PERSONAL_COLUMNS[table])
        obs = Observation(f"{table}_load")
        stored = self.replace_table(rows, table, obs)
        self.log([{"table_name": table, "rows": obs.get["rows"], "source": source}])
        return stored

    def load_raw_from_feeds(self, feeds_dir: str, table: str) -> DataFrame:
        feed = RAW_TABLES[table]
        return self.load_raw(table, feed_reader.read_delivered(self.spark, feeds_dir, feed), feed)

    def load_changing_files(self, path: str, table: str = "raw_transactions") -> DataFrame:
        """Replace a raw table by all delimited files under ``path``, whatever layout each has.

        Columns that the declared feed does not know are kept after its own. How each
        file's columns differ is stored as ``<table>_files``.
        """
        rows, files = read_changing_layouts(self.spark, path, FEEDS[RAW_TABLES[table]])
        stored = self._store_raw(table, rows, path)
        self.replace_table(files, f"{table}_files")
        return stored

    # -- erasure --------------------------------------------------------------

    def erased_investors(self) -> DataFrame:
        """The ids of all investors whose personal data was erased."""
        return self.table("erased_investors").distinct()

    def erase_investors(self, investors: DataFrame) -> list[str]:
        """Take the personal data of ``investors`` (column ``investor_id``) out of the stored tables for good.

        The list is stored first, so an interrupted erasure is completed by repeating it,
        and later loads apply it. Tables that hold nothing of the listed investors are left
        as they are. ``load_log`` gets the number of erased rows per table as
        ``erased_from_<table>``. Versions that this object wrote earlier are dropped with the
        data. Returns the versions left by earlier runs, which may still hold it: whoever
        owns the storage must drop these.
        """
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._q('erased_investors')} (investor_id BIGINT) USING parquet")
        asked = investors.select(F.col("investor_id").cast("bigint")).where("investor_id IS NOT NULL").distinct()
        asked.join(self.erased_investors(), "investor_id", "left_anti").write.insertInto(f"{self.database}.erased_investors")
        erased = self.erased_investors()
        stored = [t for t in PERSONAL_COLUMNS if self.exists(t)]
        for table in stored:
            columns = PERSONAL_COLUMNS[table]
            rows = self.table(table).where(holds_any(columns)).join(erased, "investor_id", "left_semi").count()
            if rows:
                self.replace_table(without_personal_data(self.table(table), erased, columns), table)
            self.log([{"table_name": f"erased_from_{table}", "rows": rows, "source": "erased_investors"}])
        return [version for table in stored for version in self.superseded_versions(table)]

    # -- marts ----------------------------------------------------------------

    def build_dim_fund(self) -> DataFrame:
        """Replace ``dim_fund`` from the stored ``raw_funds``."""
        obs = Observation("dim_fund_load")
        stored = self.replace_table(marts.dim_fund(self.table("raw_funds")), "dim_fund", obs)
        self.log([{"table_name": "dim_fund", "rows": obs.get["rows"], "grain": GRAIN_DIM_FUND}])
        return stored

    def build_fct_cash_flow(self) -> DataFrame:
        """Replace ``fct_cash_flow`` from the stored ``raw_transactions`` and ``dim_fund``.

        Rows and the net cash flow are observed during the write.
        """
        fact = marts.fct_cash_flow(self.table("raw_transactions"), self.table("dim_fund"))
        obs = Observation("fct_cash_flow_load")
        fact = fact.observe(obs, F.count(F.lit(1)).alias("rows"), F.sum("cash_flow").cast("double").alias("net"))
        stored = self.replace_table(fact, "fct_cash_flow")
        m = obs.get
        self.log([{
            "table_name": "fct_cash_flow", "rows": m["rows"], "grain": GRAIN_FCT_CASH_FLOW,
            "net_cash_flow": m["net"],
        }])
        return stored

    def check_fact(self) -> DataFrame:
        """Run the three fact checks on the stored tables and store the report as ``check_report``.

        Never raises on a failed check: the verdicts are rows of the report.
        """
        results = checks.fact_checks(self.table("raw_transactions"), self.table("fct_cash_flow"))
        return self.replace_table(checks.report("fct_cash_flow", results), "check_report")

    def refresh(self, feeds_dir: str, only: Sequence[str] | None = None) -> DataFrame:
        """Rebuild the selected tables (all when ``only`` is None) in build order.

        Raw tables reload from the feeds; marts rebuild from the tables they
        read as stored now. Unknown names are rejected before any write. The
        fact checks run whenever ``fct_cash_flow`` is rebuilt. Returns one row
        per built table of the warehouse with its current row count.
        """
        selected = set(BUILD_ORDER) if only is None else set(only)
        unknown = sorted(selected - set(BUILD_ORDER))
        if unknown:
            raise ValueError(f"unknown warehouse tables: {', '.join(unknown)}")
        for name in BUILD_ORDER:
            if name not in selected:
                continue
            if name in RAW_TABLES:
                self.load_raw_from_feeds(feeds_dir, name)
            elif name == "dim_fund":
                self.build_dim_fund()
            else:
                self.build_fct_cash_flow()
                self.check_fact()
        return self.table_counts()

    def table_counts(self, names: Sequence[str] = BUILD_ORDER) -> DataFrame:
        """Rows per table, from the latest load-log row of each (no table scan)."""
        latest = self.latest_log().where(F.col("month").isNull() & F.col("table_name").isin(*names))
        return latest.select("table_name", F.col("rows").cast("bigint").alias("rows"))

    # -- NAV history ----------------------------------------------------------

    def ensure_nav_by_month(self) -> None:
        """Create ``nav_by_month`` if absent, partitioned by month, replacing only written months."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._q('nav_by_month')} "
            "(fund_id INT, nav_per_unit DOUBLE, as_of_month DATE) USING parquet "
            "PARTITIONED BY (as_of_month) OPTIONS ('partitionOverwriteMode' = 'dynamic')"
        )

    def nav_by_month(self) -> DataFrame:
        """The NAV history in its logical column order."""
        return self.table("nav_by_month").select("fund_id", "as_of_month", "nav_per_unit")

    def load_nav_months(self, source: DataFrame, months: Iterable[str | _dt.date]) -> DataFrame:
        """Replace the given calendar months of ``nav_by_month`` with the source's rows.

        A source row belongs to a month when its ``as_of_month`` equals the
        month key exactly; mid-month and null dates are never loaded. The
        months are replaced in one job with dynamic partition overwrite, so
        other months are untouched and a failure (for example a ``fund_id``
        that does not fit a 32-bit integer) keeps every month's earlier rows.
        Months without source rows are then cleared. One ``load_log`` row is
        appended per month, zeros included. Returns the rows loaded per month.
        """
        keys = sorted({as_month_key(m) for m in months})
        self.ensure_nav_by_month()
        if not keys:
            return self.spark.createDataFrame([], "month date, rows bigint")
        rows = source.where(F.col("as_of_month").isin(*keys)).select(
            F.col("fund_id").cast("int").alias("fund_id"),
            F.col("nav_per_unit").cast("double").alias("nav_per_unit"),
            F.col("as_of_month").cast("date").alias("as_of_month"),
        )
        # Rebalance by month: one output file per month when small; AQE splits a large month.
        rows.hint("rebalance", "as_of_month").write.insertInto(f"{self.database}.nav_by_month", overwrite=True)
        stored = self.nav_by_month().where(F.col("as_of_month").isin(*keys))
        counts = {r["as_of_month"]: r["count"] for r in stored.groupBy("as_of_month").count().collect()}
        # Rows of a month present before but absent from the source survive a
        # dynamic overwrite, so compare with the source and clear such months.
        source_counts = {
            r["as_of_month"]: r["count"]
            for r in source.where(F.col("as_of_month").isin(*keys)).groupBy("as_of_month").count().collect()
        }
        for k in keys:
            if k not in source_counts and k in counts:
                self.spark.sql(f"ALTER TABLE {self._q('nav_by_month')} DROP IF EXISTS PARTITION (as_of_month = DATE'{k}')")
                counts.pop(k)
        self.spark.catalog.refreshTable(f"{self.database}.nav_by_month")
        self.log([{"table_name": "nav_by_month", "month": k, "rows": counts.get(k, 0)} for k in keys])
        return self.spark.createDataFrame([(k, counts.get(k, 0)) for k in keys], "month date, rows bigint")

    def month_status(self, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
        """Per calendar month: whether the log records a NAV load, its latest row count, and pending."""
        log = self.latest_log().where(F.col("table_name") == "nav_by_month").select(
            "month", "rows", F.lit(True).alias("_logged")
        )
        cal = month_calendar(self.spark, start, end)
        joined = cal.join(log, "month", "left")
        loaded = F.coalesce(F.col("_logged"), F.lit(False))
        return joined.select("month", loaded.alias("loaded"), F.col("rows").cast("bigint").alias("rows"), (~loaded).alias("pending"))

    def pending_months(self, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> list[_dt.date]:
        """Calendar months without a NAV load in the log (bounded by the calendar's length)."""
        return [r["month"] for r in self.month_status(start, end).where("pending").select("month").collect()]

    def load_pending_nav(self, source: DataFrame) -> DataFrame:
        """Load every calendar month that the log does not record as loaded."""
        return self.load_nav_months(source, self.pending_months())


def build_warehouse(spark: SparkSession, feeds_dir: str, database: str, location: str) -> DataFrame:
    """Full rebuild from the four feeds: raw tables, marts, checks and the load log.

    ``nav_by_month`` is not part of the build. Returns rows per built table.
    """
    return Warehouse(spark, database, location).refresh(feeds_dir)

