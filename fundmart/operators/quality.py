"""Feed-level data-quality reports: validation with quarantine, orphans,
referential integrity, duplicates, column profiles, type vocabularies,
schema drift, arrival delays, cleaned investors, dormant and inactive
entities, and look-alike names.

Lookups against the fund and investor masters go through ``lookup_join``,
which broadcasts a master only after checking its size. Reports over
duplicated ids first find the repeated ids on the id column alone and only
then shuffle full rows for those ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.functions.columns import fold_name, month_start, nfc, squash_blanks, utc_date
from fundmart.functions.joins import lookup_join
from fundmart.functions.text import strip_ws
from fundmart.schemas import ACCEPTED_TYPES, FEEDS, REFERRAL_SOURCES

VALIDATION_RULES = ("null_fund", "unknown_fund", "invalid_type", "null_amount", "null_date")


def known_ids(df: DataFrame, column: str, alias: str = "_id") -> DataFrame:
    """Distinct non-null values of ``column`` with a marker column ``_known``."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias)).distinct().withColumn(
        "_known", F.lit(True)
    )


def first_broken_rule(known_fund: str = "_known") -> F.Column:
    """Name of the first validation rule a transaction breaks, else null."""
    return (
        F.when(F.col("fund_id").isNull(), "null_fund")
        .when(F.col(known_fund).isNull(), "unknown_fund")
        .when(F.col("txn_type").isNull() | ~F.col("txn_type").isin(*ACCEPTED_TYPES), "invalid_type")
        .when(F.col("amount").isNull(), "null_amount")
        .when(F.col("txn_date").isNull(), "null_date")
    )


def validate_transactions(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Every transaction with ``reason``: the first rule it breaks, null if clean."""
    fund_ids = known_ids(funds, "fund_id", "fund_id")
    flagged = lookup_join(transactions, fund_ids, "fund_id", "left")
    return flagged.withColumn("reason", first_broken_rule()).select(*transactions.columns, "reason")


def orphan_transactions(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Per fund id unknown to the fund master (and null): records, amount, arrival span.

    Records are summed per fund before the lookup, so a fund with many of them is one row in the join.
    """
    fund_ids = known_ids(funds, "fund_id", "fund_id")
    per_fund = transactions.groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("amount").alias("amount"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return lookup_join(per_fund, fund_ids, "fund_id", "left").where(F.col("_known").isNull()).drop("_known")


def reference_check(name: str, referring: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """One row: rows, nulls, unknown rows and unknown distinct values of one reference."""
    ids = known_ids(target, target_column, column)
    joined = lookup_join(referring.select(column), ids, column, "left")
    unknown = F.col(column).isNotNull() & F.col("_known").isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(column).isNull()).alias("null_rows"),
        F.count_if(unknown).alias("unknown_rows"),
        F.count_distinct(F.when(unknown, F.col(column))).alias("unknown_values"),
    ).select(
        F.lit(name).alias("reference"),
        *[F.col(c).cast("bigint") for c in ("rows", "null_rows", "unknown_rows", "unknown_values")],
        (F.col("unknown_rows") == 0).alias("passed"),
    )


def referential_integrity(transactions: DataFrame, funds: DataFrame, investors: DataFrame, nav: DataFrame) -> DataFrame:
    """The four references between the feeds, one row each."""
    parts = [
        reference_check("transaction_feed.fund_id", transactions, "fund_id", funds, "fund_id"),
        reference_check("transaction_feed.investor_id", transactions, "investor_id", investors, "investor_id"),
        reference_check("nav_feed.fund_id", nav, "fund_id", funds, "fund_id"),
        reference_check("investor_feed.referred_by_investor_id", investors, "referred_by_investor_id", investors, "investor_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs at least twice; only the key column is shuffled to find them."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).select(key)
    return df.join(repeated, key, "left_semi")


def fund_feed_duplicates(funds: DataFrame) -> DataFrame:
    """Fund ids listed more than once, with distinct row and name counts."""
    rows = _repeated_rows(funds, "fund_id")
    distinct = rows.groupBy(*funds.columns).count()
    return distinct.groupBy("fund_id").agg(
        F.sum("count").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("fund_name").alias("fund_names"),
    ).select(
        "fund_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"), "fund_names"
    )


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: re-sends versus restatements."""
    rows = _repeated_rows(transactions, "transaction_id")
    distinct = rows.groupBy(*transactions.columns).count()
    agg = distinct.groupBy("transaction_id").agg(
        F.sum("count").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("amount").alias("amounts"),
        F.count_distinct("txn_type").alias("types"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return agg.select(
        "transaction_id", "records", "distinct_rows",
        F.when(F.col("distinct_rows") == 1, "resend").otherwise("restated").alias("kind"),
        "amounts", "types", "first_received", "last_received",
    )


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, nulls, distinct values and text min/max for every column of ``df``.

    Rows, nulls and extremes come from one pass over all columns. Each
    column's exact distinct count is its own narrow aggregation: the scan
    reads that column only, every task pre-aggregates its distinct values,
    and only those are shuffled. Counting all columns' distinct values in one
    aggregation instead would copy every row once per column. Grouping treats
    all NaN values as one value.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            _as_text(F.min(c), f.dataType).alias(f"lo{i}"),
            _as_text(F.max(c), f.dataType).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("nulls"),
            F.col(f"lo{i}").alias("min_text"),
            F.col(f"hi{i}").alias("max_text"),
        )
        for i, f in enumerate(fields)
    ])
    long = wide.select(F.col("_rows").cast("bigint").alias("rows"), F.explode(rows).alias("p")).select("rows", "p.*")
    distinct = None
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        part = df.select(c.alias("_v")).where(F.col("_v").isNotNull()).distinct().agg(
            F.count(F.lit(1)).alias("distinct_values")
        ).select(F.lit(i).alias("_i"), F.col("distinct_values").cast("bigint"))
        distinct = part if distinct is None else distinct.unionByName(part)
    return long.join(distinct, "_i").select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values", "min_text", "max_text",
    )


def _as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    """Text of a value; timestamps are written in UTC whatever the session time zone."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def txn_type_values(transactions: DataFrame) -> DataFrame:
    """Every delivered type value with its count, acceptance and repairability."""
    t = F.col("txn_type")
    counts = transactions.groupBy("txn_type").agg(F.count(F.lit(1)).alias("records"))
    normalized = F.lower(strip_ws(t))
    accepted = F.when(t.isNotNull(), t.isin(*ACCEPTED_TYPES))
    return counts.select(
        "txn_type", "records", accepted.alias("accepted"), normalized.alias("normalized"),
        F.when(t.isNotNull(), ~t.isin(*ACCEPTED_TYPES) & normalized.isin(*ACCEPTED_TYPES)).alias("repairable"),
    )


def schema_check(spark: SparkSession, delivered: dict[str, T.StructType], declared: dict[str, T.StructType] = FEEDS) -> DataFrame:
    """Declared versus delivered columns and types, per table and column.

    Works on schemas only; no data is scanned.
    """
    rows = []
    for table in sorted(set(declared) | set(delivered)):
        exp = {f.name.lower(): f.dataType.simpleString() for f in declared.get(table, T.StructType()).fields}
        act = {f.name.lower(): f.dataType.simpleString() for f in delivered.get(table, T.StructType()).fields}
        for col in sorted(set(exp) | set(act)):
            e, a = exp.get(col), act.get(col)
            status = "missing" if a is None else "extra" if e is None else "ok" if e == a else "type_mismatch"
            rows.append((table, col, e, a, status))
    schema = "table_name string, column_name string, expected_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)


def late_arrivals(transactions: DataFrame) -> DataFrame:
    """Delay bands between booking and arrival, per booking month."""
    delay = F.datediff(utc_date("received_at"), F.col("txn_date"))
    t = transactions.where(F.col("txn_date").isNotNull()).select(
        month_start("txn_date").alias("month"), delay.alias("d")
    )
    d = F.col("d")
    return t.groupBy("month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(d < 0).alias("ahead"),
        F.count_if(d.between(0, 30)).alias("on_time"),
        F.count_if(d.between(31, 365)).alias("late"),
        F.count_if(d > 365).alias("very_late"),
        F.max(d).cast("int").alias("max_delay_days"),
    )


def clean_name(c: str) -> F.Column:
    """NFC form, outer white space removed, inner runs collapsed; empty becomes null."""
    s = squash_blanks(nfc(F.col(c)))
    return F.when(s != "", s)


def clean_referral_source(c: str = "referral_source") -> F.Column:
    s = F.regexp_replace(F.lower(strip_ws(F.col(c))), r"\s+", "_")
    return F.when(s.isNull(), None).when(s.isin(*REFERRAL_SOURCES), s).otherwise("other")


def investor_dim(investors: DataFrame) -> DataFrame:
    """One cleaned row per investor id.

    Among differing cleaned rows the latest ``signup_date`` wins (null lowest),
    then the least remaining columns in feed order. A single aggregation keyed
    by investor id, partially combined before the shuffle.
    """
    cleaned = investors.select(
        "investor_id",
        clean_name("first_name").alias("first_name"),
        clean_name("last_name").alias("last_name"),
        F.upper(strip_ws("state")).alias("state"),
        "signup_date",
        clean_referral_source().alias("referral_source"),
        "referred_by_investor_id",
    )
    # Ascending order on this key puts the latest date first and null dates last.
    date_key = F.coalesce(-F.unix_date("signup_date"), F.lit(2**31 - 1))
    best = cleaned.groupBy("investor_id").agg(F.min(F.struct(
        date_key.alias("k"), "first_name", "last_name", "state", "signup_date",
        "referral_source", "referred_by_investor_id",
    )).alias("b"))
    return best.select(
        "investor_id", "b.first_name", "b.last_name", "b.state", "b.signup_date",
        "b.referral_source", "b.referred_by_investor_id",
    )


def dormant_investors(investors: DataFrame, transactions: DataFrame) -> DataFrame:
    """Listed investors with no transaction record at all."""
    active = transactions.where(F.col("investor_id").isNotNull()).select("investor_id").distinct()
    people = investors.groupBy("investor_id").agg(
        F.min("signup_date").alias("signup_date"), F.min("state").alias("state")
    )
    return people.join(active, "investor_id", "left_anti")


def funds_without_activity(funds: DataFrame, transactions: DataFrame, nav: DataFrame) -> DataFrame:
    """Listed funds with neither a transaction nor a NAV report."""
    used = transactions.select("fund_id").unionByName(nav.select("fund_id")).where(
        F.col("fund_id").isNotNull()
    ).distinct()
    listed = funds.groupBy("fund_id").agg(F.min("fund_name").alias("fund_name"), F.min("vintage_year").alias("vintage_year"))
    return listed.join(used, "fund_id", "left_anti")


def investor_duplicate_candidates(investors: DataFrame) -> DataFrame:
    """Pairs of investor ids with equal normalized first name, last name and state.

    A self-join on the normalized key; the join emits exactly the reported
    pairs (smaller id first) and no other row.
    """
    keyed = investors.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("state").isNotNull()
    ).select(
        "investor_id",
        fold_name("first_name").alias("first_name_norm"),
        fold_name("last_name").alias("last_name_norm"),
        F.upper(strip_ws("state")).alias("state_norm"),
    ).distinct()
    key = ["first_name_norm", "last_name_norm", "state_norm"]
    a = keyed.alias("a")
    b = keyed.select(F.col("investor_id").alias("other_investor_id"), *key).alias("b")
    pairs = a.join(b, key).where(F.col("investor_id") < F.col("other_investor_id"))
    return pairs.select("investor_id", "other_investor_id", *key)


def fund_name_collisions(funds: DataFrame) -> DataFrame:
    """Normalized fund names held by two or more fund ids."""
    named = funds.where(F.col("fund_name").isNotNull()).select(
        fold_name("fund_name").alias("name_norm"), "fund_id", "manager"
    )
    agg = named.groupBy("name_norm").agg(
        F.count_distinct("fund_id").alias("funds"),
        F.count_distinct("manager").alias("managers"),
    ).where(F.col("funds") >= 2)
    ids = named.join(agg.select("name_norm"), "name_norm", "left_semi").select("name_norm", "fund_id").distinct()
    lists = ids.groupBy("name_norm").agg(F.sort_array(F.collect_list("fund_id")).alias("fund_ids"))
    return agg.join(lists, "name_norm").select("name_norm", "funds", "fund_ids", "managers")


def outside_fund_life(transactions: DataFrame, funds: DataFrame, first_day, last_day) -> DataFrame:
    """Transactions dated before their fund's inception or outside the calendar.

    ``days_off`` counts from the nearest of the bounds that the date violates.
    """
    inception = funds.groupBy("fund_id").agg(F.min("inception_date").alias("inception_date"))
    t = lookup_join(transactions.where(F.col("txn_date").isNotNull()).select("transaction_id", "fund_id", "txn_date"),
                    inception, "fund_id", "left")
    d = F.col("txn_date")
    lo, hi = F.lit(first_day), F.lit(last_day)
    before = F.col("inception_date").isNotNull() & (d < F.col("inception_date"))
    reason = F.when(before, "before_inception").when((d < lo) | (d > hi), "outside_calendar")
    days = F.least(
        F.when(before, F.datediff("inception_date", d)),
        F.when(d < lo, F.datediff(lo, d)),
        F.when(d > hi, F.datediff(d, hi)),
    )
    return t.select("transaction_id", "fund_id", "txn_date", "inception_date", reason.alias("reason"),
                    days.cast("int").alias("days_off")).where(F.col("reason").isNotNull())


def monthly_active(transactions: DataFrame) -> DataFrame:
    """Exact distinct investors and funds per booking month, with first-time investors."""
    t = transactions.where(F.col("txn_date").isNotNull()).select(
        month_start("txn_date").alias("month"), "investor_id", "fund_id", "txn_date"
    )
    per_month = t.groupBy("month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("investor_id").alias("investors"),
        F.count_distinct("fund_id").alias("funds"),
    )
    first = t.where(F.col("investor_id").isNotNull()).groupBy("investor_id").agg(
        month_start(F.min("txn_date")).alias("month")
    ).groupBy("month").agg(F.count(F.lit(1)).alias("new_investors"))
    return per_month.join(first, "month", "left").select(
        "month", "records", "investors", "funds", F.coalesce("new_investors", F.lit(0)).cast("bigint").alias("new_investors")
    )
