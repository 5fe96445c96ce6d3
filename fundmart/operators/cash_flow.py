"""Reports over the cash-flow fact: totals by fund, month, investor, state,
asset class, manager and quarter, top-k rankings and cumulative J-curves.

All are declarative aggregations and windows. Grouped sums aggregate partially
on the map side before any shuffle, so a fund holding a large share of the
records costs no more than any other key. Windows run only after the data is
reduced to one row per fund and month (or investor and fund), whose groups
are bounded by the calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.columns import money_sum, month_start, quarter_start, sum_if
from fundmart.functions.joins import lookup_join
from fundmart.functions.text import strip_ws
from fundmart.schemas import CALENDAR_END, CALENDAR_LAST_DAY, CALENDAR_START, INFLOW_TYPES, OUTFLOW_TYPES



def _zero():
    return F.lit(0).cast("decimal(28,2)")


def _ratio(num, den):
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _is(kind: str):
    return F.col("txn_type") == F.lit(kind)


def by_fund(fact: DataFrame) -> DataFrame:
    """Rows and net cash flow per fund key; orphans form the null key's row."""
    return fact.groupBy("fund_key").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("cash_flow").alias("net_cash_flow"),
    )


def by_month(fact: DataFrame) -> DataFrame:
    """Rows, inflows, outflows and net cash flow per month of the transaction date."""
    cf = F.col("cash_flow")
    return fact.groupBy(month_start("txn_date").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_if(cf > 0, cf).alias("inflows"),
        sum_if(cf < 0, cf).alias("outflows"),
        F.sum(cf).alias("net_cash_flow"),
    )


def fund_summary(fact: DataFrame) -> DataFrame:
    """Paid-in capital, fees, distributions, net cash flow and DPI per fund key."""
    agg = fact.where(F.col("fund_key").isNotNull()).groupBy("fund_key").agg(
        sum_if(_is("capital_call"), "amount").alias("paid_in"),
        sum_if(_is("fee"), "amount").alias("fees"),
        sum_if(F.col("txn_type").isin(*INFLOW_TYPES), "amount").alias("distributed"),
        money_sum("cash_flow", zero_when_empty=True).alias("net_cash_flow"),
    )
    return agg.withColumn("dpi", _ratio(F.col("distributed"), F.col("paid_in")))


def vintage_dpi_quartiles(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fund's DPI ranked among the funds of its vintage year, with its quartile (1 is the top).

    Funds with positive paid-in capital and a known vintage take part; a fund
    listed with several vintages takes the smallest. Ties share a rank, and
    the quartile is ``1 + floor(4 * (rank - 1) / funds_in_vintage)``. The
    ranking window runs on one row per fund (the fund-level aggregate), so
    its size follows the fund dimension, never the transaction volume.
    """
    summary = fund_summary(fact).where(F.col("paid_in") > 0)
    vintages = dim.where(F.col("fund_key").isNotNull() & F.col("vintage_year").isNotNull()).groupBy("fund_key").agg(
        F.min("vintage_year").alias("vintage_year")
    )
    funds = lookup_join(summary, vintages, "fund_key", "inner")
    by_vintage = Window.partitionBy("vintage_year")
    rank = F.rank().over(by_vintage.orderBy(F.col("dpi").desc()))
    ranked = funds.select(
        "fund_key", "vintage_year", "paid_in", "distributed", "dpi",
        rank.cast("int").alias("rank"), F.count(F.lit(1)).over(by_vintage).alias("funds_in_vintage"),
    )
    quartile = (F.lit(1) + F.floor(F.lit(4) * (F.col("rank") - 1) / F.col("funds_in_vintage"))).cast("int")
    return ranked.withColumn("quartile", quartile)


def investor_positions(fact: DataFrame) -> DataFrame:
    """Each investor's called and returned amounts, net flow and activity dates per fund."""
    return fact.groupBy("investor_id", "fund_key").agg(
        sum_if(F.col("txn_type").isin(*OUTFLOW_TYPES), "amount").alias("called"),
        sum_if(F.col("txn_type").isin(*INFLOW_TYPES), "amount").alias("returned"),
        money_sum("cash_flow", zero_when_empty=True).alias("net_cash_flow"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("transactions"),
    )


def investor_home_state(investors: DataFrame) -> DataFrame:
    """One normalised state per investor id: the least trimmed, upper-cased state."""
    return investors.groupBy("investor_id").agg(F.min(F.upper(strip_ws("state"))).alias("state"))


def state_flows(fact: DataFrame, investors: DataFrame) -> DataFrame:
    """Investors, transactions and net cash flow per investor home state.

    Records are summed per investor before the lookup, so a very active investor is one row in the join.
    """
    states = investor_home_state(investors).where(F.col("investor_id").isNotNull())
    per_investor = fact.groupBy("investor_id").agg(F.count(F.lit(1)).alias("transactions"), F.sum("cash_flow").alias("cash_flow"))
    return lookup_join(per_investor, states, "investor_id", "left").groupBy("state").agg(
        F.count("investor_id").alias("investors"),
        F.sum("transactions").alias("transactions"),
        F.sum("cash_flow").cast("decimal(28,2)").alias("net_cash_flow"),
    )


def fund_pairs(transactions: DataFrame, funds: DataFrame, fund_columns: list[str]) -> DataFrame:
    """Each transaction paired with each fund row of its fund id (inner join)."""
    side = funds.select("fund_id", *fund_columns).where(F.col("fund_id").isNotNull())
    return lookup_join(transactions, side, "fund_id", "inner")


def asset_class_vintage_rollup(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Net cash flow and paid-in capital by asset class and vintage, with subtotals and a total."""
    from fundmart.functions.columns import signed_amount

    pairs = fund_pairs(transactions, funds, ["asset_class", "vintage_year"]).select(
        F.lower(strip_ws("asset_class")).alias("asset_class"),
        "vintage_year", "txn_type", "amount",
        signed_amount("txn_type", "amount").alias("cash_flow"),
    )
    out = pairs.rollup("asset_class", "vintage_year").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("transactions"),
        sum_if(_is("capital_call"), "amount").alias("paid_in"),
        money_sum("cash_flow", zero_when_empty=True).alias("net_cash_flow"),
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "asset_class").otherwise("total")
    return out.select(level.alias("level"), "asset_class", "vintage_year", "transactions", "paid_in", "net_cash_flow")


def top_managers_by_paid_in(transactions: DataFrame, funds: DataFrame, k: int = 10) -> DataFrame:
    """Managers ranked by paid-in capital across their funds; ranks 1..k, ties kept."""
    managed = funds.select(F.lower(strip_ws("manager")).alias("manager"), "fund_id").where(F.col("manager").isNotNull())
    funds_per_manager = managed.groupBy("manager").agg(F.count_distinct("fund_id").alias("funds"))
    calls = transactions.where(_is("capital_call") & F.col("amount").isNotNull()).select("fund_id", "amount")
    paid = fund_pairs(calls, managed, ["manager"]).groupBy("manager").agg(F.sum("amount").alias("paid_in"))
    scored = funds_per_manager.join(paid, "manager", "left").select(
        "manager", F.coalesce("paid_in", _zero()).alias("paid_in"), "funds"
    )
    return top_k_with_ties(scored, "paid_in", k)


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows with a larger ``value``) is at most ``k``.

    The k-th largest value is found with a bounded ``orderBy().limit()``
    (each task keeps its local top k) and returned to the driver as one
    scalar. Only rows at or above it are ranked, so the final single-group
    window sees at most k rows plus ties, never the whole input.
    """
    kth = df.where(F.col(value).isNotNull()).select(value).orderBy(F.col(value).desc()).limit(k).agg(
        F.min(value).alias("kth"), F.count(F.lit(1)).alias("n")
    ).first()
    kept = df if kth["n"] < k else df.where(F.col(value) >= F.lit(kth["kth"]))
    ranked = kept.withColumn("rank", F.rank().over(Window.orderBy(F.col(value).desc())).cast("int"))
    return ranked.where(F.col("rank") <= k)


def investor_paid_in(fact: DataFrame) -> DataFrame:
    """Paid-in capital per (fund key, investor), over non-null capital-call amounts."""
    return (
        fact.where(
            F.col("fund_key").isNotNull() & F.col("investor_id").isNotNull()
            & _is("capital_call") & F.col("amount").isNotNull()
        )
        .groupBy("fund_key", "investor_id")
        .agg(F.sum("amount").alias("paid_in"))
    )


def top_investors_per_fund(fact: DataFrame, k: int = 5) -> DataFrame:
    """Each fund's k largest investors by paid-in capital, ranked with ties, with their share.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so a fund with millions of investors sends only its local top k.
    """
    paid = investor_paid_in(fact)
    totals = paid.groupBy("fund_key").agg(F.sum("paid_in").alias("_total"))
    w = Window.partitionBy("fund_key").orderBy(F.col("paid_in").desc())
    top = paid.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(totals, "fund_key").select(
        "fund_key", "investor_id", "paid_in", "rank", _ratio(F.col("paid_in"), F.col("_total")).alias("share")
    )


def fund_concentration(fact: DataFrame) -> DataFrame:
    """Per fund: investors with paid-in capital, the largest one and its share."""
    paid = investor_paid_in(fact)
    # Largest paid_in first, then the smallest investor id: max over (paid_in, -id).
    agg = paid.groupBy("fund_key").agg(
        F.count(F.lit(1)).alias("investors"),
        F.sum("paid_in").alias("_total"),
        F.max(F.struct(F.col("paid_in"), (-F.col("investor_id")).alias("neg_id"))).alias("_top"),
    )
    return agg.select(
        "fund_key", "investors",
        (-F.col("_top.neg_id")).alias("top_investor_id"),
        F.col("_top.paid_in").alias("top_paid_in"),
        _ratio(F.col("_top.paid_in"), F.col("_total")).alias("top_share"),
    )


def _calendar_rows(fact: DataFrame) -> DataFrame:
    return fact.where(
        F.col("fund_key").isNotNull()
        & F.col("txn_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_LAST_DAY))
    )


def _last_calendar_month() -> _dt.date:
    y, m = CALENDAR_END.year, CALENDAR_END.month - 1
    return _dt.date(y - 1, 12, 1) if m == 0 else _dt.date(y, m, 1)


def cumulative_net(fact: DataFrame) -> DataFrame:
    """Each fund's monthly and cumulative net cash flow, every month from its first to the calendar end."""
    kept = _calendar_rows(fact)
    monthly = kept.groupBy("fund_key", month_start("txn_date").alias("month")).agg(
        money_sum("cash_flow", zero_when_empty=True).alias("monthly_net")
    )
    first = monthly.groupBy("fund_key").agg(F.min("month").alias("_first"))
    grid = first.select(
        "fund_key",
        F.explode(F.sequence("_first", F.lit(_last_calendar_month()), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    series = grid.join(monthly, ["fund_key", "month"], "left").select(
        "fund_key", "month", F.coalesce("monthly_net", _zero()).alias("monthly_net")
    )
    w = Window.partitionBy("fund_key").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("cumulative_net", F.sum("monthly_net").over(w).cast("decimal(28,2)"))


def rolling_net_12m(fact: DataFrame) -> DataFrame:
    """Each fund's trailing twelve-month net cash flow at every calendar month."""
    kept = _calendar_rows(fact).where(F.col("cash_flow").isNotNull())
    monthly = kept.groupBy("fund_key", month_start("txn_date").alias("month")).agg(
        F.sum("cash_flow").alias("month_net")
    )
    fund_keys = monthly.select("fund_key").distinct()
    grid = fund_keys.select(
        "fund_key",
        F.explode(F.sequence(F.lit(CALENDAR_START), F.lit(_last_calendar_month()), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    series = grid.join(monthly, ["fund_key", "month"], "left").select(
        "fund_key", "month",
        F.coalesce("month_net", _zero()).alias("month_net"),
        F.col("month_net").isNotNull().cast("int").alias("_active"),
    )
    w = Window.partitionBy("fund_key").orderBy("month").rowsBetween(-11, Window.currentRow)
    return series.select(
        "fund_key", "month", "month_net",
        F.sum("month_net").over(w).cast("decimal(38,2)").alias("trailing_12m"),
        F.sum("_active").over(w).cast("int").alias("active_months"),
    )


def quarterly_statement(fact: DataFrame) -> DataFrame:
    """Capital account per investor, fund key and quarter, with a running balance."""
    kept = fact.where(F.col("investor_id").isNotNull() & F.col("fund_key").isNotNull() & F.col("txn_date").isNotNull())
    q = kept.groupBy("investor_id", "fund_key", quarter_start("txn_date").alias("quarter_start")).agg(
        sum_if(_is("capital_call"), "amount").alias("contributed"),
        sum_if(_is("fee"), "amount").alias("fees"),
        sum_if(F.col("txn_type").isin(*INFLOW_TYPES), "amount").alias("distributed"),
        money_sum("cash_flow", zero_when_empty=True).alias("net"),
    )
    w = Window.partitionBy("investor_id", "fund_key").orderBy("quarter_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return q.withColumn("balance", F.sum("net").over(w).cast("decimal(38,2)"))


def manager_asset_class_cube(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Paid-in capital and net cash flow for every manager / asset class / year combination."""
    attrs = dim.select("fund_key", "manager", "asset_class").where(F.col("fund_key").isNotNull())
    joined = lookup_join(fact.where(F.col("fund_key").isNotNull()), attrs, "fund_key", "inner")
    rows = joined.select("manager", "asset_class", F.year("txn_date").alias("year"), "txn_type", "amount", "cash_flow")
    return rows.cube("manager", "asset_class", "year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        sum_if(_is("capital_call"), "amount").alias("paid_in"),
        money_sum("cash_flow", zero_when_empty=True).alias("net"),
        F.count(F.lit(1)).alias("rows"),
    )


def signup_cohorts(investors: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per signup month: investors, how many transacted, and their paid-in capital."""
    people = investors.groupBy("investor_id").agg(F.min("signup_date").alias("signup_date"))
    activity = transactions.where(F.col("investor_id").isNotNull()).groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("_records"),
        F.sum(F.when(_is("capital_call"), F.col("amount"))).alias("_paid"),
    )
    joined = people.join(activity, "investor_id", "left")
    return joined.groupBy(month_start("signup_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("investors"),
        F.count_if(F.col("_records") > 0).alias("active"),
        F.coalesce(F.sum("_paid"), _zero()).cast("decimal(28,2)").alias("paid_in"),
    )


def reconcile_by_month(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Source and fact row counts and amount totals per month, side by side, in one shuffle."""
    src = source.select(
        month_start("txn_date").alias("month"), F.lit(1).alias("_s"), F.lit(0).alias("_t"),
        F.col("amount").alias("_sa"), F.lit(None).cast("decimal(18,2)").alias("_ta"),
    )
    tgt = fact.select(
        month_start("txn_date").alias("month"), F.lit(0).alias("_s"), F.lit(1).alias("_t"),
        F.lit(None).cast("decimal(18,2)").alias("_sa"), F.col("amount").alias("_ta"),
    )
    agg = src.unionByName(tgt).groupBy("month").agg(
        F.sum("_s").cast("bigint").alias("source_rows"),
        F.sum("_t").cast("bigint").alias("target_rows"),
        F.sum("_sa").alias("source_amount"),
        F.sum("_ta").alias("target_amount"),
    )
    passed = (F.col("source_rows") == F.col("target_rows")) & F.col("source_amount").eqNullSafe(F.col("target_amount"))
    return agg.withColumn("passed", passed)
