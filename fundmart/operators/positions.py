"""What investors have committed, paid in, got back and still hold, period by period.

The operators take the transaction feed, the unit and commitment registers and the
resolved NAV history (``nav.nav_current``). Restated transactions count once, by their
newest version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.columns import month_start, quarter_start, usable_nav
from fundmart.functions.joins import lookup_join
from fundmart.operators.irr import irr_by_group
from fundmart.operators.nav import nav_at_quarter_ends
from fundmart.operators.series import running_series
from fundmart.operators.versions import current_transactions
from fundmart.schemas import CALENDAR_LAST_DAY, CALENDAR_START, INFLOW_TYPES, MONEY_SUM, UNITS_SUM
from fundmart.session import shared_dir

LAST_MONTH = CALENDAR_LAST_DAY.replace(day=1)
LAST_QUARTER = dt.date(CALENDAR_LAST_DAY.year, (CALENDAR_LAST_DAY.month - 1) // 3 * 3 + 1, 1)
QUARTER_BEFORE_START = dt.date(CALENDAR_START.year - 1, 10, 1)

HURDLE_RATE = 0.08
CARRY_SHARE = 0.20

IS_CALL = "txn_type = 'capital_call'"
IS_PAID_BACK = f"txn_type IN {INFLOW_TYPES}"


def _quarter_end(quarter: str) -> Column:
    return F.date_sub(F.add_months(quarter, 3), 1)


def _ratio(part: Column, whole: str) -> Column:
    """``part / whole`` as a double, null when ``whole`` is 0."""
    return F.when(F.col(whole) != 0, part.cast("double") / F.col(whole).cast("double"))


def _value(units: str, price: str) -> Column:
    """Units times price: 0 for no units, null for units without a price."""
    return F.when(F.col(units) == 0, F.lit(0.0)).otherwise(F.col(units).cast("double") * F.col(price))


def unfunded_commitments(commitments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per investor, fund and month: capital committed and called to date, and the unfunded rest.

    Both ledgers are merged into one and summed per month before a running total turns
    them into balances. Releases are negative commitments. Calls made before the first
    commitment count from the first month on; investors and funds without a dated
    commitment have no rows.
    """
    pair = ["investor_id", "fund_id"]
    committed = commitments.select(*pair, F.col("commitment_date").alias("day"), F.lit(True).alias("opens"), F.col("amount").alias("committed"))
    called = current_transactions(transactions).where(IS_CALL).select(
        *pair, F.col("txn_date").alias("day"), F.lit(False).alias("opens"), F.col("amount").alias("called"))
    ledger = committed.unionByName(called, allowMissingColumns=True)
    months = running_series(ledger, pair, "month", CALENDAR_START, LAST_MONTH, totals=["committed", "called"])
    return months.select(
        *pair, F.col("period").alias("month"), F.col("committed").cast(MONEY_SUM), F.col("called").cast(MONEY_SUM),
        (F.col("committed") - F.col("called")).cast(MONEY_SUM).alias("unfunded"),
        _ratio(F.col("called"), "committed").alias("called_ratio"),
    )


def fund_values(transactions: DataFrame, units: DataFrame, nav_current: DataFrame) -> DataFrame:
    """Per fund and quarter: capital paid in and given back to date, and the value of the units outstanding.

    ``tvpi`` is what investors got back and still hold over what they paid in, ``dpi``
    what they got back alone. A fund's rows begin with its first dated transaction.
    """
    flows = current_transactions(transactions).select(
        "fund_id", F.col("txn_date").alias("day"), F.lit(True).alias("opens"),
        F.when(F.expr(IS_CALL), F.col("amount")).alias("paid_in"), F.when(F.expr(IS_PAID_BACK), F.col("amount")).alias("distributed"))
    held = units.select("fund_id", F.col("effective_date").alias("day"), F.lit(False).alias("opens"), "units")
    ledger = flows.unionByName(held, allowMissingColumns=True)
    quarters = running_series(ledger, ["fund_id"], "quarter", CALENDAR_START, LAST_QUARTER, totals=["paid_in", "distributed", "units"])
    prices = nav_at_quarter_ends(nav_current, CALENDAR_START, LAST_QUARTER).withColumnRenamed("quarter", "period")
    valued = quarters.join(prices, ["fund_id", "period"], "left").withColumn("residual_value", _value("units", "nav_per_unit"))
    return valued.select(
        "fund_id", _quarter_end("period").alias("quarter_end"), F.col("paid_in").cast(MONEY_SUM),
        F.col("distributed").cast(MONEY_SUM), F.col("units").cast(UNITS_SUM), "nav_per_unit", "residual_value",
        _ratio(F.col("distributed"), "paid_in").alias("dpi"),
        _ratio(F.col("distributed").cast("double") + F.col("residual_value"), "paid_in").alias("tvpi"),
    )


def units_due(calls: DataFrame, navs: DataFrame) -> DataFrame:
    """Units that each capital call buys at its fund's NAV of the month it is booked in.

    ``calls`` and ``navs`` are current tables, one row per transaction and per fund and
    month. A call without a usable NAV, fund or date keeps its row with null units and
    price; ``priced_at`` is when the later of the two records arrived.
    """
    prices = navs.where(usable_nav("nav_per_unit")).select("fund_id", F.col("as_of_month").alias("_month"), "nav_per_unit", "reported_at")
    priced = lookup_join(calls.withColumn("_month", month_start("txn_date")), prices, ["fund_id", "_month"], materialize=True)
    return priced.select(
        "transaction_id", "investor_id", "fund_id", "amount", "nav_per_unit",
        (F.col("amount").cast("double") / F.col("nav_per_unit")).alias("units"),
        F.when(F.col("nav_per_unit").isNotNull(), F.greatest("received_at", "reported_at")).alias("priced_at"))


def capital_accounts(units: DataFrame, transactions: DataFrame, nav_current: DataFrame) -> DataFrame:
    """Per investor, fund and quarter: how the value held moved from its opening to its closing figure.

    The gain is what neither contributions nor distributions explain. The series is
    built from one quarter before the calendar, so that the first quarter opens with
    the value of units held from earlier on.
    """
    pair = ["investor_id", "fund_id"]
    held = units.select(*pair, F.col("effective_date").alias("day"), F.lit(True).alias("opens"), "units")
    flows = current_transactions(transactions).where(f"{IS_CALL} OR {IS_PAID_BACK}").select(
        *pair, F.col("txn_date").alias("day"), F.lit(False).alias("opens"),
        F.when(F.expr(IS_CALL), F.col("amount")).alias("contributed"), F.when(F.expr(IS_PAID_BACK), F.col("amount")).alias("distributed"))
    ledger = held.unionByName(flows, allowMissingColumns=True)
    quarters = running_series(
        ledger, pair, "quarter", QUARTER_BEFORE_START, LAST_QUARTER, totals=["units"], amounts=["contributed", "distributed"])

    prices = nav_at_quarter_ends(nav_current, QUARTER_BEFORE_START, LAST_QUARTER).withColumnRenamed("quarter", "period")
    price_before = F.lag("nav_per_unit").over(Window.partitionBy("fund_id").orderBy("period"))
    prices = prices.withColumn("_price_before", price_before)
    valued = lookup_join(quarters.where(F.col("period") >= F.lit(CALENDAR_START)), prices, ["fund_id", "period"], materialize=True)
    valued = valued.select(
        "*", _value("units_before", "_price_before").alias("opening_value"), _value("units", "nav_per_unit").alias("closing_value"))
    gain = F.col("closing_value") - F.col("opening_value") - F.col("contributed").cast("double") + F.col("distributed").cast("double")
    return valued.select(
        *pair, _quarter_end("period").alias("quarter_end"), F.col("units").cast(UNITS_SUM), "nav_per_unit", "opening_value",
        F.col("contributed").cast(MONEY_SUM), F.col("distributed").cast(MONEY_SUM), gain.alias("gain"), "closing_value",
    )


def accrued_carry(transactions: DataFrame, values: DataFrame, hurdle: float = HURDLE_RATE, share: float = CARRY_SHARE) -> DataFrame:
    """Carried interest that each fund's manager has earned at every quarter end, and what is left to investors.

    ``values`` is the result of ``fund_values``. Investors first get their capital back
    with ``hurdle`` a year; the manager then takes everything above until that makes up
    ``share`` of the profit, and that share from there on. Each flow is discounted to the
    calendar's first day and summed like any other amount, so the value of all flows at
    a quarter end is one multiplication.
    """
    growth = 1 + hurdle

    def years_after_start(day: str) -> Column:
        return F.datediff(F.col(day), F.lit(CALENDAR_START)) / F.lit(365.0)

    amount = F.col("amount").cast("double")
    flows = current_transactions(transactions).where(f"{IS_CALL} OR {IS_PAID_BACK}").select(
        "fund_id", F.col("txn_date").alias("day"), F.lit(True).alias("opens"),
        (F.when(F.expr(IS_CALL), amount).otherwise(-amount) * F.pow(F.lit(growth), -years_after_start("txn_date"))).alias("needed"))
    needed = running_series(flows, ["fund_id"], "quarter", CALENDAR_START, LAST_QUARTER, totals=["needed"])
    needed = needed.select("fund_id", _quarter_end("period").alias("quarter_end"), "needed")
    rows = values.join(needed, ["fund_id", "quarter_end"], "left").select(
        "fund_id", "quarter_end", "residual_value",
        (F.coalesce("needed", F.lit(0.0)) * F.pow(F.lit(growth), years_after_start("quarter_end"))).alias("hurdle_value"),
        (F.col("distributed").cast("double") + F.col("residual_value") - F.col("paid_in").cast("double")).alias("profit"),
    )
    earned = F.greatest(F.least(F.col("residual_value") - F.col("hurdle_value"), share * F.col("profit")), F.lit(0.0))
    rows = rows.withColumn("accrued_carry", F.when(F.col("residual_value").isNotNull(), earned))
    return rows.withColumn("net_value", F.col("residual_value") - F.col("accrued_carry"))


# Horizon -> the day on which it starts; None starts before all transactions.
HORIZONS = {
    "1y": CALENDAR_LAST_DAY.replace(year=CALENDAR_LAST_DAY.year - 1),
    "3y": CALENDAR_LAST_DAY.replace(year=CALENDAR_LAST_DAY.year - 3),
    "inception": None,
}


def pooled_horizon_returns(transactions: DataFrame, values: DataFrame, funds: DataFrame) -> DataFrame:
    """Pooled internal rate of return per asset class over several horizons that end with the calendar.

    ``values`` is the result of ``fund_values``. The value held at the start counts as
    paid in then, the value held at the end as paid out. Funds without a value at either
    date stay out of that horizon. Flows are summed per fund and day before they are
    copied to the horizons and asset classes that they count in.
    """
    ends = F.lit(CALENDAR_LAST_DAY)

    def held_on(day: dt.date) -> Column:
        """The value on that day inside a struct, so that a value of null differs from no row."""
        return F.max(F.when(F.col("quarter_end") == F.lit(day), F.struct("residual_value")))

    held = values.groupBy("fund_id").agg(held_on(CALENDAR_LAST_DAY).alias("end"), *[
        (held_on(day) if day else F.lit(None).cast("struct<residual_value: double>")).alias(name) for name, day in HORIZONS.items()])
    horizons = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("horizon"), F.lit(day).cast("date").alias("start"),
            F.when(F.col(name).isNull(), F.lit(0.0)).otherwise(F.col(name)["residual_value"]).alias("opening_value"))
        for name, day in HORIZONS.items()])).alias("h")
    pooled = held.select("fund_id", F.col("end.residual_value").alias("closing_value"), horizons).select(
        "fund_id", "closing_value", "h.*").where("opening_value IS NOT NULL AND closing_value IS NOT NULL")
    classes = funds.select("fund_id", F.lower(F.trim("asset_class")).alias("asset_class")).distinct()
    shared_dir(funds.sparkSession)
    pooled = pooled.join(classes, "fund_id").checkpoint()

    daily = current_transactions(transactions).where(f"{IS_CALL} OR {IS_PAID_BACK}").where(F.col("txn_date") <= ends).groupBy(
        "fund_id", F.col("txn_date").alias("day")).agg(
        F.sum(F.when(F.expr(IS_CALL), F.col("amount"))).alias("contributed"), F.sum(F.when(F.expr(IS_PAID_BACK), F.col("amount"))).alias("distributed"))
    counted = lookup_join(daily, pooled.select("fund_id", "asset_class", "horizon", "start"), "fund_id", "inner")
    group = ["asset_class", "horizon"]
    counted = counted.where(F.col("start").isNull() | (F.col("day") > F.col("start"))).groupBy(*group, "day").agg(
        F.sum("contributed").alias("contributed"), F.sum("distributed").alias("distributed")).checkpoint()

    rows = pooled.select(*group, "start", "opening_value", "closing_value", F.lit(1).alias("funds")).unionByName(
        counted.select(*group, "day", "contributed", "distributed"), allowMissingColumns=True)
    sums = rows.groupBy(*group).agg(
        F.coalesce(F.sum("funds"), F.lit(0)).cast("bigint").alias("funds"), F.sum("opening_value").alias("opening_value"),
        F.coalesce(F.sum("contributed"), F.lit(0)).cast(MONEY_SUM).alias("contributed"),
        F.coalesce(F.sum("distributed"), F.lit(0)).cast(MONEY_SUM).alias("distributed"),
        F.sum("closing_value").alias("closing_value"))

    # A null asset class is a group of its own, so the rate's key is a text that is never null.
    key = F.to_json(F.struct(*group), {"ignoreNullFields": "false"})
    value = F.coalesce("distributed", F.lit(0)) - F.coalesce("contributed", F.lit(0))
    flows = counted.select(key.alias("pool"), "day", value.cast("double").alias("flow")).unionByName(
        pooled.where(F.col("start").isNotNull()).select(key.alias("pool"), F.col("start").alias("day"), (-F.col("opening_value")).alias("flow"))
    ).unionByName(pooled.select(key.alias("pool"), ends.alias("day"), F.col("closing_value").alias("flow")))
    rates = irr_by_group(flows, "pool", "day", "flow").select("pool", "irr")
    return sums.withColumn("pool", key).join(rates, "pool", "left").select(
        *group, "funds", "opening_value", "contributed", "distributed", "closing_value", "irr")
