"""Forecasts of each fund's capital calls and distributions, and how well they would have done.

Funds call their investors' commitments at a pace that depends mostly on their age. The
pace of every year of age is learnt from all funds that have lived through it: calls as
a share of what was still unfunded when the quarter began, distributions as a share of
what had been paid in. It is mixed with the fund's own recent average, which weighs more
the more quarters the fund has behind it. Calls are a share of the unfunded rest, so
they never exceed it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.columns import quarter_start
from fundmart.functions.joins import lookup_join
from fundmart.operators.positions import IS_CALL, IS_PAID_BACK, LAST_QUARTER
from fundmart.operators.series import running_series
from fundmart.operators.versions import current_transactions
from fundmart.schemas import CALENDAR_START, MONEY_SUM
from fundmart.session import shared_dir

QUARTERS_AHEAD = 4
# Funds older than this share one pace.
OLDEST_AGE = 15
# Quarters over which a fund's own average is taken, and the number that gives it half the weight.
OWN_QUARTERS = 6
HALF_TRUSTED_QUARTERS = 2
# Share of fund quarters that lie below and above the range around a forecast.
TAIL = 0.1

FLOWS = ("calls", "distributions")


def fund_quarters(transactions: DataFrame, commitments: DataFrame, funds: DataFrame, last: dt.date) -> DataFrame:
    """Per fund and quarter up to ``last``: its age in years, calls and distributions, and what each is a share of.

    ``calls_of`` is the capital unfunded and ``distributions_of`` the capital paid in when
    the quarter began; ``left`` and ``paid_in`` are both figures at its end.
    """
    flows = current_transactions(transactions).where(f"{IS_CALL} OR {IS_PAID_BACK}").select(
        "fund_id", F.col("txn_date").alias("day"), F.when(F.expr(IS_CALL), F.col("amount")).alias("calls"),
        F.when(F.expr(IS_PAID_BACK), F.col("amount")).alias("distributions"), F.when(F.expr(IS_CALL), F.col("amount")).alias("paid_in"))
    committed = commitments.select("fund_id", F.col("commitment_date").alias("day"), F.col("amount").alias("committed"))
    ledger = flows.unionByName(committed, allowMissingColumns=True).withColumn("opens", F.lit(True))
    quarters = running_series(ledger, ["fund_id"], "quarter", CALENDAR_START, last, totals=["committed", "paid_in"], amounts=FLOWS)

    born = funds.where("fund_id IS NOT NULL").groupBy("fund_id").agg(F.min("inception_date").alias("_born"))
    first = F.min("period").over(Window.partitionBy("fund_id"))
    age = F.floor(F.months_between("period", quarter_start(F.coalesce("_born", first))) / 12)
    aged = lookup_join(quarters, born, "fund_id").withColumn("age", F.greatest(F.least(age, F.lit(OLDEST_AGE)), F.lit(0)).cast("int"))
    left = F.greatest(F.col("committed") - F.col("paid_in"), F.lit(0)).cast("double")
    return aged.select(
        "fund_id", "period", "age", *[F.col(c).cast("double").alias(c) for c in FLOWS], left.alias("left"), F.col("paid_in").cast("double"),
        F.greatest(F.col("committed") - F.col("paid_in") + F.col("calls"), F.lit(0)).cast("double").alias("calls_of"),
        (F.col("paid_in") - F.col("calls")).cast("double").alias("distributions_of"))


def pacing(quarters: DataFrame) -> DataFrame:
    """Per year of age: the pace of calls and distributions over all funds, and the range of single fund quarters.

    The first quarter of the calendar is left out, as it holds all earlier flows too. A
    year that no fund has reached takes the pace of the one before it.
    """
    seen = quarters.where(F.col("period") > F.lit(CALENDAR_START))
    columns = []
    for flow in FLOWS:
        base = F.col(f"{flow}_of") > 0
        share = F.when(base, F.least(F.greatest(F.col(flow) / F.col(f"{flow}_of"), F.lit(0.0)), F.lit(1.0)))
        pace = F.sum(F.when(base, F.greatest(F.col(flow), F.lit(0.0)))) / F.sum(F.when(base, F.col(f"{flow}_of")))
        columns += [F.least(pace, F.lit(1.0)).alias(flow), *[
            F.percentile_approx(share, q).alias(f"{flow}_{name}") for name, q in (("low", TAIL), ("high", 1 - TAIL))]]
    known = {r["age"]: r for r in seen.groupBy("age").agg(*columns).collect()}  # at most one row per year of age
    names = [f"{flow}{end}" for flow in FLOWS for end in ("", "_low", "_high")]
    rows, last = [], dict.fromkeys(names, 0.0)
    for age in range(OLDEST_AGE + 1):
        if age in known:
            last = {n: last[n] if known[age][n] is None else known[age][n] for n in names}
        rows.append((age, *[float(last[n]) for n in names]))
    return quarters.sparkSession.createDataFrame(rows, "age int, " + ", ".join(f"`pace_{n}` double" for n in names))


def forecast(
    transactions: DataFrame, commitments: DataFrame, funds: DataFrame, last: dt.date = LAST_QUARTER, ahead: int = QUARTERS_AHEAD,
) -> DataFrame:
    """Expected calls and distributions per fund for the ``ahead`` quarters after the one that begins on ``last``.

    Nothing dated after that quarter is used. ``unfunded`` is what can still be called
    when the forecast quarter begins. The low and high figures bound what four out of
    five funds of that age did in a quarter. Funds without a dated call, distribution or
    commitment have no rows; funds with nothing unfunded are expected to call nothing.
    """
    shared_dir(funds.sparkSession)
    quarters = fund_quarters(transactions, commitments, funds, last).checkpoint()
    paces = F.broadcast(pacing(quarters))  # one row per year of age

    recent = quarters.where((F.col("period") > F.lit(CALENDAR_START)) & (F.col("period") > F.add_months(F.lit(last), -3 * OWN_QUARTERS)))
    own = recent.groupBy("fund_id").agg(
        (F.count(F.lit(1)) / (F.count(F.lit(1)) + HALF_TRUSTED_QUARTERS)).alias("trust"),
        *[F.greatest(F.avg(flow), F.lit(0.0)).alias(f"own_{flow}") for flow in FLOWS])

    now = quarters.where(F.col("period") == F.lit(last)).select("fund_id", "age", "left", "paid_in").join(own, "fund_id", "left")
    steps = now.select("*", F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("step"))
    steps = steps.withColumn("age", F.least(F.col("age") + F.floor(F.col("step") / 4).cast("int"), F.lit(OLDEST_AGE))).join(paces, "age")

    bases, trust = {"calls": F.col("left"), "distributions": F.col("paid_in")}, F.coalesce("trust", F.lit(0.0))

    def pace(flow: str) -> Column:
        own_share = F.when(bases[flow] > 0, F.coalesce(f"own_{flow}", F.lit(0.0)) / bases[flow]).otherwise(0.0)
        return F.least((1 - trust) * F.col(f"pace_{flow}") + trust * own_share, F.lit(1.0))

    earlier = Window.partitionBy("fund_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("unfunded", F.col("left") * F.coalesce(F.product(1 - pace("calls")).over(earlier), F.lit(1.0)))
    invested = F.greatest(F.col("paid_in") + F.col("left") - F.col("unfunded"), F.lit(0.0))
    whole = {"calls": F.col("unfunded"), "distributions": invested}

    def money(value: Column) -> Column:
        # Rounded down, so that the calls of all quarters together stay within the unfunded amount.
        return (F.floor(value * 100) / 100).cast(MONEY_SUM)

    figures = []
    for flow in FLOWS:
        middle = pace(flow)
        figures += [
            money(whole[flow] * middle).alias(flow),
            money(whole[flow] * F.least(F.col(f"pace_{flow}_low"), middle)).alias(f"{flow}_low"),
            money(whole[flow] * F.greatest(F.col(f"pace_{flow}_high"), middle)).alias(f"{flow}_high")]
    quarter_end = F.date_sub(F.add_months(F.lit(last), 3 * (F.col("step") + 1)), 1)
    return steps.select("fund_id", quarter_end.alias("quarter_end"), money(F.col("unfunded")).alias("unfunded"), *figures)


def backtest(transactions: DataFrame, commitments: DataFrame, funds: DataFrame, last: dt.date, ahead: int = QUARTERS_AHEAD) -> DataFrame:
    """Absolute errors of a forecast made after the quarter of ``last``, beside those of repeating the year before.

    One row per flow with the actual total, the total error of ``forecast`` and that of
    taking each quarter's figure from the same quarter one year earlier.
    """
    made = forecast(transactions, commitments, funds, last, ahead)
    until = dt.date(last.year + (last.month + 3 * ahead - 1) // 12, (last.month + 3 * ahead - 1) % 12 + 1, 1)
    actual = fund_quarters(transactions, commitments, funds, until).select("fund_id", "period", *FLOWS)
    before = actual.select("fund_id", F.add_months("period", 12).alias("period"), *[F.col(c).alias(f"{c}_before") for c in FLOWS])
    made = made.select("fund_id", quarter_start("quarter_end").alias("period"), *[F.col(c).cast("double").alias(f"{c}_made") for c in FLOWS])
    both = made.join(actual, ["fund_id", "period"], "left").join(before, ["fund_id", "period"], "left")

    def error(flow: str, kind: str) -> Column:
        return F.sum(F.abs(F.coalesce(f"{flow}_{kind}", F.lit(0.0)) - F.coalesce(flow, F.lit(0.0))))

    return both.agg(*[
        F.struct(F.lit(c).alias("flow"), F.sum(c).alias("actual"), error(c, "made").alias("error"), error(c, "before").alias("error_of_last_year")).alias(c)
        for c in FLOWS]).select(F.inline(F.array(*FLOWS)))
