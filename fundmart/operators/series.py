"""Dense series per key from dated ledger entries.

Entries are summed per key and period first, so a key that holds much of a ledger is
reduced in every task before the shuffle. Running totals are taken over the periods
that have entries, and only their result is expanded to the periods in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTHS_IN = {"month": 1, "quarter": 3}


def running_series(
    entries: DataFrame, keys: Sequence[str], unit: str, start: dt.date, last: dt.date,
    totals: Sequence[str] = (), amounts: Sequence[str] = (),
) -> DataFrame:
    """One row per key and period, without gaps, up to the period that begins on ``last``.

    ``entries`` has the keys, a date ``day``, a boolean ``opens`` and numbers. A key's
    series begins in the period of its first entry that ``opens`` one, or in the period
    of ``start`` if that is later; keys without such an entry have no rows. ``totals``
    are summed over all entries up to the end of the period, also those before the
    series begins; ``amounts`` over the entries of the period alone, where the period
    of ``start`` takes all earlier entries too. Each total also comes as it stood before the
    period, in column ``<total>_before``. Nulls count as nothing, and entries
    with a null key or day are left out. The period's first day is column ``period``.
    """
    months = MONTHS_IN[unit]
    dated = entries.where(" AND ".join(f"{c} IS NOT NULL" for c in (*keys, "day")))
    dated = dated.withColumn("period", F.greatest(F.trunc("day", unit), F.lit(start))).where(F.col("period") <= F.lit(last))
    numbers = [*totals, *amounts]
    sums = dated.groupBy(*keys, "period").agg(F.max("opens").alias("opens"), *[F.sum(c).alias(c) for c in numbers])

    by_key = Window.partitionBy(*keys)
    in_order = by_key.orderBy("period")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until_then = in_order.rowsBetween(Window.unboundedPreceding, -1)
    known = sums.select(
        *keys, "period",
        F.min(F.when(F.col("opens"), F.col("period"))).over(by_key).alias("_first"),
        F.lead("period").over(in_order).alias("_next"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals],
        *[F.coalesce(F.sum(c).over(until_then), F.lit(0)).alias(f"{c}_before") for c in totals],
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in amounts],
    )
    begins = F.greatest("period", "_first")
    ends = F.coalesce(F.add_months("_next", -months), F.lit(last))
    spans = known.where(F.col("_first").isNotNull() & (begins <= ends))
    every = F.explode(F.sequence(begins, ends, F.expr(f"INTERVAL {months} MONTH"))).alias("_period")
    rows = spans.select(*keys, "period", *numbers, *[f"{c}_before" for c in totals], every)
    is_first = F.col("_period") == F.col("period")
    return rows.select(
        *keys, F.col("_period").alias("period"), *totals,
        *[F.when(is_first, F.col(f"{c}_before")).otherwise(F.col(c)).alias(f"{c}_before") for c in totals],
        *[F.when(is_first, F.col(c)).otherwise(F.lit(0)).alias(c) for c in amounts],
    )
