"""Taking the personal data of investors out of stored tables, without touching amounts or referral chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join

# Raw table -> its columns that say something about a person. Ids stay, so every join and total stays.
PERSONAL_COLUMNS = {
    "raw_investors": ("first_name", "last_name", "state", "signup_date", "referral_source"),
    "raw_transactions": ("memo",),
}


def without_personal_data(rows: DataFrame, investors: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` set to null where ``investor_id`` is one of ``investors``.

    ``investors`` has distinct ids. Every row stays; rows without an investor are unchanged.
    """
    marked = lookup_join(rows, investors.select("investor_id", F.lit(True).alias("_erased")), "investor_id")
    return marked.select(*[
        F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns
    ])


def holds_any(columns: tuple[str, ...]) -> Column:
    """Whether a row has a value in any of ``columns``."""
    return reduce(Column.__or__, [F.col(c).isNotNull() for c in columns])
