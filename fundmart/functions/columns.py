"""Column expressions shared by the marts, reports and checks.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.schemas import INFLOW_TYPES, MONEY, OUTFLOW_TYPES


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hexadecimal MD5 of the value's decimal text; null stays null."""
    return F.md5(col_(c).cast("string"))


def signed_amount(
    kind: str | Column,
    amount: str | Column,
    outflows: Iterable[str] = OUTFLOW_TYPES,
    inflows: Iterable[str] = INFLOW_TYPES,
) -> Column:
    """Cash flow from the investor's view.

    ``-amount`` for an outflow type, ``amount`` for an inflow type and 0 for
    any other or null type. Matching is exact: case and blanks matter. A null
    amount stays null for the signed types. The result keeps the amount's type.
    """
    kind, amount = col_(kind), col_(amount)
    zero = F.lit(0).cast(MONEY)
    return (
        F.when(kind.isin(*outflows), -amount)
        .when(kind.isin(*inflows), amount)
        .otherwise(zero)
        .cast(MONEY)
    )


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col_(c), "month")


def quarter_start(c: str | Column) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(col_(c), "quarter")


def is_month_start(c: str | Column) -> Column:
    return F.dayofmonth(col_(c)) == 1


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def usable_nav(value: str | Column) -> Column:
    """A NAV per unit that is a number above zero: not null, not NaN."""
    v = col_(value)
    return v.isNotNull() & ~F.isnan(v) & (v > 0)


def sum_if(cond: Column, value: str | Column, zero_when_empty: bool = True) -> Column:
    """Exact sum of ``value`` over rows where ``cond`` holds; nulls ignored.

    With ``zero_when_empty`` a sum over no values is 0.00 instead of null.
    """
    s = F.sum(F.when(cond, col_(value)))
    return F.coalesce(s, F.lit(0).cast("decimal(28,2)")) if zero_when_empty else s


def money_sum(value: str | Column, zero_when_empty: bool = False) -> Column:
    """Exact decimal sum; optionally 0.00 instead of null over no values."""
    s = F.sum(col_(value))
    return F.coalesce(s, F.lit(0).cast("decimal(28,2)")) if zero_when_empty else s


def squash_blanks(c: str | Column) -> Column:
    """Trim outer white space and collapse inner runs of white space to one blank."""
    return F.regexp_replace(F.regexp_replace(col_(c), r"\s+", " "), r"^ | $", "")


@F.pandas_udf(T.StringType())
def _nfkd(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKD", v))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(c: str | Column) -> Column:
    """Unicode NFC form of a string (Arrow-batched; Spark has no built-in)."""
    return _nfc(col_(c))


def fold_name(c: str | Column) -> Column:
    """Name key that ignores case, accents and blanks.

    NFKD decomposition, combining marks dropped, white space squashed,
    lower-cased.
    """
    stripped = F.regexp_replace(_nfkd(col_(c)), r"\p{M}+", "")
    return F.lower(squash_blanks(stripped))
