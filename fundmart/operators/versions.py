"""Which version of a restated record counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tie-break order for restated transactions: the latest arrival wins, then the
# greatest of these columns in turn (nulls lowest, text by code point).
TRANSACTION_VERSION_ORDER = (
    "received_at", "source_file", "amount", "txn_type", "txn_date", "fund_id", "investor_id", "memo",
)


def newest(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], versions: Column) -> DataFrame:
    """Per key: the row that is greatest by ``order`` then the other columns, with ``versions``."""
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_best")
    agg = df.groupBy(*keys).agg(best, versions.cast("bigint").alias("versions"))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in columns if c not in keys], "versions").select(
        *columns, "versions"
    )


def current_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction id, its newest version, without the memo.

    The memo comes last in the tie-break order, so versions that differ in it
    alone agree in every column kept here, and long texts need not be shuffled.
    """
    order = [c for c in TRANSACTION_VERSION_ORDER if c != "memo"]
    best = F.max(F.struct(*order)).alias("_best")
    return transactions.groupBy("transaction_id").agg(best).select("transaction_id", "_best.*")
