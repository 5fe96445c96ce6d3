"""Join helpers that broadcast a side only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.session import shared_dir

# Largest number of rows a lookup side may have to be broadcast. A dimension
# row here is a key and a few short strings, so this bounds the broadcast to
# a few tens of megabytes per executor.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Counts at most ``limit + 1`` rows, so the check stays cheap on a large side.
    """
    return df.limit(limit + 1).count() <= limit


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
    materialize: bool = False,
) -> DataFrame:
    """Join ``left`` to a lookup table, broadcasting the lookup when it is small.

    Beyond ``limit`` rows the join is left to the planner: a shuffled
    sort-merge join whose skewed partitions adaptive execution splits.

    With ``materialize`` the lookup is first written once with
    ``checkpoint()`` into the session's shared checkpoint folder. Use it when
    the lookup is itself an aggregation over a large input: the size check
    and the join then both read the written rows instead of running the
    aggregation twice, and the join's lineage starts there.
    """
    if materialize:
        shared_dir(lookup.sparkSession)
        lookup = lookup.checkpoint(eager=True)
    side = F.broadcast(lookup) if fits_broadcast(lookup, limit) else lookup
    return left.join(side, on, how)
