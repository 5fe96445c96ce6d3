"""Graph walks over the feeds: referral chains (roots, cycles, downlines) and
co-investment components.

The referral links form a functional graph (each investor has at most one
referrer). Roots and downlines are found by pointer doubling, so a chain of length L
needs only log2(L) join rounds. Co-investment groups are connected components of
the investor-fund graph. Every round cuts its lineage with ``checkpoint()`` into the session's shared
checkpoint folder, so a lost executor recomputes one round, not the whole
walk. Only round counters and convergence counts reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.operators.components import connected_components
from fundmart.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def referrers(investors: DataFrame) -> DataFrame:
    """One row per distinct investor id: ``parent`` (a known investor id, or null)
    and ``dangling`` (an unknown referrer id the chain stops before, or null)."""
    first = investors.groupBy("investor_id").agg(F.min("referred_by_investor_id").alias("ref"))
    ids = first.select(F.col("investor_id").alias("ref")).withColumn("_known", F.lit(True))
    joined = lookup_join(first, ids, "ref", "left")
    return joined.select(
        "investor_id",
        F.when(F.col("_known"), F.col("ref")).alias("parent"),
        F.when(F.col("ref").isNotNull() & F.col("_known").isNull(), F.col("ref")).alias("dangling"),
    )


def pointer_doubling(edges: DataFrame) -> DataFrame:
    """Follow links ``x -> p`` until a node without an outgoing link, or 2^R >= n.

    Returns ``(x, t, d, m)``: ``t`` is the node reached after ``d`` links and
    ``m`` the smallest id among the nodes left behind (``x`` included, ``t``
    excluded). Rows whose ``t`` still has a link are on, or lead into, a cycle.
    """
    state = _cut(edges.select(F.col("x"), F.col("p").alias("t"), F.lit(1).cast("bigint").alias("d"), F.col("x").alias("m")))
    n = state.count()
    max_rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(max_rounds):
        nxt = state.select(F.col("x").alias("t"), F.col("t").alias("t2"), F.col("d").alias("d2"), F.col("m").alias("m2"))
        joined = state.join(nxt, "t", "left")
        if joined.where(F.col("t2").isNotNull()).limit(1).count() == 0:
            break
        state = _cut(joined.select(
            "x",
            F.coalesce("t2", "t").alias("t"),
            (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
            F.least("m", F.coalesce("m2", "m")).alias("m"),
        ))
    return state


def referral_roots(investors: DataFrame) -> DataFrame:
    """Each investor's original referrer, chain depth, dangling referrer and cycle flag."""
    nodes = _cut(referrers(investors))
    edges = nodes.where(F.col("parent").isNotNull()).select(F.col("investor_id").alias("x"), F.col("parent").alias("p"))
    walked = pointer_doubling(edges)
    has_link = edges.select(F.col("x").alias("t"), F.lit(True).alias("_cyc"))
    walked = walked.join(has_link, "t", "left")

    terminals = nodes.where(F.col("parent").isNull()).select(F.col("investor_id").alias("t"), F.col("dangling"))
    reached = walked.where(F.col("_cyc").isNull()).join(terminals, "t", "left").select(
        F.col("x").alias("investor_id"), F.col("t").alias("root_investor_id"), F.col("d").cast("int").alias("depth"),
        F.col("dangling").alias("dangling_referrer_id"), F.lit(False).alias("in_cycle"),
    )
    roots = terminals.select(
        F.col("t").alias("investor_id"), F.col("t").alias("root_investor_id"), F.lit(0).alias("depth"),
        F.col("dangling").alias("dangling_referrer_id"), F.lit(False).alias("in_cycle"),
    )

    # After 2^R >= n links every cycle-bound walk stands on its cycle, and its
    # left-behind minimum covers the whole cycle.
    looping = walked.where(F.col("_cyc"))
    members = looping.select(F.col("t").alias("c")).distinct()
    cycle_min = looping.join(members, looping.x == members.c).select("c", F.col("m").alias("cmin"))
    cycle_min = _cut(cycle_min)
    on_cycle = cycle_min.select(
        F.col("c").alias("investor_id"), F.col("cmin").alias("root_investor_id"), F.lit(0).alias("depth"),
        F.lit(None).cast("bigint").alias("dangling_referrer_id"), F.lit(True).alias("in_cycle"),
    )
    tail_nodes = looping.select("x").join(members, F.col("x") == F.col("c"), "left_anti")
    tail_edges = edges.join(tail_nodes, "x", "left_semi")
    tails = pointer_doubling(tail_edges).join(cycle_min, F.col("t") == F.col("c")).select(
        F.col("x").alias("investor_id"), F.col("cmin").alias("root_investor_id"), F.col("d").cast("int").alias("depth"),
        F.lit(None).cast("bigint").alias("dangling_referrer_id"), F.lit(True).alias("in_cycle"),
    )
    return roots.unionByName(reached).unionByName(on_cycle).unionByName(tails)


def _cycle_scan(members: DataFrame, block: int) -> DataFrame:
    """Adds per cycle member (``cmin``, ``pos``, ``size``, ``height``): the cycle
    length ``L``, the nodes ``hanging`` off the cycle, and the greatest
    ``pos + height`` at or after (``suffix``) and before (``prefix``) the member.

    The maxima are a two-level scan: one maximum per run of ``block``
    positions, scanned along each cycle (L / block rows), then a scan within
    each run. No task holds a whole long cycle; a short cycle is one run.
    """
    reach = F.col("pos") + F.col("height")
    m = members.withColumn("_reach", reach).withColumn("_run", F.floor(F.col("pos") / F.lit(block)))
    per_cycle = m.groupBy("cmin").agg(
        F.count(F.lit(1)).alias("L"), F.sum(F.col("size") - 1).alias("hanging")
    )
    wr = Window.partitionBy("cmin").orderBy("_run")
    runs = m.groupBy("cmin", "_run").agg(F.max("_reach").alias("_top")).select(
        "cmin", "_run",
        F.max("_top").over(wr.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.max("_top").over(wr.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    wo = Window.partitionBy("cmin", "_run").orderBy("pos")
    m = m.select(
        "*",
        F.max("_reach").over(wo.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("_in_suffix"),
        F.max("_reach").over(wo.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_prefix"),
    )
    m = lookup_join(m.join(runs, ["cmin", "_run"]), per_cycle, "cmin", "inner")
    # greatest() skips nulls: a side with no members contributes nothing.
    return m.select(
        *members.columns, "L", "hanging",
        F.greatest("_in_suffix", "_after").alias("suffix"),
        F.greatest("_in_prefix", "_before").alias("prefix"),
    )


def subtree_totals(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """``size`` (itself included) and ``height`` of the subtree below every node.

    ``forest`` links ``investor_id`` to ``parent`` and has no cycles. After round k
    a node's totals cover its descendants fewer than 2^k links away, and ``above``
    is its ancestor 2^k links up. Adding each node's totals to that ancestor doubles
    the reach, so a chain of length L takes log2(L) rounds.
    """
    totals = nodes.select("investor_id", F.lit(1).cast("bigint").alias("size"), F.lit(0).alias("height"))
    links = _cut(forest.select("investor_id", F.col("parent").alias("above")))
    reach = 1
    while not links.isEmpty():
        below = links.join(totals, "investor_id").groupBy(F.col("above").alias("investor_id")).agg(
            F.sum("size").alias("more"), (F.max("height") + reach).alias("deeper")
        )
        totals = _cut(totals.join(below, "investor_id", "left").select(
            "investor_id",
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
            F.greatest("height", "deeper").alias("height"),
        ))
        upper = links.select(F.col("investor_id").alias("above"), F.col("above").alias("next"))
        links = _cut(links.join(upper, "above").select("investor_id", F.col("next").alias("above")))
        reach *= 2
    return totals


def referral_downline(investors: DataFrame, cycle_block: int = 1 << 16) -> DataFrame:
    """Direct referrals, all descendants and the deepest shortest path per referrer.

    Cycle links are set aside, leaving a forest whose roots are chain roots or
    cycle members, and ``subtree_totals`` sums it. A cycle member then reaches the rest of its cycle and every tree hanging off it;
    its farthest node follows from prefix and suffix maxima along the cycle,
    scanned in runs of ``cycle_block`` positions.
    """
    nodes = _cut(referrers(investors))
    roots = referral_roots(investors)
    roots = _cut(roots)
    edges = nodes.where(F.col("parent").isNotNull()).select("investor_id", "parent")

    direct = edges.where(F.col("investor_id") != F.col("parent")).groupBy("parent").agg(
        F.count(F.lit(1)).alias("direct")
    ).withColumnRenamed("parent", "investor_id")

    cyc = roots.where(F.col("in_cycle") & (F.col("depth") == 0)).select("investor_id", F.col("root_investor_id").alias("cmin"))
    # Forest: drop the outgoing link of every cycle member.
    forest = edges.join(cyc.select("investor_id"), "investor_id", "left_anti")
    acc = subtree_totals(nodes.select("investor_id"), forest)

    tree = acc.join(cyc, "investor_id", "left_anti").select(
        "investor_id", (F.col("size") - 1).alias("downline"), F.col("height").alias("levels")
    )

    # Cycle members: position along the cycle, counted in links to the cycle minimum.
    cyc_edges = edges.join(cyc, "investor_id").where(F.col("investor_id") != F.col("cmin")).select(
        F.col("investor_id").alias("x"), F.col("parent").alias("p")
    )
    pos = pointer_doubling(cyc_edges).select(F.col("x").alias("investor_id"), F.col("d").alias("pos"))
    members = cyc.join(pos, "investor_id", "left").select("investor_id", "cmin", F.coalesce("pos", F.lit(0)).alias("pos"))
    members = _cycle_scan(members.join(acc, "investor_id"), cycle_block)
    # A link runs referrer -> investor, and each link moves one step closer to
    # the minimum, so from member c the member c' lies (pos' - pos) mod L links away.
    far = F.greatest(F.col("suffix") - F.col("pos"), F.col("prefix") + F.col("L") - F.col("pos"))
    on_cycle = members.select(
        "investor_id", (F.col("L") - 1 + F.col("hanging")).alias("downline"), far.cast("int").alias("levels")
    )
    both = tree.unionByName(on_cycle)
    return direct.join(both, "investor_id").select(
        "investor_id", F.col("direct").cast("bigint"), F.col("downline").cast("bigint"), F.col("levels").cast("int")
    )


def co_investment_components(transactions: DataFrame) -> DataFrame:
    """Connected groups of funds that share investors, directly or through chains.

    Each fund is linked to the smallest fund of each of its investors, which connects
    the same funds as all pairs would. The number of rounds grows with the logarithm of
    the longest chain of funds.
    """
    links = transactions.where(F.col("investor_id").isNotNull() & F.col("fund_id").isNotNull()).select(
        "investor_id", "fund_id"
    ).distinct()
    links = _cut(links)
    first = links.groupBy("investor_id").agg(F.min("fund_id").alias("first_fund"))
    found = connected_components(links.join(first, "investor_id").select("fund_id", "first_fund"))
    funds = links.select("fund_id").distinct().join(found.withColumnRenamed("node", "fund_id"), "fund_id", "left")
    comp = _cut(funds.select("fund_id", F.coalesce("component", "fund_id").alias("component_id")))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("funds"))
    people = lookup_join(links, comp, "fund_id", "inner").select("component_id", "investor_id").distinct().groupBy(
        "component_id"
    ).agg(F.count(F.lit(1)).alias("investors"))
    return comp.join(sizes, "component_id").join(people, "component_id").select(
        "fund_id", "component_id", "funds", "investors"
    )
