"""Graph walks, IRR and sketches, each held to a brute-force version on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import numpy as np
import pytest

from fundmart.operators import graphs, sketches
from fundmart.schemas import FEEDS


def _investors(spark, links):
    """Investor feed rows from ``(investor_id, referrer)`` pairs; other columns are made up."""
    rows = [(i, "A", "B", "NY", None, "referral", r) for i, r in links]
    return spark.createDataFrame(rows, FEEDS["investor_feed"])


def _referrer(links):
    ref = {}
    for i, r in links:
        ref.setdefault(i, None)
        if r is not None and (ref[i] is None or r < ref[i]):
            ref[i] = r
    return ref


def _roots_brute(links):
    ref = _referrer(links)
    out = {}
    for start in ref:
        seen, path, x = {start: 0}, [start], start
        while True:
            p = ref[x]
            if p is None:
                out[start] = (x, len(path) - 1, None, False)
                break
            if p not in ref:
                out[start] = (x, len(path) - 1, p, False)
                break
            if p in seen:
                cycle = path[seen[p]:]
                out[start] = (min(cycle), seen[p], None, True)
                break
            seen[p] = len(path)
            path.append(p)
            x = p
    return out


def _downline_brute(links):
    ref = _referrer(links)
    children = defaultdict(set)
    for i, p in ref.items():
        if p is not None and p in ref and p != i:
            children[p].add(i)
    out = {}
    for p in list(children):
        dist, q = {p: 0}, deque([p])
        while q:
            x = q.popleft()
            for c in children.get(x, ()):
                if c not in dist:
                    dist[c] = dist[x] + 1
                    q.append(c)
        reach = {k: v for k, v in dist.items() if k != p}
        out[p] = (len(children[p]), len(reach), max(reach.values()))
    return out


# Chains, a repeated investor row, a dangling referrer, a self-referral, a
# three-cycle with a tail hanging off it, and a referrer with a higher id.
LINKS = [
    (1, None), (2, 1), (3, 2), (4, 3), (5, 2), (5, 4), (6, 999), (7, 7),
    (10, 12), (11, 10), (12, 11), (13, 11), (14, 13), (20, 21), (21, None), (22, 20),
]


def _random_links(seed: int, n: int = 60):
    rng = random.Random(seed)
    links = []
    for i in range(1, n + 1):
        r = rng.random()
        links.append((i, None if r < 0.15 else (n + 50 if r < 0.2 else rng.randint(1, n))))
    return links


@pytest.mark.parametrize("links", [LINKS, _random_links(1), _random_links(2)])
def test_referral_roots_match_a_direct_walk(spark, links):
    got = {r["investor_id"]: (r["root_investor_id"], r["depth"], r["dangling_referrer_id"], r["in_cycle"])
           for r in graphs.referral_roots(_investors(spark, links)).collect()}
    assert got == _roots_brute(links)


@pytest.mark.parametrize("links", [LINKS, _random_links(3)])
def test_referral_downline_matches_breadth_first_search(spark, links):
    got = {r["investor_id"]: (r["direct"], r["downline"], r["levels"])
           for r in graphs.referral_downline(_investors(spark, links)).collect()}
    assert got == _downline_brute(links)


def test_referral_downline_of_a_long_chain_takes_few_rounds(spark, monkeypatch):
    n, cuts, cut = 5000, [], graphs._cut
    monkeypatch.setattr(graphs, "_cut", lambda df: cuts.append(1) or cut(df))
    links = [(i, i - 1 if i > 1 else None) for i in range(1, n + 1)]
    got = {r["investor_id"]: (r["direct"], r["downline"], r["levels"])
           for r in graphs.referral_downline(_investors(spark, links)).collect()}
    assert got == {i: (1, n - i, n - i) for i in range(1, n)}
    assert len(cuts) < 60


def _long_cycle_links():
    # Investors 1..12 refer each other in one cycle; 13..20 hang off it in chains.
    links = [(i, i % 12 + 1) for i in range(1, 13)]
    links += [(13, 3), (14, 13), (15, 14), (16, 7), (17, 16), (18, 1), (19, 18), (20, 19)]
    return links


@pytest.mark.parametrize(("links", "block"), [(_long_cycle_links(), 1), (_long_cycle_links(), 5), (_random_links(4, 80), 3)])
def test_referral_downline_scans_long_cycles_in_runs(spark, links, block):
    got = {r["investor_id"]: (r["direct"], r["downline"], r["levels"])
           for r in graphs.referral_downline(_investors(spark, links), cycle_block=block).collect()}
    assert got == _downline_brute(links)


def test_co_investment_components_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(1, 40), rng.randint(1, 30)) for _ in range(45)] + [(None, 3), (7, None)]
    rows = [(k, inv, fund, None, "fee", None, dt.datetime(2022, 1, 1), "f.csv", None) for k, (inv, fund) in enumerate(pairs)]
    txns = spark.createDataFrame(rows, FEEDS["transaction_feed"])
    got = {r["fund_id"]: (r["component_id"], r["funds"], r["investors"])
           for r in graphs.co_investment_components(txns).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    links = [(i, f) for i, f in pairs if i is not None and f is not None]
    for i, f in links:
        parent[find(("i", i))] = find(("f", f))
    groups = defaultdict(lambda: (set(), set()))
    for i, f in links:
        funds, invs = groups[find(("f", f))]
        funds.add(f)
        invs.add(i)
    want = {}
    for funds, invs in groups.values():
        for f in funds:
            want[f] = (min(funds), len(funds), len(invs))
    assert got == want


def _npv(rate, years, flows):
    return sum(f / (1 + rate) ** t for f, t in zip(flows, years))


def test_heavy_hitters_bounds(spark):
    rng = random.Random(9)
    values = [7] * 300 + [8] * 60 + [9] * 12 + [None] * 20 + [rng.randint(100, 2000) for _ in range(1608)]
    df = spark.createDataFrame([(v,) for v in values], "fund_id bigint").repartition(5)
    n = len(values)
    exact = defaultdict(int)
    for v in values:
        exact[v] += 1
    got = {r["fund_id"]: r["records"] for r in sketches.heavy_hitters(df, "fund_id", report_share=0.005, k=200).collect()}
    for v, c in exact.items():
        if v is not None and c >= 0.01 * n:
            assert v in got
    for v, c in got.items():
        assert exact[v] >= 0.005 * n
        assert exact[v] - 0.005 * n <= c <= exact[v]


def test_approx_distinct_is_exact_for_small_groups_and_close_otherwise(spark):
    rows = [(1, i % 50) for i in range(500)] + [(2, i) for i in range(20000)]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    got = {r["g"]: r["distinct"] for r in sketches.approx_distinct(df, ["g"], "v", rsd=0.01, exact_below=1000).collect()}
    assert got[1] == 50
    assert abs(got[2] - 20000) <= 0.05 * 20000
