"""Queries without a SQL statement of their result, held on the smallest tables to brute-force
versions, exact counts or the properties their purpose demands."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from fundmart.plans import exports, feed_quality

from sql_compare import connect


@pytest.fixture(scope="module")
def con(small_dir):
    return connect(small_dir)


def _npv(rate: float, years: np.ndarray, flows: np.ndarray) -> float:
    return float(np.sum(flows / (1.0 + rate) ** years))


def _smallest_root(years, flows, low=-0.99, high=10.0, points=20000):
    """Smallest rate with zero NPV by a fine scan of log(1 + r) and bisection."""
    if not (flows > 0).any() or not (flows < 0).any():
        return None
    grid = np.expm1(np.linspace(math.log1p(low), math.log1p(high), points))
    values = np.array([_npv(r, years, flows) for r in grid])
    for i in range(points - 1):
        if values[i] == 0:
            return float(grid[i])
        if values[i] * values[i + 1] < 0:
            a, b = grid[i], grid[i + 1]
            for _ in range(200):
                m = (a + b) / 2
                if _npv(a, years, flows) * _npv(m, years, flows) <= 0:
                    b = m
                else:
                    a = m
            return float((a + b) / 2)
    return None


def _fold(s: str) -> str:
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return " ".join(s.split()).lower()


def test_investor_look_alikes_match_a_python_grouping(spark, small_dir, con):
    rows = con.execute(
        "SELECT investor_id, first_name, last_name, state FROM investor_feed "
        "WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND state IS NOT NULL"
    ).fetchall()
    groups = defaultdict(set)
    for i, first, last, state in rows:
        groups[(_fold(first), _fold(last), state.strip().upper())].add(i)
    want = {(a, b, *k) for k, ids in groups.items() for a in ids for b in ids if a < b}
    got = {(r["investor_id"], r["other_investor_id"], r["first_name_norm"], r["last_name_norm"], r["state_norm"])
           for r in feed_quality.investor_duplicate_candidates(spark, small_dir).collect()}
    assert got == want


def test_fund_name_collisions_match_a_python_grouping(spark, small_dir, con):
    rows = con.execute("SELECT fund_id, fund_name, manager FROM fund_feed WHERE fund_name IS NOT NULL").fetchall()
    ids, managers = defaultdict(set), defaultdict(set)
    for fund, name, manager in rows:
        ids[_fold(name)].add(fund)
        if manager is not None:
            managers[_fold(name)].add(manager)
    want = {name: (len(f), sorted(f), len(managers[name])) for name, f in ids.items() if len(f) >= 2}
    got = {r["name_norm"]: (r["funds"], list(r["fund_ids"]), r["managers"])
           for r in feed_quality.fund_name_collisions(spark, small_dir).collect()}
    assert got == want


def test_feed_schema_check_passes_on_the_delivered_feeds(spark, small_dir):
    rows = feed_quality.feed_schema_check(spark, small_dir).collect()
    assert len(rows) == 27 and {r["status"] for r in rows} == {"ok"}


_WS = "[ \t\n\r\f\v]+"


def _clean_name(s):
    import re

    if s is None:
        return None
    s = re.sub(_WS, " ", unicodedata.normalize("NFC", s)).strip(" ")
    return s or None


def _clean_source(s):
    import re

    if s is None:
        return None
    s = re.sub(_WS, "_", re.sub(f"^{_WS}|{_WS}$", "", s).lower())
    return s if s in ("organic", "referral", "paid_search", "partner") else "other"


def test_investor_dim_matches_the_cleaning_rules(spark, small_dir, con):
    import re

    rows = con.execute("SELECT * FROM investor_feed").fetchall()
    best = {}
    for i, first, last, state, signup, source, ref in rows:
        clean = (_clean_name(first), _clean_name(last),
                 None if state is None else re.sub(f"^{_WS}|{_WS}$", "", state).upper(), signup, _clean_source(source), ref)
        # Latest signup first (null last), then the least remaining columns, nulls lowest.
        key = (signup is not None, signup.toordinal() if signup else 0)
        rest = tuple((v is not None, v) for v in clean)
        cand = ((-key[0], -key[1]), rest, clean)
        if i not in best or cand[:2] < best[i][:2]:
            best[i] = cand
    want = {i: c[2] for i, c in best.items()}
    got = {r["investor_id"]: (r["first_name"], r["last_name"], r["state"], r["signup_date"], r["referral_source"],
                              r["referred_by_investor_id"])
           for r in exports.investor_dim(spark, small_dir).collect()}
    assert got == want


def test_investor_dimension_export_refuses_an_existing_folder(spark, small_dir, new_dir):
    path = new_dir("investor_dim")
    first = exports.investor_dim(spark, small_dir, path).count()
    with pytest.raises(Exception):
        exports.investor_dim(spark, small_dir, path)
    assert spark.read.parquet(path).count() == first
