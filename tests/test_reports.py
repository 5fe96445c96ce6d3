"""Every report with a SQL statement of its result is compared with that SQL run in DuckDB.

The SQL constants live beside the jobs (``<JOB>_SQL``) and read the four
feeds as views. The comparison runs on the smallest scale of the tables.
"""

from __future__ import annotations

import pytest

from fundmart.plans import cash_flow_reports, exports, feed_quality, nav_reports, position_reports, warehouse_jobs

from sql_compare import assert_same, connect


def _pairs():
    out = []
    for module in (cash_flow_reports, nav_reports, position_reports, feed_quality, exports, warehouse_jobs):
        for name in dir(module):
            if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None)):
                out.append(pytest.param(module, name[:-4].lower(), name, id=name[:-4].lower()))
    return out


@pytest.fixture(scope="module")
def con(small_dir):
    return connect(small_dir)


@pytest.mark.parametrize("module,job,sql", _pairs())
def test_job_matches_its_sql(spark, small_dir, con, module, job, sql):
    assert_same(getattr(module, job)(spark, small_dir), con, getattr(module, sql))


def test_profile_counts_match_duckdb(spark, small_dir, con):
    from fundmart.plans import feed_quality

    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
           for r in feed_quality.profile_feeds(spark, small_dir).collect()}
    assert len(got) == 27
    for (table, column), counts in got.items():
        want = con.execute(
            f'SELECT COUNT(*), COUNT(*) FILTER (WHERE "{column}" IS NULL), COUNT(DISTINCT "{column}") FROM {table}'
        ).fetchall()[0]
        assert counts == tuple(want), (table, column)
