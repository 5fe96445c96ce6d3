"""Feed-quality operators on rows the tests build, held to counts computed directly."""

from __future__ import annotations

import datetime as dt
import math

from fundmart.operators import quality


def test_profile_counts_nulls_distinct_values_and_extremes(spark):
    rows = [
        (1, "a", 1.5, dt.date(2021, 1, 1), dt.datetime(2021, 1, 1, 12, 0, 0)),
        (2, "A", float("nan"), None, None),
        (2, "a ", float("nan"), dt.date(2020, 5, 1), dt.datetime(2022, 3, 4, 5, 6, 7)),
        (None, None, None, dt.date(2020, 5, 1), None),
        (3, "b", -0.5, None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, s string, x double, d date, t timestamp")
    got = {r["column_name"]: r for r in quality.profile(df, "t1").collect()}
    assert set(got) == {"id", "s", "x", "d", "t"}
    assert all(r["rows"] == 5 and r["table_name"] == "t1" for r in got.values())
    assert (got["id"]["nulls"], got["id"]["distinct_values"], got["id"]["min_text"], got["id"]["max_text"]) == (1, 3, "1", "3")
    assert (got["s"]["nulls"], got["s"]["distinct_values"], got["s"]["min_text"], got["s"]["max_text"]) == (1, 4, "A", "b")
    assert (got["x"]["nulls"], got["x"]["distinct_values"]) == (1, 3)  # NaN counts as one value
    assert (got["d"]["distinct_values"], got["d"]["min_text"], got["d"]["max_text"]) == (2, "2020-05-01", "2021-01-01")
    assert got["t"]["max_text"] == "2022-03-04 05:06:07.000000" and got["t"]["nulls"] == 3


def test_profile_of_an_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "v string")
    r = quality.profile(df, "t").collect()[0]
    assert (r["rows"], r["nulls"], r["distinct_values"], r["min_text"], r["max_text"]) == (2, 2, 0, None, None)
    assert not math.isnan(float(r["rows"]))
