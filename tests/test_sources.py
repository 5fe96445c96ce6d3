"""Delimited text: a written file reads back with the same values and inferred types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundmart.schemas import INVESTOR_FEED
from fundmart.sources.delimited import read_delimited, write_delimited

from conftest import day


def test_round_trip_keeps_values_blanks_quotes_and_nulls(spark, new_dir):
    # Made-up investor rows with awkward text for the test.
    rows = [
        (1, "  Ann ", 'O"Neil, Jr.', "NY", day("2021-01-05"), "organic", None),
        (2, "Bo", "Kim", None, None, "Referral ", 1),
        (3, "Zoë", "Ünal\ttab", "ca", day("2024-12-31"), None, 2),
    ]
    src = spark.createDataFrame(rows, INVESTOR_FEED)
    path = new_dir("csv")
    write_delimited(src, path)
    back = read_delimited(spark, path)
    assert dict(back.dtypes) == {
        "investor_id": "bigint", "first_name": "string", "last_name": "string", "state": "string",
        "signup_date": "date", "referral_source": "string", "referred_by_investor_id": "bigint",
    }
    assert sorted(back.collect()) == sorted(src.collect())


def test_empty_texts_line_breaks_and_figures_come_back_as_written(spark, new_dir):
    path = new_dir("csv")
    rows = [(1, "", "1.50", "true"), (2, None, "2.00", "false"), (3, "a\nb, \"c\"", None, None)]
    write_delimited(spark.createDataFrame(rows, "n bigint, s string, price string, open string"), path)
    back = read_delimited(spark, path, multi_line=True)
    assert dict(back.dtypes) == {"n": "bigint", "s": "string", "price": "string", "open": "string"}
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_declared_schema_and_header_only_file(spark, new_dir):
    path = new_dir("csv")
    write_delimited(spark.createDataFrame([], INVESTOR_FEED), path)
    assert read_delimited(spark, path, INVESTOR_FEED).count() == 0


def test_missing_file_raises(spark, new_dir):
    with pytest.raises(Exception):
        read_delimited(spark, new_dir("missing")).collect()


def test_small_integers_are_widened(spark, new_dir):
    path = new_dir("csv")
    write_delimited(spark.range(3).select(F.col("id").cast("int").alias("n")), path)
    assert dict(read_delimited(spark, path).dtypes) == {"n": "bigint"}
