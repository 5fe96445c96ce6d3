"""Shared fixtures: one local Spark session, the test tables and small feeds built by the tests.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from fundmart.schemas import FEEDS


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture
def new_dir(scratch):
    """A factory of new, unique folders under the scratch folder."""

    def make(label: str = "d") -> str:
        return f"{scratch}/{label}-{uuid.uuid4().hex[:10]}"

    return make


def D(s: str) -> Decimal:
    return Decimal(s)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# Made-up feed rows for the tests, small enough to check by hand.
FUNDS = [
    (1, "Alpha Fund", "Private Equity", "Drawdown", "M1", 2020, day("2020-01-01")),
    (2, "Beta Fund", "Real Estate", "Evergreen", "M2", 2021, day("2021-03-01")),
    (3, "Gamma Fund", "Venture Capital", "Drawdown", "M1", 2025, None),
]
INVESTORS = [
    (10, "Ann", "Lee", "NY", day("2021-01-05"), "organic", None),
    (11, "Bo", "Kim", "ca", day("2021-02-05"), "referral", 10),
    (12, "Cy", "Ray", None, None, None, 11),
]
TXNS = [
    (100, 10, 1, day("2022-01-10"), "capital_call", D("1000.00"), ts("2022-01-11 09:00:00"), "f1.csv", None),
    (101, 10, 1, day("2022-02-10"), "fee", D("10.00"), ts("2022-02-11 09:00:00"), "f1.csv", None),
    (102, 11, 1, day("2022-03-10"), "distribution", D("300.00"), ts("2022-03-11 09:00:00"), "f2.csv", None),
    (103, 11, 2, day("2022-03-15"), "redemption", D("50.00"), ts("2022-03-16 09:00:00"), "f2.csv", "memo"),
    (104, 12, 2, day("2022-04-01"), "subscription", D("70.00"), ts("2022-04-02 09:00:00"), "f3.csv", None),
    (105, 12, 99, day("2022-04-02"), "capital_call", D("5.00"), ts("2022-04-03 09:00:00"), "f3.csv", None),
    (106, None, None, None, None, None, ts("2022-04-04 09:00:00"), "f3.csv", None),
    (107, 10, 2, day("2022-05-01"), "Capital_Call", D("8.00"), ts("2022-05-02 09:00:00"), "f4.csv", None),
    (108, 10, 2, day("2022-05-02"), "fee", D("-4.00"), ts("2022-05-03 09:00:00"), "f4.csv", None),
    (109, 11, 1, day("2022-06-01"), "capital_call", None, ts("2022-06-02 09:00:00"), "f4.csv", None),
]
NAVS = [
    (1, day("2021-01-01"), 100.0, ts("2021-02-01 00:00:00")),
    (1, day("2021-02-01"), 101.0, ts("2021-03-01 00:00:00")),
    (1, day("2021-02-01"), 102.0, ts("2021-03-05 00:00:00")),
    (1, day("2021-04-01"), 104.0, ts("2021-05-01 00:00:00")),
    (2, day("2021-01-15"), 99.0, ts("2021-02-01 00:00:00")),
    (2, day("2021-02-01"), None, ts("2021-03-01 00:00:00")),
]


def write_feeds(spark, path: str, funds=FUNDS, investors=INVESTORS, txns=TXNS, navs=NAVS) -> str:
    """Write the four feeds as Parquet under ``path`` with their declared schemas."""
    for name, rows in (("fund_feed", funds), ("investor_feed", investors), ("transaction_feed", txns), ("nav_feed", navs)):
        spark.createDataFrame(rows, FEEDS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture
def feeds_dir(spark, new_dir):
    return write_feeds(spark, new_dir("feeds"))
