"""Reading the raw feeds and registers from a folder of Parquet files.

A feed folder holds ``<feed>.parquet`` for each of ``transaction_feed``,
``fund_feed``, ``investor_feed`` and ``nav_feed``, and for the registers
``commitment_feed`` and ``unit_feed`` where they are kept. Reads select the declared
columns, so the Parquet scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmart.schemas import FEEDS, REGISTERS


def feed_path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def read_delivered(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """One feed exactly as delivered: its stored columns and types."""
    return spark.read.parquet(feed_path(feeds_dir, name))


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """One feed as delivered, with the declared columns in declared order."""
    schema = (FEEDS | REGISTERS)[name]
    df = spark.read.parquet(feed_path(feeds_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, "transaction_feed")


def funds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, "fund_feed")


def investors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, "investor_feed")


def navs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, "nav_feed")


def commitments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, "commitment_feed")


def units(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, "unit_feed")
