"""Reading delimited files whose columns were moved, renamed in case, dropped or added over the years.

Only a file's header row tells its layout. The headers of all files are found in one
scan of their lines; the files of each layout are then read together, and columns are
matched by name without regard to case. The driver handles file names and headers, never rows.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.sources.delimited import read_delimited

FILE_COLUMNS = "file string, missing_columns array<string>, new_columns array<string>"


def file_headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """The column names of every delimited file under ``path``, by file; files without any line are left out."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    numbered = lines.where("block = 0").select("file", "value", F.monotonically_increasing_id().alias("line"))
    first = numbered.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    return {unquote(r["file"]): tuple(next(csv.reader([r["header"]]))) for r in first.collect()}


def read_changing_layouts(spark: SparkSession, path: str, declared: T.StructType) -> tuple[DataFrame, DataFrame]:
    """All rows of the files under ``path``, and one row per file on how its columns differ from ``declared``.

    The rows have the declared columns with their types, null for files that lack them,
    followed by the new columns as text under lower-case names. A value that does not fit
    its declared type fails the read, as does a header that names a column twice.
    Timestamps without an offset are UTC.
    """
    known = {f.name.lower(): f for f in declared}
    layouts, files = defaultdict(list), []
    for file, header in sorted(file_headers(spark, path).items()):
        names = [h.lower() for h in header]
        if len(set(names)) < len(names):
            raise ValueError(f"{file} names a column twice: {', '.join(header)}")
        layouts[header].append(file)
        files.append((file, [f.name for f in declared if f.name.lower() not in names], [n for n in names if n not in known]))

    rows = [spark.createDataFrame([], declared)]
    for header, members in sorted(layouts.items()):
        fields = [known.get(h.lower(), T.StructField(h.lower(), T.StringType())) for h in header]
        schema = T.StructType([T.StructField(h, f.dataType) for h, f in zip(header, fields)])
        literal = [re.sub(r"([\\*?\[\]{}])", r"\\\1", m) for m in members]
        read = read_delimited(spark, literal, schema, multi_line=True, time_zone="UTC")
        rows.append(read.toDF(*[f.name for f in fields]))
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows), spark.createDataFrame(files, FILE_COLUMNS))
