"""Reading delimited text files (CSV and the like) with a header row.

With a declared schema the header must name the declared columns (in any
case) and a malformed value fails the read. Without one, types are inferred:
whole numbers become ``bigint`` (never a narrower integer, so a schema does
not change as ids grow), ISO dates become ``date``, everything else stays
text as it stands in the file. Doubled quotes inside quoted fields are read as
one quote, empty fields as null, a pair of quotes as an empty text, and blanks
inside fields are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Stands for an empty field while a file is read; no text holds this noncharacter.
_EMPTY_FIELD = "\uffff"


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    sep: str = ",",
    multi_line: bool = False,
    sampling_ratio: float = 1.0,
    time_zone: str | None = None,
) -> DataFrame:
    """Read a delimited file, a folder of files or a list of either, with a header row.

    ``multi_line`` allows line breaks inside quoted fields, at the cost of
    reading each file in one task. ``sampling_ratio`` bounds the inference
    pass on large inputs. Timestamps without an offset are in ``time_zone``, by default the session's.
    """
    reader = (
        spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
        .option("multiLine", multi_line).option("dateFormat", "yyyy-MM-dd").option("nullValue", _EMPTY_FIELD).option("emptyValue", "")
    )
    if time_zone is not None:
        reader = reader.option("timeZone", time_zone)
    if schema is not None:
        df = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
        return df
    found = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path).schema
    whole = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
    kinds = [T.LongType() if isinstance(f.dataType, whole) else f.dataType if isinstance(f.dataType, T.DateType) else T.StringType() for f in found]
    declared = T.StructType([T.StructField(f.name, kind) for f, kind in zip(found, kinds)])
    return reader.option("inferSchema", False).schema(declared).csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with a header: quotes doubled, nulls as empty fields, ISO dates.

    Outer blanks of text values are written as they are, so a read gives back
    the same values. Fails when ``path`` exists.
    """
    (df.write.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("dateFormat", "yyyy-MM-dd").csv(path))
