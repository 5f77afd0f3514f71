"""Delimited text files (CSV, TSV) with a header, a fixed schema and missing-value tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Tokens read as missing values in text exports.
DEFAULT_NA_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   na_tokens: Sequence[str] = DEFAULT_NA_TOKENS) -> DataFrame:
    """Read delimited files with a header row into ``schema``; NA tokens become NULL.

    Text columns are read as text first so that every token is mapped to NULL before the
    typed cast (``try_cast``: a value that does not parse becomes NULL, not an error).
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    text = StructType([f.__class__(f.name, StringType(), True) for f in target.fields])
    raw = spark.read.option("header", "true").option("sep", sep).schema(text).csv(path)
    cols = []
    for f in target.fields:
        c = F.trim(F.col(f.name))
        c = F.when(~c.isin(list(na_tokens)), F.col(f.name))
        cols.append((c if isinstance(f.dataType, StringType) else c.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with a header (NULL written as an empty field)."""
    df.write.mode("overwrite").option("header", "true").option("sep", sep).csv(path)
