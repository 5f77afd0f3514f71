"""Table profiling and de-duplication operators.

Every per-column statistic is computed in one aggregation pass over the table and
then unpivoted to one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, FloatType, NumericType, StringType,
                               TimestampNTZType, TimestampType)

from prodlytics.functions.timeparts import utc_wall_clock
from prodlytics.operators.ranks import exact_percentiles
from prodlytics.operators.shares import with_share


def _missing(df: DataFrame, name: str):
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, SQL type, row count and non-missing count of every column."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(~_missing(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("type"),
                     F.col("__rows").alias("rows"), F.col(f"__nn{i}").alias("non_null"))
            for i, f in enumerate(fields)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def missing_report(df: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) count and percentage of rows per column."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(_missing(df, f.name)).alias(f"__m{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column"), F.col(f"__m{i}").alias("missing"),
                     F.try_divide(F.col(f"__m{i}") * 100.0, F.col("__rows")).alias("pct"))
            for i, f in enumerate(fields)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def numeric_columns(df: DataFrame, skip_first: bool = True) -> list[str]:
    fields = df.schema.fields[1:] if skip_first else df.schema.fields
    return [f.name for f in fields if isinstance(f.dataType, NumericType)]


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column.

    The table is unpivoted to ``(column, value)`` once; moments come from one grouped
    aggregation and quartiles from the distributed exact-percentile operator.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias("value"))
        for c in cols])).alias("r")).select("r.*")
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["column"])
    qw = q.groupBy("column").agg(*[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n)
                                   for p, n in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string") if cols else None
    out = names.join(moments, "column", "left").join(qw, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def describe_discrete(df: DataFrame) -> DataFrame:
    """Count, distinct, most frequent value (ties to the smallest) and its frequency.

    Covers string and timestamp columns; timestamps also get first and last and are
    rendered as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC.
    """
    parts, covered = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            text, ts = F.col(f.name), F.lit(None).cast("timestamp")
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            col = F.col(f.name).cast("timestamp")
            text = F.date_format(utc_wall_clock(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")
            ts = col
        else:
            continue
        covered.append(f.name)
        parts.append(F.struct(F.lit(f.name).alias("column"), text.alias("text"), ts.alias("ts")))
    long = df.select(F.explode(F.array(*parts)).alias("r")).select("r.*").where("text IS NOT NULL")
    freq = long.groupBy("column", "text").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("ts"))
    # Most frequent value: largest count, ties to the smallest text (min_by over a struct key).
    summary = freq.groupBy("column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("text").alias("t"))).alias("top"),
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    # Columns without any value keep their row.
    names = df.sparkSession.createDataFrame([(c,) for c in covered], "column string")
    summary = names.join(summary, "column", "left")
    return summary.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                          F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                          F.col("top.t").alias("top"), F.coalesce(-F.col("top.k"), F.lit(0)).cast("long").alias("freq"),
                          "first", "last")


def duplicate_report(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Groups of two or more rows equal on ``keys`` (NULL equal to NULL) and their copies."""
    keys = list(keys) if keys is not None else df.columns
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def deduplicate(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the chosen columns, NULL equal to NULL; idempotent."""
    return (df.select(*columns) if columns is not None else df).distinct()


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct values (NULL included) with their rows and share of all rows."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    return with_share(counts, "rows", "share")
