"""Choosing labelled rows to learn from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A repeatable third of the documents that no model learns from. Null ids are not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, spread evenly over ``doc_id`` by a hash."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def bounded_samples(rows: DataFrame, limit: int, *by: str) -> DataFrame:
    """At most ``limit`` rows for each value of ``by``, null included, with the group's size ``n_group``.

    A row is drawn by a hash of its columns. The group's size tells which hashes can be among
    the first ``limit``, so that only these rows are gathered by group.
    """
    sizes = rows.groupBy(*by).agg(F.count("*").alias("n_group")).withColumnsRenamed({c: f"group_{c}" for c in by})
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in by))
    drawn = rows.withColumn("draw", F.xxhash64(*rows.columns) / 2.0**64 + 0.5).join(F.broadcast(sizes), same)
    likely = drawn.filter(F.col("draw") * F.col("n_group") < limit + 6 * limit**0.5 + 10)
    position = F.row_number().over(Window.partitionBy(*by).orderBy("draw"))
    return likely.withColumn("position", position).filter(F.col("position") <= limit).select(*rows.columns, "n_group")
