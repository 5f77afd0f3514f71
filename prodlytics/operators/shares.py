"""Shares of a total without moving rows to one task.

A share needs the grand total of a column. Summing over an unpartitioned window would
put every row on one task, so the total is computed as a one-row aggregate and joined
back as a broadcast (one row, a proven size bound), keeping the rows distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_total(df: DataFrame, col: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``out`` = sum of ``col`` over the whole table, or within groups ``by``."""
    keys = list(by)
    totals = df.groupBy(*keys).agg(F.sum(col).alias(out))
    if keys:
        from prodlytics.operators.ranks import null_safe_join
        return null_safe_join(df, totals, keys, how="left")
    return attach_row(df, totals, "left")


def attach_row(df: DataFrame, one_row: DataFrame, how: str = "inner") -> DataFrame:
    """Adds the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must hold at most one row, such as a global aggregate (no grouping keys),
    so broadcasting it is bounded whatever the size of ``df``. With ``how="left"`` the rows
    of ``df`` are kept, with NULLs, when ``one_row`` is empty.
    """
    key = "__attach_row"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, how)
            .drop(key))


def with_share(df: DataFrame, col: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``out`` = ``col`` / total of ``col`` (within ``by``), NULL for a zero total."""
    t = f"__total_{out}"
    return (with_total(df, col, t, by)
            .withColumn(out, F.try_divide(F.col(col).cast("double"), F.col(t))).drop(t))
