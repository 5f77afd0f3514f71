"""Turning tables around."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transpose(df: DataFrame, key: str, name: str, most: int = 1000) -> DataFrame:
    """One row per column of ``df`` and one column per value of ``key``.

    ``key`` must tell the rows apart; a NULL becomes the heading ``null``. The other columns need a common
    type; their names go into column ``name``. The headings are read from the data first, and more than
    ``most`` of them are an error, as they would make too wide a table. Twice gives the input again.
    """
    values = [c for c in df.columns if c != key]
    heading = F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("null"))
    long = df.withColumn(key, heading).unpivot(f"`{key}`", [f"`{c}`" for c in values], name, "_value")
    headings = [r[0] for r in df.select(heading.alias("h")).distinct().orderBy("h").limit(most + 1).collect()]
    if len(headings) > most:
        raise ValueError(f"{key} has more than {most} values")
    return long.groupBy(name).pivot(key, headings).agg(F.first("_value"))
