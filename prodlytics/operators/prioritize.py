"""Hypothesis prioritisation by ICE and RICE scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prioritize(df: DataFrame, reach: str = "reach", impact: str = "impact",
               confidence: str = "confidence", effort: str = "effort", key: str = "hypothesis") -> DataFrame:
    """Adds ``ice = impact * confidence / effort``, ``rice = reach * ice`` and their ranks.

    Ranks are dense over the (small) list of hypotheses, highest score first, ties by key.
    """
    ice = F.try_divide(F.col(impact) * F.col(confidence), F.col(effort)).cast("double")
    out = df.withColumn("ice", ice).withColumn("rice", F.col(reach) * F.col("ice"))
    return (out.withColumn("ice_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("ice"), key)))
            .withColumn("rice_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("rice"), key))))
