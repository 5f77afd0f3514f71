"""Cohort building blocks.

Activity is first reduced to distinct ``(user, period)`` pairs, with partial
aggregation before the shuffle, so a user with millions of rows costs one row per
period. The first period of each user is then a window over those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlytics.functions.timeparts import months_between_starts, weeks_between_mondays


def user_periods(df: DataFrame, user: str, period: Column, extra_aggs: list[Column] | None = None
                 ) -> DataFrame:
    """Distinct ``(user, period)`` with optional per-pair aggregates and the user's first period.

    Columns: ``user, period, cohort`` plus the aliases of ``extra_aggs``.

    Without extra aggregates, each user's distinct periods are collected in one
    aggregation keyed by user (deduplicated map-side, bounded by the calendar span), so
    the cohort is the smallest element and a single shuffle by user suffices. With them,
    the pairs are aggregated first and the cohort is a window over the user's few pairs.
    """
    active = df.where(F.col(user).isNotNull())
    if not extra_aggs:
        sets = active.groupBy(F.col(user).alias(user)).agg(F.collect_set(period).alias("_ps"))
        return sets.select(user, F.explode("_ps").alias("period"), F.array_min("_ps").alias("cohort"))
    pairs = active.groupBy(F.col(user).alias(user), period.alias("period")).agg(*extra_aggs)
    return pairs.withColumn("cohort", F.min("period").over(Window.partitionBy(user)))


def with_age(df: DataFrame, grain: str, cohort: str = "cohort", period: str = "period") -> DataFrame:
    """Adds ``age``: whole months or weeks from ``cohort`` to ``period``."""
    if grain == "month":
        age = months_between_starts(cohort, period)
    elif grain == "week":
        age = weeks_between_mondays(cohort, period)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return df.withColumn("age", age)


def retention_table(pairs: DataFrame, grain: str, users_col: str = "users",
                    base_col: str = "cohort_users", rate_col: str = "retention") -> DataFrame:
    """Users per cohort and age, the age-0 users and their ratio (from :func:`user_periods`)."""
    cells = with_age(pairs, grain).groupBy("cohort", "age").agg(F.count(F.lit(1)).alias(users_col))
    base = F.coalesce(F.max(F.when(F.col("age") == 0, F.col(users_col))).over(
        Window.partitionBy("cohort")), F.lit(0))
    return (cells.withColumn(base_col, base.cast("long"))
            .withColumn(rate_col, F.try_divide(F.col(users_col).cast("double"), F.col(base_col))))
