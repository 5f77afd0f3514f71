"""Joins and counts of time intervals without comparing every pair.

An interval is open from its start up to, but not including, its end. So intervals that only
touch do not overlap, and those that end at or before their start are never open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def overlap_join(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str],
                 bucket: int, keys: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose intervals overlap, each pair once.

    The spans name columns of whole numbers, such as microseconds or days. Time is cut into buckets of
    ``bucket`` units. Rows meet in the buckets that both intervals touch, and a pair counts in the
    first of these only. A bucket about as long as a usual interval keeps the number of copies small.
    Column names other than ``keys`` must differ; rows with a NULL bound or key match nothing.
    """
    def dealt(df: DataFrame, start: str, end: str, name: str) -> DataFrame:
        first, last = F.floor(F.col(start) / bucket), F.floor((F.col(end) - 1) / bucket)
        return df.where(F.col(start) < F.col(end)).select("*", F.explode(F.sequence(first, last)).alias(name))

    (a, b), (c, d) = left_span, right_span
    pairs = dealt(left, a, b, "_bucket").join(dealt(right, c, d, "_bucket"), [*keys, "_bucket"])
    start, end = F.greatest(a, c), F.least(b, d)
    return pairs.where((start < end) & (F.floor(start / bucket) == F.col("_bucket"))).drop("_bucket")


def most_open(intervals: DataFrame, start: str, end: str, period: int = MICROS_PER_HOUR) -> DataFrame:
    """How many intervals are open at once in each ``period`` (all in microseconds).

    Returns ``period_start, open, peak, peak_at`` for every period in which some interval is open:
    the intervals open at any instant of it, the most at one instant, and the first such instant.
    Starts and ends are summed per instant and swept within each period; what is open at the
    turn of a period comes from the totals of the periods before it. So a long interval costs two rows.
    """
    rows = intervals.where(F.col(start) < F.col(end))
    ends = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                   F.struct(F.col(end).alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    changes = (rows.select(F.explode(ends).alias("e")).groupBy("e.at")
               .agg(F.sum("e.starts").alias("starts"), F.sum("e.ends").alias("ends"))
               .withColumn("period", F.floor(F.col("at") / period)))
    within = Window.partitionBy("period").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = F.sum(F.col("starts") - F.col("ends")).over(within)
    periods = changes.withColumn("level", level).groupBy("period").agg(
        F.max(F.struct("level", (-F.col("at")).alias("at"))).alias("top"), F.sum("starts").alias("starts"),
        F.sum(F.col("starts") - F.col("ends")).alias("change"),
        F.coalesce(F.sum(F.when(F.col("at") == F.col("period") * period, F.col("ends"))), F.lit(0)).alias("ends_at_start"),
        F.coalesce(F.max(F.when(F.col("at") == F.col("period") * period, F.lit(True))), F.lit(False)).alias("changes_at_start"))
    in_order = Window.orderBy("period")  # one row per period
    before = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    periods = periods.select("*", before.alias("before"), F.lead("period").over(in_order).alias("next"))
    at_start = F.when(~F.col("changes_at_start"), F.struct(F.lit(0).cast("long").alias("level"), (-F.col("period") * period).alias("at")))
    top = F.greatest("top", at_start)
    busy = periods.select("period", (F.col("before") + F.col("starts") - F.col("ends_at_start")).alias("open"),
                          (F.col("before") + top["level"]).alias("peak"), (-top["at"]).alias("peak_at"))
    # Periods in which nothing starts or ends, but something stays open.
    still = (F.col("before") + F.col("change"))
    quiet = periods.where((still > 0) & (F.col("next") > F.col("period") + 1)).select(
        F.explode(F.sequence(F.col("period") + 1, F.col("next") - 1)).alias("period"), still.alias("open"))
    quiet = quiet.select("period", "open", F.col("open").alias("peak"), (F.col("period") * period).alias("peak_at"))
    return busy.unionByName(quiet).where("open > 0").select(
        (F.col("period") * period).alias("period_start"), "open", "peak", "peak_at")
