"""Exact ranks and percentiles without a global sort on one task.

An unpartitioned window (``Window.orderBy(value)``) moves every row to a single task.
Instead:

1. count rows per distinct ``(group, value)`` (partial aggregation before the shuffle,
   so a hot value costs one row);
2. cut the value axis into buckets at approximate quantile edges (a bounded list,
   computed once; at least as many buckets as the session has shuffle partitions, so
   the window work below spreads over the whole cluster);
3. take running counts inside each ``(group, bucket)`` with a window;
4. add per-bucket offsets from a small ``(group, bucket)`` table.

The edges only balance the work; ranks and percentiles stay exact. The same table
answers percentile ranks, order statistics (medians, quartiles, any linear
interpolation between order statistics) and rank-sum statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.sources.sinks import materialize

# Fewest value buckets of a rank table; more are used when the session has more
# shuffle partitions.
MIN_BUCKETS = 64


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   extra: Column | None = None) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    if not keys and extra is None:
        raise ValueError("a join needs keys or a condition")
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, rk in renamed.items():
        r = r.withColumnRenamed(k, rk)
    cond = None
    for k, rk in renamed.items():
        c = left[k].eqNullSafe(r[rk])
        cond = c if cond is None else cond & c
    if extra is not None:
        cond = extra if cond is None else cond & extra
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())


def join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner", most: int = 100_000) -> DataFrame:
    """Adds the columns of ``groups``, one row per value of ``keys``, to the rows of ``df``.

    Up to ``most`` groups are broadcast, so a group with very many rows is not gathered in one task. More
    groups than that are joined by a shuffle. NULL keys are equal.
    """
    groups = materialize(df.sparkSession, groups, "groups")
    small = groups.limit(most + 1).count() <= most
    return null_safe_join(df, F.broadcast(groups) if small else groups, keys, how)


def default_buckets(df: DataFrame) -> int:
    """Buckets for a rank table: the session's shuffle partitions, at least ``MIN_BUCKETS``."""
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "0"
    return max(MIN_BUCKETS, int(parts))


def bucket_edges(df: DataFrame, value: str, buckets: int | None = None) -> list[float]:
    """Approximate quantile edges of ``value``: at most ``buckets - 1`` distinct finite doubles."""
    buckets = default_buckets(df) if buckets is None else buckets
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10_000).alias("e")).first()
    edges = row["e"] if row is not None else None
    return sorted(set(e for e in (edges or []) if e is not None and math.isfinite(e)))


def _with_bucket(df: DataFrame, value: str, edges: Sequence[float], out: str = "_b") -> DataFrame:
    """Adds ``out``: the bucket of ``value`` between sorted ``edges``.

    Buckets follow Spark's ordering of doubles, NaN after every number, so a value's
    bucket never decreases as the value grows. ML's ``Bucketizer`` finds it by binary search.
    """
    inner = sorted(set(float(e) for e in edges if math.isfinite(e)))
    if not inner:
        return df.withColumn(out, F.lit(0))
    splits = [-math.inf] + inner + [math.inf]
    tmp = f"{out}__v"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    res = b.transform(df.withColumn(tmp, F.col(value).cast("double")))
    return res.drop(tmp).withColumn(out, F.col(out).cast("int"))


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None,
                extra_aggs: Sequence[Column] = (), buckets: int | None = None,
                edges: Sequence[float] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rank table of the non-NULL values of ``value`` within groups ``by``.

    Returns ``(ranks, bucket_totals)``. ``ranks`` has one row per distinct
    ``(by..., value)`` with ``_c`` (rows or summed weight), ``_before`` (rows of the
    group with a smaller value), ``_n`` (rows of the group) and ``_b`` (bucket), plus
    ``extra_aggs``. ``bucket_totals`` has ``(by..., _b, _bt, _off, _n)``.
    """
    keys = list(by)
    w = F.col(weight) if weight else F.lit(1)
    base = df.where(F.col(value).isNotNull())
    if edges is None:
        edges = bucket_edges(base, value, buckets)
    counts = _with_bucket(base.groupBy(*keys, value).agg(F.sum(w).alias("_c"), *extra_aggs),
                          value, edges)
    inner = Window.partitionBy(*keys, "_b").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_in", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
    totals = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bt"))
    by_group = Window.partitionBy(*keys).orderBy("_b")
    totals = (totals
              .withColumn("_off", F.coalesce(
                  F.sum("_bt").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_n", F.sum("_bt").over(Window.partitionBy(*keys))))
    ranks = null_safe_join(counts, totals.select(*keys, "_b", "_off", "_n"), keys + ["_b"])
    ranks = ranks.withColumn("_before", F.col("_off") + F.col("_in")).drop("_off", "_in")
    return ranks, totals


def row_ranks(spark: SparkSession, df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Adds ``out``: the position of each row in ``order``, from 1 without gaps.

    Rows are dealt into ranges of the order and numbered within each range, so no task sorts
    the whole table. ``order`` must tell all rows apart.
    """
    dealt = materialize(spark, df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "row_ranks")
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.join(F.broadcast(offsets), "_range").withColumn(out, (place + F.col("_before")).cast("int"))
            .drop("_range", "_before"))


def percentile_rank(df: DataFrame, value: str, by: Sequence[str] = (),
                    out: str = "pct_rank") -> DataFrame:
    """Adds ``out`` = mean 1-based rank of ties / non-NULL rows of the group.

    NULL values get a NULL rank. This is pandas' ``rank(pct=True)`` with average ties.
    """
    keys = list(by)
    ranks, _ = value_ranks(df, value, keys)
    ranks = ranks.select(*keys, value,
                         ((F.col("_before") + (F.col("_c") + 1) / 2.0) / F.col("_n")).alias(out))
    return null_safe_join(df, ranks, keys + [value], how="left")


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      edges: Sequence[float] | None = None, weight: str | None = None) -> DataFrame:
    """Percentiles linearly interpolated between order statistics (NumPy's default).

    One row per group and prob: ``(by..., prob, n, value)`` where ``value`` is the
    order statistic at position ``(n - 1) * prob``, interpolated. Exact, and no group
    is collected into one task. ``weight`` (a whole number per row) lets one row stand
    for several equal values.
    """
    keys = list(by)
    ranks, totals = value_ranks(df, value, keys, weight=weight, edges=edges)
    groups = totals.select(*keys, "_n").dropDuplicates(keys) if keys else totals.select("_n").limit(1)
    targets = (groups
               .withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
               .withColumn("_pos", (F.col("_n") - 1) * F.col("prob"))
               .withColumn("_lo", F.floor("_pos").cast("long"))
               .withColumn("_hi", F.ceil("_pos").cast("long"))
               .withColumn("_k", F.explode(F.array("_lo", "_hi")))
               .dropDuplicates(keys + ["prob", "_k"]))
    # Find the bucket that holds each target position (a lookup in the small bucket
    # table, a bounded number of buckets per group), then the value inside that bucket.
    if keys:
        tb = null_safe_join(targets, totals.select(*keys, "_b", "_off", "_bt"), keys)
    else:
        tb = targets.join(F.broadcast(totals.select("_b", "_off", "_bt")),
                          (F.col("_k") >= F.col("_off")) & (F.col("_k") < F.col("_off") + F.col("_bt")))
    tb = tb.where((F.col("_k") >= F.col("_off")) & (F.col("_k") < F.col("_off") + F.col("_bt"))) \
        .drop("_off", "_bt")
    r = ranks.select(*keys, "_b", F.col(value).alias("_v"), "_before", "_c")
    hit = null_safe_join(tb, r, keys + ["_b"]).where(
        (F.col("_k") >= F.col("_before")) & (F.col("_k") < F.col("_before") + F.col("_c")))
    res = (hit.groupBy(*keys, "prob")
           .agg(F.first("_n").alias("n"), F.first("_pos").alias("_pos"),
                F.first("_lo").alias("_lo"),
                F.max(F.when(F.col("_k") == F.col("_lo"), F.col("_v").cast("double"))).alias("_vlo"),
                F.max(F.when(F.col("_k") == F.col("_hi"), F.col("_v").cast("double"))).alias("_vhi")))
    frac = F.col("_pos") - F.col("_lo")
    val = F.when(frac == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac)
    return res.select(*keys, "prob", F.col("n").cast("long").alias("n"), val.alias("value"))


def group_medians(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Median per group, the two middle values averaged for an even count."""
    keys = list(by)
    return exact_percentiles(df, value, [0.5], keys).select(*keys, F.col("value").alias(out))
