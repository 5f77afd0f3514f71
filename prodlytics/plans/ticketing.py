"""Ticketing site: active users, sessions, cohorts, unit economics and marketing return.

Inputs are the ``visits`` (sessions with ad source), ``purchases`` (orders) and
``ad_costs`` (daily spend per source) tables. All calendar keys are UTC. Every job
reduces rows to per-user or per-user-period aggregates before it shuffles by user, so
a heavy user costs one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.numeric import safe_div
from prodlytics.functions.timeparts import (month_start, months_between_starts, period_key,
                                            seconds_between, utc_date, utc_month)
from prodlytics.operators.cohorts import retention_table, user_periods, with_age
from prodlytics.operators.intervals import most_open
from prodlytics.operators.profiling import deduplicate, duplicate_report
from prodlytics.operators.ranks import exact_percentiles, null_safe_join
from prodlytics.operators.shares import attach_row
from prodlytics.session import run_dir
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import load

GRAINS = ("day", "week", "month")


def _visits(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "visits").distinct()


def _purchases(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "purchases").distinct()


def active_users(spark: SparkSession, data_dir: str, grains: Sequence[str] = GRAINS,
                 by: Sequence[str] = ()) -> DataFrame:
    """Distinct visitors per day, ``YYYY-WW`` week and month of visit start.

    The mean of ``users`` over a grain's rows is DAU, WAU or MAU. Each visit is
    expanded to one key per grain, then one grouped distinct count covers all grains.
    """
    v = load(spark, data_dir, "visits").select(*by, "uid", utc_date("start_ts").alias("d"))
    keyed = v.select(*by, "uid", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_key("d", g).alias("period")) for g in grains
    ])).alias("k")).select(*by, "uid", "k.grain", "k.period")
    return keyed.groupBy(*by, "grain", "period").agg(F.count_distinct("uid").alias("users"))


def store_daily_visitors(visits: DataFrame, path: str, precision: int = 12) -> None:
    """Write one small summary of its visitors for each UTC day in ``visits`` to the table at ``path``.

    The summaries are HyperLogLog sketches, which merge without counting anybody twice. Days that are already
    stored are replaced, all others stay as they are. The usual error is 1.04 / sqrt(2 ** ``precision``), 1.6 %.
    """
    days = visits.groupBy(utc_date("start_ts").alias("day")).agg(F.hll_sketch_agg("uid", precision).alias("visitors"))
    days.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def estimated_active_users(stored: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Visitors per day, week and month, estimated from stored daily summaries (``day, visitors``) alone."""
    periods = stored.select("visitors", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_key("day", g).alias("period")) for g in grains])).alias("p"))
    return periods.groupBy("p.grain", "p.period").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("users"))


def daily_visitor_sketches(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the visitors of every day as sketches and estimate active users from them."""
    path = output or run_dir(spark, "daily_visitors")
    store_daily_visitors(load(spark, data_dir, "visits"), path)
    return estimated_active_users(spark.read.schema("visitors binary, day date").parquet(path))


def metrics_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active visitors, sessions and mean signed session length per device and period."""
    v = _visits(spark, data_dir).select(
        "device", "uid", utc_date("start_ts").alias("d"),
        seconds_between("start_ts", "end_ts").alias("len"))
    keyed = v.select("device", "uid", "len", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_key("d", g).alias("period")) for g in GRAINS
    ])).alias("k")).select("device", "uid", "len", "k.grain", "k.period")
    return keyed.groupBy("device", "grain", "period").agg(
        F.count_distinct("uid").alias("users"), F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("len").cast("double")).alias("mean_seconds"))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, distinct visitors and sessions per visitor for each day."""
    v = _visits(spark, data_dir)
    return (v.groupBy(utc_date("start_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("uid").alias("users"))
            .withColumn("sessions_per_user", safe_div("sessions", "users")))


def peak_open_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits open during each UTC hour, the most at one instant, and the first such instant."""
    v = _visits(spark, data_dir).select(F.unix_micros("start_ts").alias("from"), F.unix_micros("end_ts").alias("to"))
    return most_open(v, "from", "to").select(
        F.timestamp_micros("period_start").alias("hour"), F.col("open").alias("visits"), "peak", F.timestamp_micros("peak_at").alias("peak_at"))


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact median and all modes of signed session length in seconds."""
    lens = _visits(spark, data_dir).select(seconds_between("start_ts", "end_ts").alias("len"))
    stats = lens.agg(F.count(F.lit(1)).alias("sessions"),
                     F.avg(F.col("len").cast("double")).alias("mean_seconds"))
    median = exact_percentiles(lens, "len", [0.5]).select(F.col("value").alias("median_seconds"))
    counts = lens.groupBy("len").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.max("n").alias("n"))
    modes = (counts.join(F.broadcast(top), "n")
             .agg(F.array_sort(F.collect_list("len")).alias("modes")))
    return (attach_row(attach_row(stats, median, "left"), modes, "left")
            .select("sessions", "mean_seconds", "median_seconds", "modes"))


def cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-visit month cohort that visits in each later month."""
    v = load(spark, data_dir, "visits")
    pairs = user_periods(v, "uid", utc_month("start_ts"))
    return retention_table(pairs, "month").select(
        F.col("cohort").alias("cohort_month"), "age", "users", "cohort_users", "retention")


def cohort_activity(spark: SparkSession, data_dir: str, source: str = "purchases") -> DataFrame:
    """Distinct active users by first-activity month and calendar month."""
    if source == "purchases":
        df, ts = load(spark, data_dir, "purchases"), "buy_ts"
    elif source == "visits":
        df, ts = load(spark, data_dir, "visits"), "start_ts"
    else:
        raise ValueError(f"unknown source {source!r}")
    pairs = user_periods(df, "uid", utc_month(ts))
    return (pairs.groupBy(F.col("cohort").alias("cohort_month"), F.col("period").alias("month"))
            .agg(F.count(F.lit(1)).alias("users")))


def _first_visit(spark, data_dir) -> DataFrame:
    """Per visitor: first visit month and date, and the source of the earliest visit."""
    v = load(spark, data_dir, "visits")
    first = v.groupBy("uid").agg(F.min(F.struct("start_ts", "source_id")).alias("f"))
    return first.select("uid", utc_month("f.start_ts").alias("first_visit_month"),
                        utc_date("f.start_ts").alias("first_visit_date"),
                        F.col("f.source_id").alias("source_id"))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of each first-visit cohort per month of age, relative to the cohort's age-0 buyers."""
    p = load(spark, data_dir, "purchases")
    bm = p.select("uid", utc_month("buy_ts").alias("period")).distinct()
    pairs = bm.join(_first_visit(spark, data_dir).select(
        "uid", F.col("first_visit_month").alias("cohort")), "uid")
    return retention_table(pairs, "month", "buyers", "base_buyers", "ratio").select(
        F.col("cohort").alias("cohort_month"), "age", "buyers", "base_buyers", "ratio")


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by whole days from first visit to first purchase (possibly negative)."""
    p = load(spark, data_dir, "purchases")
    fp = p.groupBy("uid").agg(F.min("buy_ts").alias("t"))
    joined = fp.join(_first_visit(spark, data_dir), "uid")
    return (joined.groupBy(F.datediff(utc_date("t"), F.col("first_visit_date")).alias("days"))
            .agg(F.count(F.lit(1)).alias("buyers")))


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly buyers, orders, revenue, mean order value with and without zero orders."""
    p = _purchases(spark, data_dir)
    return (p.groupBy(utc_month("buy_ts").alias("month"))
            .agg(F.count_distinct("uid").alias("buyers"), F.count(F.lit(1)).alias("orders"),
                 F.sum("revenue").alias("revenue"),
                 F.avg(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("mean_order_nonzero"))
            .withColumn("mean_order", safe_div("revenue", "orders"))
            .select("month", "buyers", "orders", "revenue", "mean_order", "mean_order_nonzero"))


def _buyer_months(spark, data_dir) -> DataFrame:
    """Per buyer and purchase month: revenue and orders, with the first-purchase cohort and age."""
    p = _purchases(spark, data_dir)
    pairs = user_periods(p, "uid", utc_month("buy_ts"),
                         [F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")])
    return with_age(pairs, "month")


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cohort buyer by first-purchase cohort and age, per month and cumulative."""
    cells = (_buyer_months(spark, data_dir).groupBy("cohort", "age")
             .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("buyers")))
    w = Window.partitionBy("cohort")
    size = F.max(F.when(F.col("age") == 0, F.col("buyers"))).over(w)
    cum = F.sum("revenue").over(w.orderBy("age").rowsBetween(Window.unboundedPreceding, 0))
    return cells.select(F.col("cohort").alias("cohort_month"), "age",
                        size.cast("long").alias("cohort_size"), "revenue",
                        safe_div("revenue", size).alias("ltv"), safe_div(cum, size).alias("cum_ltv"))


def cohort_revenue_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per buyer active at each age of a first-purchase cohort."""
    cells = (_buyer_months(spark, data_dir).groupBy("cohort", "age")
             .agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue")))
    return cells.select(F.col("cohort").alias("cohort_month"), "age", "buyers", "revenue",
                        safe_div("revenue", "buyers").alias("revenue_per_buyer"))


def _monthly_spend(spark, data_dir, by_source: bool) -> DataFrame:
    c = load(spark, data_dir, "ad_costs")
    keys = (["source_id"] if by_source else []) + [month_start("cost_date").alias("month")]
    return c.groupBy(*keys).agg(F.sum("costs").alias("spend"), F.count(F.lit(1)).alias("cost_rows"))


def cohort_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per new buyer for each first-purchase month, plus a whole-period row."""
    first = (load(spark, data_dir, "purchases").groupBy("uid")
             .agg(utc_month(F.min("buy_ts")).alias("month")))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_buyers"))
    spend = _monthly_spend(spark, data_dir, False).select("month", "spend")
    monthly = (new.join(spend, "month", "full")
               .select(F.col("month").alias("cohort_month"),
                       F.coalesce("spend", F.lit(0.0)).alias("spend"),
                       F.coalesce("new_buyers", F.lit(0)).cast("long").alias("new_buyers")))
    total = monthly.agg(F.lit(None).cast("date").alias("cohort_month"),
                        F.sum("spend").alias("spend"), F.sum("new_buyers").alias("new_buyers"))
    return monthly.unionByName(total).withColumn("cac", safe_div("spend", "new_buyers"))


def marketing_spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and cost rows per source and month, per source, per month and in total."""
    c = load(spark, data_dir, "ad_costs")
    return (c.cube("source_id", month_start("cost_date").alias("month"))
            .agg(F.sum("costs").alias("spend"), F.count(F.lit(1)).alias("days")))


def attribute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per ad source and month, each order credited to the day's first visit.

    Visits are reduced to one row per buyer-day (the earliest visit, ties to the smallest
    source) before the join, so an order is credited once however many visits that day.
    Orders without a same-day visit keep a NULL source.
    """
    v = _visits(spark, data_dir)
    day_source = (v.groupBy("uid", utc_date("start_ts").alias("day"))
                  .agg(F.min(F.struct("start_ts", "source_id")).alias("f"))
                  .select("uid", "day", F.col("f.source_id").alias("source_id")))
    p = _purchases(spark, data_dir).withColumn("day", utc_date("buy_ts"))
    credited = p.join(day_source, ["uid", "day"], "left")
    return (credited.groupBy("source_id", utc_month("buy_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))


def romi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per buyer, CAC and ROMI by ad source, buyer cohort month and age."""
    buyers = _buyer_months(spark, data_dir).join(
        _first_visit(spark, data_dir).select("uid", "source_id"), "uid")
    cells = (buyers.groupBy("source_id", F.col("cohort").alias("cohort_month"), "age")
             .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("_active")))
    size = (buyers.where(F.col("age") == 0)
            .groupBy("source_id", F.col("cohort").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("buyers")))
    spend = _monthly_spend(spark, data_dir, True).select(
        "source_id", F.col("month").alias("cohort_month"), "spend")
    w = Window.partitionBy("source_id", "cohort_month").orderBy("age") \
        .rowsBetween(Window.unboundedPreceding, 0)
    out = (cells.join(size, ["source_id", "cohort_month"])
           .join(spend, ["source_id", "cohort_month"], "left")
           .withColumn("ltv", safe_div(F.sum("revenue").over(w), "buyers"))
           .withColumn("cac", safe_div("spend", "buyers")))
    return out.select("source_id", "cohort_month", "age", "buyers", "revenue", "ltv", "cac",
                      F.try_divide("ltv", F.when(F.col("cac") != 0, F.col("cac"))).alias("romi"))


def ticketing_romi_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the ROMI report by source, cohort month and age and return the written table."""
    return materialize(spark, romi_report(spark, data_dir), "ticketing_romi", output)


def romi_mean_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cumulative ROMI by source and cohort age over the cohorts reaching that age."""
    r = romi_report(spark, data_dir)
    return (r.groupBy("source_id", "age")
            .agg(F.count("romi").alias("cohorts"), F.avg("romi").alias("mean_romi"))
            .withColumn("paid_off", F.col("mean_romi") >= 1.0))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str,
                             probs: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate order-value quantiles per month (rank error about ``1 / accuracy``)."""
    p = _purchases(spark, data_dir)
    q = p.groupBy(utc_month("buy_ts").alias("month")).agg(
        F.percentile_approx("revenue", [float(x) for x in probs], accuracy).alias("v"))
    return q.select("month", F.posexplode("v").alias("i", "value")).select(
        "month", F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("i") + 1).alias("prob"),
        "value")


def deduplicate_rows(spark: SparkSession, data_dir: str, table: str = "visits",
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of a table (or of a projection of it)."""
    return deduplicate(load(spark, data_dir, table), columns)


def duplicate_groups(spark: SparkSession, data_dir: str, table: str = "visits",
                     keys: Sequence[str] | None = None) -> DataFrame:
    """Groups of repeated rows of a table with their number of copies."""
    return duplicate_report(load(spark, data_dir, table), keys)


def ticketing_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticketing analysis in one long table of ``(section, metric, key, value)``.

    Sections: mean DAU/WAU/MAU, sessions per user per day, session length, month-1
    retention per cohort, purchase timing, monthly order value, spend per source, LTV
    after six months, CAC overall and the ROMI curve per source. Each section reuses the
    jobs above; this report only reshapes their results.
    """
    au = active_users(spark, data_dir)
    parts = [
        au.groupBy("grain").agg(F.avg("users").alias("value"))
          .select(F.lit("activity").alias("section"), F.concat(F.lit("mean_users_per_"), "grain")
                  .alias("metric"), F.lit(None).cast("string").alias("key"), "value"),
        sessions_per_user(spark, data_dir).agg(F.avg("sessions_per_user").alias("value"))
          .select(F.lit("activity").alias("section"), F.lit("mean_sessions_per_user").alias("metric"),
                  F.lit(None).cast("string").alias("key"), "value"),
        session_duration(spark, data_dir).select(
            F.lit("sessions").alias("section"), F.explode(F.array(
                F.struct(F.lit("mean_seconds").alias("m"), F.col("mean_seconds").alias("v")),
                F.struct(F.lit("median_seconds").alias("m"), F.col("median_seconds").alias("v")),
                F.struct(F.lit("mode_seconds").alias("m"),
                         F.element_at("modes", 1).cast("double").alias("v")))).alias("x"))
          .select("section", F.col("x.m").alias("metric"), F.lit(None).cast("string").alias("key"),
                  F.col("x.v").alias("value")),
        cohort_retention_monthly(spark, data_dir).where("age = 1").select(
            F.lit("retention").alias("section"), F.lit("month_1_retention").alias("metric"),
            F.date_format("cohort_month", "yyyy-MM").alias("key"), F.col("retention").alias("value")),
        time_to_first_purchase(spark, data_dir).select(
            F.lit("conversion").alias("section"), F.lit("buyers_by_days_to_first_purchase").alias("metric"),
            F.col("days").cast("string").alias("key"), F.col("buyers").cast("double").alias("value")),
        purchase_summary(spark, data_dir).select(
            F.lit("orders").alias("section"), F.lit("mean_order").alias("metric"),
            F.date_format("month", "yyyy-MM").alias("key"), F.col("mean_order").alias("value")),
        marketing_spend_cube(spark, data_dir).where("month IS NULL").select(
            F.lit("marketing").alias("section"), F.lit("spend").alias("metric"),
            F.col("source_id").cast("string").alias("key"), F.col("spend").alias("value")),
        cohort_ltv(spark, data_dir).where("age = 5").select(
            F.lit("economics").alias("section"), F.lit("ltv_6_months").alias("metric"),
            F.date_format("cohort_month", "yyyy-MM").alias("key"), F.col("cum_ltv").alias("value")),
        cohort_cac(spark, data_dir).where("cohort_month IS NULL").select(
            F.lit("economics").alias("section"), F.lit("cac_overall").alias("metric"),
            F.lit(None).cast("string").alias("key"), F.col("cac").alias("value")),
        romi_mean_curve(spark, data_dir).select(
            F.lit("economics").alias("section"), F.lit("mean_romi").alias("metric"),
            F.format_string("source %d age %d", "source_id", "age").alias("key"),
            F.col("mean_romi").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states the result of the job of the same subject over the raw tables,
# registered as views under their table names; the tests compare the two.

ACTIVE_VISITORS_SQL = """
WITH v AS (SELECT uid, CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM visits)
SELECT 'day' AS grain, strftime(d, '%Y-%m-%d') AS period, count(DISTINCT uid) AS users FROM v GROUP BY 1, 2
UNION ALL SELECT 'week', strftime(d, '%Y-%W'), count(DISTINCT uid) FROM v GROUP BY 1, 2
UNION ALL SELECT 'month', strftime(d, '%Y-%m'), count(DISTINCT uid) FROM v GROUP BY 1, 2
"""

DEVICE_ACTIVITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
x AS (SELECT device, uid, CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS d,
             floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0) AS len FROM v)
SELECT device, 'day' AS grain, strftime(d, '%Y-%m-%d') AS period, count(DISTINCT uid) AS users,
       count(*) AS sessions, avg(len) AS mean_seconds FROM x GROUP BY 1, 2, 3
UNION ALL SELECT device, 'week', strftime(d, '%Y-%W'), count(DISTINCT uid), count(*), avg(len) FROM x GROUP BY 1, 2, 3
UNION ALL SELECT device, 'month', strftime(d, '%Y-%m'), count(DISTINCT uid), count(*), avg(len) FROM x GROUP BY 1, 2, 3
"""

DAILY_SESSIONS_PER_VISITOR_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits)
SELECT CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions, count(DISTINCT uid) AS users,
       count(*) / count(DISTINCT uid) AS sessions_per_user
FROM v GROUP BY 1
"""

SESSION_LENGTH_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
l AS (SELECT CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0) AS BIGINT) AS len FROM v),
c AS (SELECT len, count(*) AS n FROM l GROUP BY len)
SELECT (SELECT count(*) FROM l) AS sessions, (SELECT avg(len) FROM l) AS mean_seconds,
       (SELECT quantile_cont(len, 0.5) FROM l) AS median_seconds,
       (SELECT list(len ORDER BY len) FROM c WHERE n = (SELECT max(n) FROM c)) AS modes
"""

MONTHLY_VISITOR_RETENTION_SQL = """
WITH um AS (SELECT DISTINCT uid, CAST(date_trunc('month', start_ts AT TIME ZONE 'UTC') AS DATE) AS m FROM visits),
c AS (SELECT uid, min(m) AS cohort FROM um GROUP BY uid),
cells AS (SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, um.m) AS INTEGER) AS age,
                 count(*) AS users
          FROM um JOIN c USING (uid) GROUP BY 1, 2)
SELECT cohort_month, age, users,
       max(CASE WHEN age = 0 THEN users END) OVER (PARTITION BY cohort_month) AS cohort_users,
       users / max(CASE WHEN age = 0 THEN users END) OVER (PARTITION BY cohort_month) AS retention
FROM cells
"""

BUYER_COHORT_MATRIX_SQL = """
WITH um AS (SELECT DISTINCT uid, CAST(date_trunc('month', buy_ts AT TIME ZONE 'UTC') AS DATE) AS m FROM purchases),
c AS (SELECT uid, min(m) AS cohort FROM um GROUP BY uid)
SELECT c.cohort AS cohort_month, um.m AS month, count(*) AS users FROM um JOIN c USING (uid) GROUP BY 1, 2
"""

FIRST_VISIT_BUYER_RETENTION_SQL = """
WITH fv AS (SELECT uid, CAST(date_trunc('month', (min(start_ts) AT TIME ZONE 'UTC')) AS DATE) AS cohort
            FROM visits GROUP BY uid),
bm AS (SELECT DISTINCT uid, CAST(date_trunc('month', buy_ts AT TIME ZONE 'UTC') AS DATE) AS m FROM purchases),
cells AS (SELECT fv.cohort AS cohort_month, CAST(date_diff('month', fv.cohort, bm.m) AS INTEGER) AS age,
                 count(*) AS buyers FROM bm JOIN fv USING (uid) GROUP BY 1, 2),
b AS (SELECT *, coalesce(max(CASE WHEN age = 0 THEN buyers END) OVER (PARTITION BY cohort_month), 0) AS base_buyers
      FROM cells)
SELECT cohort_month, age, buyers, base_buyers, buyers / nullif(base_buyers, 0) AS ratio FROM b
"""

DAYS_TO_FIRST_PURCHASE_SQL = """
WITH fv AS (SELECT uid, CAST((min(start_ts) AT TIME ZONE 'UTC') AS DATE) AS d FROM visits GROUP BY uid),
fp AS (SELECT uid, CAST((min(buy_ts) AT TIME ZONE 'UTC') AS DATE) AS d FROM purchases GROUP BY uid)
SELECT CAST(fp.d - fv.d AS INTEGER) AS days, count(*) AS buyers FROM fp JOIN fv USING (uid) GROUP BY 1
"""

MONTHLY_ORDER_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT CAST(date_trunc('month', buy_ts AT TIME ZONE 'UTC') AS DATE) AS month, count(DISTINCT uid) AS buyers,
       count(*) AS orders, sum(revenue) AS revenue, sum(revenue) / count(*) AS mean_order,
       avg(CASE WHEN revenue > 0 THEN revenue END) AS mean_order_nonzero
FROM p GROUP BY 1
"""

_BUYER_MONTHS = """
p AS (SELECT DISTINCT * FROM purchases),
pm AS (SELECT uid, CAST(date_trunc('month', buy_ts AT TIME ZONE 'UTC') AS DATE) AS m, sum(revenue) AS rev
       FROM p GROUP BY 1, 2),
co AS (SELECT uid, min(m) AS cohort FROM pm GROUP BY uid),
bm AS (SELECT pm.uid, co.cohort, CAST(date_diff('month', co.cohort, pm.m) AS INTEGER) AS age, pm.rev
       FROM pm JOIN co USING (uid))
"""

COHORT_LIFETIME_VALUE_SQL = "WITH " + _BUYER_MONTHS + """,
cells AS (SELECT cohort AS cohort_month, age, sum(rev) AS revenue FROM bm GROUP BY 1, 2),
sz AS (SELECT cohort AS cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT cohort_month, age, cohort_size, revenue, revenue / cohort_size AS ltv,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / cohort_size AS cum_ltv
FROM cells JOIN sz USING (cohort_month)
"""

COHORT_REVENUE_PER_ACTIVE_BUYER_SQL = "WITH " + _BUYER_MONTHS + """
SELECT cohort AS cohort_month, age, count(*) AS buyers, sum(rev) AS revenue, sum(rev) / count(*) AS revenue_per_buyer
FROM bm GROUP BY 1, 2
"""

COHORT_ACQUISITION_COST_SQL = """
WITH f AS (SELECT uid, CAST(date_trunc('month', (min(buy_ts) AT TIME ZONE 'UTC')) AS DATE) AS month
           FROM purchases GROUP BY uid),
nb AS (SELECT month, count(*) AS new_buyers FROM f GROUP BY 1),
sp AS (SELECT CAST(date_trunc('month', cost_date) AS DATE) AS month, sum(costs) AS spend FROM ad_costs GROUP BY 1),
m AS (SELECT coalesce(nb.month, sp.month) AS cohort_month, coalesce(sp.spend, 0.0) AS spend,
             coalesce(nb.new_buyers, 0) AS new_buyers
      FROM nb FULL OUTER JOIN sp ON nb.month = sp.month)
SELECT cohort_month, spend, new_buyers, spend / nullif(new_buyers, 0) AS cac FROM m
UNION ALL
SELECT NULL, sum(spend), CAST(sum(new_buyers) AS BIGINT), sum(spend) / nullif(sum(new_buyers), 0) FROM m
"""

SPEND_CUBE_SQL = """
SELECT source_id, CAST(date_trunc('month', cost_date) AS DATE) AS month, sum(costs) AS spend, count(*) AS days
FROM ad_costs GROUP BY CUBE (source_id, CAST(date_trunc('month', cost_date) AS DATE))
"""

SAME_DAY_ATTRIBUTION_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits), p AS (SELECT DISTINCT * FROM purchases),
ds AS (SELECT uid, CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS day,
              first(source_id ORDER BY start_ts, source_id) AS source_id
       FROM v GROUP BY 1, 2)
SELECT ds.source_id, CAST(date_trunc('month', p.buy_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS orders, sum(p.revenue) AS revenue
FROM p LEFT JOIN ds ON p.uid = ds.uid AND CAST(p.buy_ts AT TIME ZONE 'UTC' AS DATE) = ds.day
GROUP BY 1, 2
"""

SOURCE_COHORT_ROMI_SQL = "WITH " + _BUYER_MONTHS + """,
v AS (SELECT DISTINCT * FROM visits),
us AS (SELECT uid, first(source_id ORDER BY start_ts, source_id) AS source_id FROM v GROUP BY uid),
b AS (SELECT bm.*, us.source_id FROM bm JOIN us USING (uid)),
cells AS (SELECT source_id, cohort AS cohort_month, age, sum(rev) AS revenue FROM b GROUP BY 1, 2, 3),
sz AS (SELECT source_id, cohort AS cohort_month, count(DISTINCT uid) AS buyers FROM b GROUP BY 1, 2),
sp AS (SELECT source_id, CAST(date_trunc('month', cost_date) AS DATE) AS cohort_month, sum(costs) AS spend
       FROM (SELECT DISTINCT * FROM ad_costs) GROUP BY 1, 2),
r AS (SELECT source_id, cohort_month, age, buyers, revenue,
             sum(revenue) OVER (PARTITION BY source_id, cohort_month ORDER BY age
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / buyers AS ltv,
             spend / buyers AS cac
      FROM cells JOIN sz USING (source_id, cohort_month) LEFT JOIN sp USING (source_id, cohort_month))
SELECT source_id, cohort_month, age, buyers, revenue, ltv, cac, ltv / nullif(cac, 0) AS romi FROM r
"""

MEAN_ROMI_CURVE_SQL = "WITH rr AS (" + SOURCE_COHORT_ROMI_SQL + """)
SELECT source_id, age, count(romi) AS cohorts, avg(romi) AS mean_romi, avg(romi) >= 1 AS paid_off
FROM rr GROUP BY 1, 2
"""

DISTINCT_VISITS_SQL = "SELECT DISTINCT uid, device, source_id, start_ts AT TIME ZONE 'UTC' AS start_ts, " \
                      "end_ts AT TIME ZONE 'UTC' AS end_ts FROM visits"

REPEATED_VISITS_SQL = """
SELECT uid, device, source_id, start_ts AT TIME ZONE 'UTC' AS start_ts, end_ts AT TIME ZONE 'UTC' AS end_ts,
       count(*) AS copies
FROM visits GROUP BY uid, device, source_id, start_ts, end_ts HAVING count(*) >= 2
"""
