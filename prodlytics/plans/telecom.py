"""Mobile carrier: monthly usage, bills under two plans, overage and plan comparisons.

Usage records are de-duplicated by ``record_id``, rounded up per record (each call to a
minute, each data session to a megabyte), and aggregated once per subscriber and month.
The plan table is a fixed, tiny dimension (one row per plan), so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.functions.numeric import safe_div
from prodlytics.functions.text import trim_lower
from prodlytics.functions.timeparts import month_start
from prodlytics.operators.hypothesis import t_test_columns
from prodlytics.operators.shares import attach_row
from prodlytics.session import run_dir
from prodlytics.sources.sinks import write_table
from prodlytics.sources.tables import load


def monthly_usage_table(usage: DataFrame) -> DataFrame:
    """Calls, minutes, messages and megabytes per user and month from raw records."""
    u = usage.dropDuplicates(["record_id"])
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    is_call, is_sms, is_data = (F.col("service") == s for s in ("call", "sms", "data"))
    return (u.groupBy("user_id", month_start("used_on").alias("month"))
            .agg(F.count_if(is_call & (amount > 0)).alias("calls"),
                 F.coalesce(F.sum(F.when(is_call, F.ceil(amount))), F.lit(0)).cast("long").alias("minutes"),
                 F.count_if(is_sms).alias("messages"),
                 F.coalesce(F.sum(F.when(is_data, F.ceil(amount))), F.lit(0)).cast("long").alias("mb_used")))


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_usage_table(load(spark, data_dir, "usage_log"))


def _bill_cents(minutes, messages, mb, fee, min_inc, msg_inc, mb_inc, per_min, per_msg, per_gb) -> Column:
    """Bill in whole cents. The data term is rounded half to even to a cent, exactly:
    ``excess_mb * per_gb * 100 / 1024`` is a binary fraction, so the tie test is exact."""
    def over(used, inc):
        return F.greatest(F.lit(0), used - inc).cast("long")

    data_cents = F.rint(over(mb, mb_inc) * per_gb * 100 / 1024.0).cast("long")
    return (fee * 100 + over(minutes, min_inc) * per_min * 100 + over(messages, msg_inc) * per_msg * 100
            + data_cents)


def _plan_bill(prefix: str = "") -> Column:
    def p(c):
        return F.col(f"{prefix}{c}")

    return _bill_cents(F.col("minutes"), F.col("messages"), F.col("mb_used"), p("monthly_fee"),
                       p("minutes_included"), p("messages_included"), p("mb_included"),
                       p("per_minute"), p("per_message"), p("per_gb"))


def monthly_bills_table(usage: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly usage with plan and bill (decimal currency) per subscriber and month."""
    mu = monthly_usage_table(usage)
    j = mu.join(subscribers.select("user_id", "plan"), "user_id").join(F.broadcast(plans), "plan")
    cents = _plan_bill()
    return j.select("user_id", "month", "plan", "calls", "minutes", "messages", "mb_used",
                    (cents.cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("bill"))


def monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_bills_table(load(spark, data_dir, "usage_log"), load(spark, data_dir, "subscribers"),
                               load(spark, data_dir, "plans"))


def plan_revenue_t_test(spark: SparkSession, data_dir: str, bills: DataFrame | None = None) -> DataFrame:
    """Pooled-variance t-test of monthly bills, basic against premium."""
    b = monthly_bills(spark, data_dir) if bills is None else bills
    v = F.col("bill").cast("double")
    agg = b.agg(*[f(F.when(F.col("plan") == p, v)).alias(f"{n}_{p}")
                  for p in ("basic", "premium") for f, n in ((F.count, "n"), (F.avg, "mean"), (F.var_samp, "var"))])
    t = t_test_columns("n_basic", "mean_basic", "var_basic", "n_premium", "mean_premium", "var_premium")
    return agg.select("n_basic", "n_premium", "mean_basic", "mean_premium", t["t"].alias("t"),
                      t["df"].alias("df"), t["p_value"].alias("p_value"), t["reject"].alias("reject"))


def telecom_billing_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write monthly usage, monthly bills and the plan t-test; return the written bills."""
    target = output or run_dir(spark, "telecom_billing")
    write_table(monthly_usage(spark, data_dir), f"{target}/monthly_usage")
    write_table(monthly_bills(spark, data_dir), f"{target}/monthly_bills")
    bills = spark.read.parquet(f"{target}/monthly_bills")
    write_table(plan_revenue_t_test(spark, data_dir, bills), f"{target}/plan_t_test")
    return bills


def city_revenue_t_test(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """t-test of monthly bills of one city (default: most subscribers) against all others."""
    subs = load(spark, data_dir, "subscribers").select("user_id", trim_lower("city").alias("city"))
    if city is None:
        chosen = (subs.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("city").alias("c"))).alias("m"))
                  .select(F.col("m.c").alias("chosen")))
    else:
        chosen = spark.range(1).select(F.lit(city.strip().lower()).alias("chosen"))
    b = monthly_bills(spark, data_dir).join(subs, "user_id")
    b = attach_row(b, chosen)
    v = F.col("bill").cast("double")
    side = F.when(F.col("city") == F.col("chosen"), F.lit("a")).otherwise(F.lit("b"))
    b = b.withColumn("side", side)
    agg = b.groupBy().agg(F.first("chosen").alias("city"),
                          *[f(F.when(F.col("side") == s, v)).alias(f"{n}_{s}") for s in ("a", "b")
                            for f, n in ((F.count, "n"), (F.avg, "mean"), (F.var_samp, "var"))])
    t = t_test_columns("n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b")
    return agg.select("city", F.col("n_a").alias("n_city"), F.col("n_b").alias("n_other"),
                      F.col("mean_a").alias("mean_city"), F.col("mean_b").alias("mean_other"),
                      t["t"].alias("t"), t["df"].alias("df"), t["p_value"].alias("p_value"),
                      t["reject"].alias("reject"))


def overage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan and month: users over each limit, their mean excess, users better off elsewhere."""
    plans = load(spark, data_dir, "plans")
    bills = monthly_bills(spark, data_dir).join(F.broadcast(plans), "plan")
    other = plans.select(*[F.col(c).alias(f"o_{c}") for c in plans.columns])
    # The plan table is fixed and tiny; pairing each bill with the other plan is a lookup.
    j = bills.join(F.broadcast(other), F.col("plan") != F.col("o_plan"))
    own = _plan_bill()
    alt = _plan_bill("o_")

    def ex(used, inc):
        return F.when(F.col(used) > F.col(inc), F.col(used) - F.col(inc))

    return j.groupBy("plan", "month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("minutes") > F.col("minutes_included")).alias("over_minutes"),
        F.count_if(F.col("messages") > F.col("messages_included")).alias("over_messages"),
        F.count_if(F.col("mb_used") > F.col("mb_included")).alias("over_mb"),
        F.avg(ex("minutes", "minutes_included")).alias("mean_excess_minutes"),
        F.avg(ex("messages", "messages_included")).alias("mean_excess_messages"),
        F.avg(ex("mb_used", "mb_included")).alias("mean_excess_mb"),
        F.count_if(alt < own).alias("better_off_other"))


def usage_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and deviation of monthly minutes, messages and megabytes per plan."""
    b = monthly_bills(spark, data_dir)
    long = b.select("plan", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
        for m in ("minutes", "messages", "mb_used")])).alias("r")).select("plan", "r.*")
    return long.groupBy("plan", "measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("variance"),
        F.stddev_samp("v").alias("std"))


def subscriber_churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers who churned per plan and age band."""
    s = load(spark, data_dir, "subscribers")
    band = (F.when(F.col("age") < 30, "<30").when(F.col("age") < 50, "30-49")
            .when(F.col("age") >= 50, "50+"))
    return (s.groupBy("plan", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("subscribers"), F.count("churn_date").alias("churned"))
            .withColumn("rate", safe_div("churned", "subscribers")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SUBSCRIBER_MONTHLY_USAGE_SQL = """
SELECT user_id, CAST(date_trunc('month', used_on) AS DATE) AS month,
       count(*) FILTER (WHERE service = 'call' AND coalesce(amount, 0) > 0) AS calls,
       CAST(coalesce(sum(CASE WHEN service = 'call' THEN ceil(coalesce(amount, 0)) END), 0) AS BIGINT) AS minutes,
       count(*) FILTER (WHERE service = 'sms') AS messages,
       CAST(coalesce(sum(CASE WHEN service = 'data' THEN ceil(coalesce(amount, 0)) END), 0) AS BIGINT) AS mb_used
FROM (SELECT * FROM usage_log QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
GROUP BY 1, 2
"""

_CENTS = ("(monthly_fee * 100 + greatest(0, minutes - minutes_included) * per_minute * 100"
          " + greatest(0, messages - messages_included) * per_message * 100"
          " + round_even(greatest(0, mb_used - mb_included) * per_gb * 100 / 1024.0, 0))")

MONTHLY_BILLS_SQL = "WITH mu AS (" + SUBSCRIBER_MONTHLY_USAGE_SQL + f"""),
j AS (SELECT mu.*, p.* FROM mu JOIN subscribers s ON mu.user_id = s.user_id JOIN plans p ON p.plan = s.plan)
SELECT user_id, month, plan, calls, minutes, messages, mb_used,
       CAST({_CENTS} / 100 AS DECIMAL(12, 2)) AS bill
FROM j
"""

PLAN_OVERAGE_SQL = "WITH mu AS (" + SUBSCRIBER_MONTHLY_USAGE_SQL + f"""),
j AS (SELECT mu.*, p.*, {_CENTS} AS own FROM mu JOIN subscribers s ON mu.user_id = s.user_id
      JOIN plans p ON p.plan = s.plan),
k AS (SELECT j.*, ({_CENTS.replace('monthly_fee', 'o.monthly_fee').replace('minutes_included', 'o.minutes_included')
                    .replace('messages_included', 'o.messages_included').replace('mb_included', 'o.mb_included')
                    .replace('per_minute', 'o.per_minute').replace('per_message', 'o.per_message')
                    .replace('per_gb', 'o.per_gb')}) AS alt
      FROM j JOIN plans o ON o.plan <> j.plan)
SELECT plan, month, count(*) AS users, count(*) FILTER (WHERE minutes > minutes_included) AS over_minutes,
       count(*) FILTER (WHERE messages > messages_included) AS over_messages, count(*) FILTER (WHERE mb_used > mb_included) AS over_mb,
       avg(CASE WHEN minutes > minutes_included THEN minutes - minutes_included END) AS mean_excess_minutes,
       avg(CASE WHEN messages > messages_included THEN messages - messages_included END) AS mean_excess_messages,
       avg(CASE WHEN mb_used > mb_included THEN mb_used - mb_included END) AS mean_excess_mb,
       count(*) FILTER (WHERE alt < own) AS better_off_other
FROM k GROUP BY 1, 2
"""

PLAN_USAGE_MOMENTS_SQL = "WITH b AS (" + MONTHLY_BILLS_SQL + """),
l AS (SELECT plan, 'minutes' AS measure, CAST(minutes AS DOUBLE) AS v FROM b
      UNION ALL SELECT plan, 'messages', CAST(messages AS DOUBLE) FROM b
      UNION ALL SELECT plan, 'mb_used', CAST(mb_used AS DOUBLE) FROM b)
SELECT plan, measure, count(v) AS n, avg(v) AS mean, var_samp(v) AS variance, stddev_samp(v) AS std
FROM l GROUP BY 1, 2
"""

PLAN_AGE_CHURN_SQL = """
SELECT plan, CASE WHEN age < 30 THEN '<30' WHEN age < 50 THEN '30-49' WHEN age >= 50 THEN '50+' END AS age_band,
       count(*) AS subscribers, count(churn_date) AS churned, count(churn_date) / count(*) AS rate
FROM subscribers GROUP BY 1, 2
"""
