"""Experiment analysis: enrolment hygiene, arm balance, funnels per arm and significance tests.

Membership comes from ``test_members``; a user listed in two arms of the same test is
contaminated and is left out of that test's comparisons. Tests reduce the data to a
few counts per arm, so any number of steps and pairs is evaluated in one small
column expression after one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.numeric import pct, safe_div
from prodlytics.functions.text import canonical_event_name
from prodlytics.functions.timeparts import utc_date
from prodlytics.operators.hypothesis import mann_whitney, z_test_columns
from prodlytics.operators.intervals import overlap_join
from prodlytics.operators.ranks import exact_percentiles, null_safe_join
from prodlytics.operators.shares import attach_row, with_share
from prodlytics.plans.app import FUNNEL_STEPS, user_flags
from prodlytics.session import run_dir
from prodlytics.sources.app_events import CLEAN_EVENTS_SQL, good_events
from prodlytics.sources.sinks import materialize, write_table
from prodlytics.sources.tables import load

CHECKOUT = "checkout_v2"
ONBOARDING = "onboarding_aab"
MULTI_ARM = "*multi*"


def arm_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user_id, test_name): smallest arm and number of distinct arms listed."""
    tm = load(spark, data_dir, "test_members")
    # The set of a user's arms in a test is bounded by the test's arms: one shuffle.
    sets = tm.groupBy("user_id", "test_name").agg(F.collect_set("arm").alias("_arms"))
    return sets.select("user_id", "test_name", F.array_min("_arms").alias("arm"),
                       F.size("_arms").cast("long").alias("arms"))


def clean_members(spark: SparkSession, data_dir: str, test_name: str | None = None) -> DataFrame:
    """Members listed in exactly one arm of their test: ``(user_id, test_name, arm)``."""
    a = arm_assignments(spark, data_dir)
    if test_name is not None:
        a = a.where(F.col("test_name") == test_name)
    return a.where(F.col("arms") == 1).select("user_id", "test_name", "arm")


def first_arm_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_assignments(spark, data_dir)


def group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and share per arm of each test; users in several arms form ``*multi*``."""
    a = arm_assignments(spark, data_dir)
    arm = F.when(F.col("arms") > 1, F.lit(MULTI_ARM)).otherwise(F.col("arm"))
    counts = a.groupBy("test_name", arm.alias("arm")).agg(F.count(F.lit(1)).alias("users"))
    return with_share(counts, "users", "share", ["test_name"])


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users shared by every unordered pair of (test, arm) groups, zero pairs included.

    Each user's groups become one sorted array; users are counted per distinct array
    (few distinct combinations), and only those combinations are expanded into pairs,
    so no per-user pair list is ever built.
    """
    tm = load(spark, data_dir, "test_members")
    g = F.struct(F.col("test_name").alias("t"), F.col("arm").alias("a"))
    combos = (tm.groupBy("user_id").agg(F.array_sort(F.collect_set(g)).alias("gs"))
              .groupBy("gs").agg(F.count(F.lit(1)).alias("n")))
    pairs_expr = ("flatten(transform(sequence(0, size({a}) - 1), i -> "
                  "transform(filter(sequence(0, size({a}) - 1), j -> j > i), "
                  "j -> struct({a}[i] AS x, {a}[j] AS y))))")
    shared = (combos.select("n", F.explode(F.expr(pairs_expr.format(a="gs"))).alias("p"))
              .groupBy("p").agg(F.sum("n").alias("users")))
    groups = tm.select(g.alias("g")).distinct().agg(F.array_sort(F.collect_list("g")).alias("gs"))
    all_pairs = groups.select(F.explode(F.expr(pairs_expr.format(a="gs"))).alias("p"))
    return (all_pairs.join(shared, "p", "left")
            .select(F.col("p.x.t").alias("test_a"), F.col("p.x.a").alias("arm_a"),
                    F.col("p.y.t").alias("test_b"), F.col("p.y.a").alias("arm_b"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def exclude_concurrent(spark: SparkSession, data_dir: str, test_name: str = CHECKOUT) -> DataFrame:
    """Distinct (user_id, arm) of a test whose user is in no other test."""
    tm = load(spark, data_dir, "test_members")
    other = tm.where(F.col("test_name") != test_name).select("user_id")
    return (tm.where(F.col("test_name") == test_name).select("user_id", "arm").distinct()
            .join(other, "user_id", "left_anti"))


def audience_share(spark: SparkSession, data_dir: str, test_name: str = CHECKOUT,
                   cutoff: str = "2025-11-09") -> DataFrame:
    """Active test participants as a percentage of new users signed up by the cutoff, per region."""
    nu = load(spark, data_dir, "new_users").where(F.col("first_date") <= F.to_date(F.lit(cutoff)))
    members = load(spark, data_dir, "test_members").where(F.col("test_name") == test_name) \
        .select("user_id")
    active = load(spark, data_dir, "app_events").select("user_id")
    part = nu.join(members, "user_id", "left_semi").join(active, "user_id", "left_semi") \
        .select("user_id", F.lit(1).alias("p"))
    joined = nu.join(part, "user_id", "left")
    return (joined.groupBy("region").agg(F.count(F.lit(1)).alias("new_users"),
                                         F.count("p").alias("participants"))
            .withColumn("pct", pct("participants", "new_users")))


def enrollment_filter(spark: SparkSession, data_dir: str, test_name: str = CHECKOUT,
                      cutoff: str = "2025-11-09") -> DataFrame:
    """Clean events of test members signed up by the cutoff, one row per user, arm and event."""
    members = (load(spark, data_dir, "test_members").where(F.col("test_name") == test_name)
               .select("user_id", "arm").distinct())
    nu = load(spark, data_dir, "new_users").where(F.col("first_date") <= F.to_date(F.lit(cutoff))) \
        .select("user_id", "first_date")
    enrolled = members.join(nu, "user_id")
    ev = good_events(spark, data_dir).select("user_id", "event_time", "event_name")
    return (enrolled.join(ev, "user_id")
            .select("user_id", "arm", "first_date", "event_time", "event_name").distinct())


def funnel_by_arm(spark: SparkSession, data_dir: str, steps: Sequence[str] = FUNNEL_STEPS,
                  pools: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Users per funnel step for every (test, arm), plus pooled arms (default A1A2)."""
    pools = {ONBOARDING: {"A1A2": ("A1", "A2")}} if pools is None else pools
    members = clean_members(spark, data_dir)
    labels = F.array(F.col("arm"))
    for test, pooled in pools.items():
        for label, arms in pooled.items():
            labels = F.when((F.col("test_name") == test) & F.col("arm").isin(list(arms)),
                            F.array_union(labels, F.array(F.lit(label)))).otherwise(labels)
    members = members.select("user_id", "test_name", F.explode(labels).alias("arm"))
    flags = user_flags(good_events(spark, data_dir), steps)
    joined = members.join(flags, "user_id")
    agg = joined.groupBy("test_name", "arm").agg(
        F.count(F.lit(1)).alias("arm_users"),
        *[F.count_if(F.col(f"did_{s}")).alias(f"u{i}") for i, s in enumerate(steps)])
    return agg.select("test_name", "arm", F.explode(F.array(*[
        F.struct(F.lit(s).alias("step"), F.col(f"u{i}").cast("long").alias("users"))
        for i, s in enumerate(steps)])).alias("r"), "arm_users") \
        .select("test_name", "arm", "r.step", "r.users", "arm_users",
                pct("r.users", "arm_users").alias("pct"))


def daily_event_mix(spark: SparkSession, data_dir: str, test_name: str = CHECKOUT) -> DataFrame:
    """Daily events and users per event type and arm of a test."""
    members = clean_members(spark, data_dir, test_name).select("user_id", "arm")
    ev = good_events(spark, data_dir).join(members, "user_id")
    return ev.groupBy(F.col("event_date").alias("day"), "event_name", "arm").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def _pair_rows(arm_counts: DataFrame, steps: Sequence[str], pairs: dict[str, tuple[str, str]],
               first_step: str) -> DataFrame:
    """Step-by-pair z-test rows from per-arm counts ``(arm, trials, <step>...)``.

    The per-arm table (a handful of rows) is pivoted into one row; pooled arms are sums.
    """
    arms = sorted({a for side in pairs.values() for s in side for a in s.split("+")})
    cols = ["trials", "main"] + [f"s_{s}" for s in steps]
    one = arm_counts.agg(*[F.coalesce(F.sum(F.when(F.col("arm") == a, F.col(c))), F.lit(0))
                           .alias(f"{a}__{c}") for a in arms for c in cols])

    def side(expr: str, c: str) -> Column:
        total = None
        for a in expr.split("+"):
            x = F.col(f"{a}__{c}")
            total = x if total is None else total + x
        return total

    rows = []
    for step in steps:
        for name, (s1, s2) in pairs.items():
            if step == first_step:
                k1, n1, k2, n2 = side(s1, "main"), side(s1, "trials"), side(s2, "main"), side(s2, "trials")
            else:
                k1, n1 = side(s1, f"s_{step}"), side(s1, "main")
                k2, n2 = side(s2, f"s_{step}"), side(s2, "main")
            z = z_test_columns(k1, n1, k2, n2)
            rows.append(F.struct(F.lit(step).alias("step"), F.lit(name).alias("pair"),
                                 k1.cast("long").alias("successes_1"), n1.cast("long").alias("trials_1"),
                                 k2.cast("long").alias("successes_2"), n2.cast("long").alias("trials_2"),
                                 z["z"].alias("z"), z["p_value"].alias("p_value"),
                                 z["reject"].alias("reject")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def aab_funnel_tests(spark: SparkSession, data_dir: str, from_date: str = "2025-10-13",
                     steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Pooled z-tests per funnel step for A1/A2, each control against B and pooled control."""
    members = clean_members(spark, data_dir, ONBOARDING).select("user_id", "arm")
    ev = (load(spark, data_dir, "app_events")
          .select("user_id", "event_time", canonical_event_name("event_name").alias("event_name"))
          .where(F.col("event_name").isNotNull() & (utc_date("event_time") >= F.to_date(F.lit(from_date)))))
    flags = user_flags(ev, steps)
    joined = members.join(flags, "user_id")
    first = steps[0]
    per_arm = joined.groupBy("arm").agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(F.col(f"did_{first}")).alias("main"),
        *[F.count_if(F.col(f"did_{first}") & F.col(f"did_{s}")).alias(f"s_{s}") for s in steps])
    pairs = {"A1_vs_A2": ("A1", "A2"), "A1_vs_B": ("A1", "B"), "A2_vs_B": ("A2", "B"),
             "A1A2_vs_B": ("A1+A2", "B")}
    return _pair_rows(per_arm, steps, pairs, first)


def aab_funnel_test_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write multi-arm users, arm balance and the A/A/B funnel tests; return the tests."""
    target = output or run_dir(spark, "aab_funnel_test")
    a = arm_assignments(spark, data_dir).where(F.col("test_name") == ONBOARDING)
    write_table(a.where(F.col("arms") > 1), f"{target}/multi_arm_users")
    write_table(group_balance(spark, data_dir).where(F.col("test_name") == ONBOARDING),
                f"{target}/arm_balance")
    write_table(aab_funnel_tests(spark, data_dir), f"{target}/funnel_tests")
    return spark.read.parquet(f"{target}/funnel_tests")


# ---------------------------------------------------------------- checkout audit

AUDIT_STEPS = ("login", "product_page", "product_cart", "purchase")


def checkout_audience(spark: SparkSession, data_dir: str, region: str = "EU",
                      cutoff: str = "2025-11-09") -> DataFrame:
    """Every checkout member with the first reason it is excluded (NULL when kept)."""
    a = arm_assignments(spark, data_dir)
    checkout = a.where(F.col("test_name") == CHECKOUT)
    other = a.where(F.col("test_name") == ONBOARDING).select("user_id", F.lit(True).alias("in_other"))
    nu = load(spark, data_dir, "new_users").select("user_id", "first_date", "region")
    m = checkout.join(nu, "user_id", "left").join(other, "user_id", "left")
    reason = (F.when(F.col("first_date").isNull(), F.lit("not a new user"))
              .when(F.col("first_date") > F.to_date(F.lit(cutoff)), F.lit("late sign-up"))
              .when(~F.coalesce(F.col("region") == region, F.lit(False)), F.lit("region"))
              .when(F.coalesce(F.col("in_other"), F.lit(False)), F.lit("concurrent test"))
              .when(F.col("arms") > 1, F.lit("both arms")))
    return m.select("user_id", "arm", "first_date", "region", reason.alias("reason"))


def events_after_sign_up(spark: SparkSession, data_dir: str, members: DataFrame, window_days: int = 14) -> DataFrame:
    """Clean events of ``members`` in the first ``window_days`` days after their ``first_date``."""
    ev = good_events(spark, data_dir).select("user_id", "event_date", "event_name")
    return ev.join(members.select("user_id", "arm", "first_date"), "user_id").where(
        (F.col("event_date") >= F.col("first_date")) &
        (F.col("event_date") <= F.date_add("first_date", window_days)))


def checkout_step_tests(spark: SparkSession, data_dir: str, window_days: int = 14) -> DataFrame:
    """Step conversion z-tests between checkout arms A and B within the audience."""
    aud = checkout_audience(spark, data_dir).where(F.col("reason").isNull())
    ev = events_after_sign_up(spark, data_dir, aud, window_days)
    flags = user_flags(ev, AUDIT_STEPS).join(aud.select("user_id", "arm"), "user_id")
    per_arm = flags.groupBy("arm").agg(F.count(F.lit(1)).alias("trials"),
                                       *[F.count_if(F.col(f"did_{s}")).alias(f"s_{s}")
                                         for s in AUDIT_STEPS])
    one = per_arm.agg(*[F.coalesce(F.sum(F.when(F.col("arm") == a, F.col(c))), F.lit(0)).alias(f"{a}_{c}")
                        for a in ("A", "B") for c in ["trials"] + [f"s_{s}" for s in AUDIT_STEPS]])
    rows = []
    for s in AUDIT_STEPS:
        z = z_test_columns(f"A_s_{s}", "A_trials", f"B_s_{s}", "B_trials")
        rows.append(F.struct(F.lit(s).alias("step"), F.col(f"A_s_{s}").cast("long").alias("users_a"),
                             F.col("A_trials").cast("long").alias("trials_a"),
                             F.col(f"B_s_{s}").cast("long").alias("users_b"),
                             F.col("B_trials").cast("long").alias("trials_b"),
                             z["z"].alias("z"), z["p_value"].alias("p_value"),
                             z["reject"].alias("reject")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def checkout_test_audit_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write exclusions with reasons, audience share and arm balance; return the step tests."""
    target = output or run_dir(spark, "checkout_test_audit")
    aud = checkout_audience(spark, data_dir)
    members = aud.where(F.col("reason").isNull())
    active = events_after_sign_up(spark, data_dir, members).select("user_id").distinct()
    no_events = members.join(active, "user_id", "left_anti") \
        .withColumn("reason", F.lit("no events"))
    write_table(aud.where(F.col("reason").isNotNull()).unionByName(no_events), f"{target}/excluded")
    write_table(audience_share(spark, data_dir), f"{target}/audience_share")
    write_table(group_balance(spark, data_dir).where(F.col("test_name") == CHECKOUT),
                f"{target}/arm_balance")
    write_table(checkout_step_tests(spark, data_dir), f"{target}/step_tests")
    return spark.read.parquet(f"{target}/step_tests")


# ---------------------------------------------------------------- shop A/B test

def checkout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events of checkout members listed in one arm, with their arm."""
    members = clean_members(spark, data_dir, CHECKOUT).select("user_id", "arm")
    return good_events(spark, data_dir).join(members, "user_id")


def checkout_orders(spark: SparkSession, data_dir: str, events: DataFrame | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """``(events, orders)`` of checkout members in one arm; orders have a non-NULL amount.

    ``events`` may pass an already materialised :func:`checkout_events` table.
    """
    ev = checkout_events(spark, data_dir) if events is None else events
    orders = ev.where((F.col("event_name") == "purchase") & F.col("amount").isNotNull())
    return ev, orders


def _daily_arm_table(spark, data_dir, events=None) -> DataFrame:
    """Per arm and day: orders, revenue, new buyers and visitors (days with events only)."""
    ev, orders = checkout_orders(spark, data_dir, events)
    visitors = ev.groupBy("arm", F.col("event_date").alias("day")).agg(
        F.count_distinct("user_id").alias("visitors"))
    daily_orders = orders.groupBy("arm", F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    first_buy = orders.groupBy("arm", "user_id").agg(F.min("event_date").alias("day")) \
        .groupBy("arm", "day").agg(F.count(F.lit(1)).alias("new_buyers"))
    return (visitors.join(daily_orders, ["arm", "day"], "full")
            .join(first_buy, ["arm", "day"], "full")
            .select("arm", "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                    ("visitors", "orders", "new_buyers")],
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def _fill_days(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every day from the first to the last day per ``keys`` (a bounded calendar), left-joined."""
    span = daily.groupBy(*keys).agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    cal = span.select(*keys, F.explode(F.sequence("d0", "d1")).alias("day"))
    return cal.join(daily, [*keys, "day"], "left")


def cumulative_metrics(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    """Cumulative orders, buyers, revenue, visitors, order value and conversion per arm and day."""
    daily = _fill_days(_daily_arm_table(spark, data_dir, events), ["arm"])
    w = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def cum(c):
        return F.sum(F.coalesce(c, F.lit(0))).over(w)

    out = daily.select("arm", "day", cum("orders").cast("long").alias("cum_orders"),
                       cum("new_buyers").cast("long").alias("cum_buyers"),
                       F.sum(F.coalesce("revenue", F.lit(0.0))).over(w).alias("cum_revenue"),
                       cum("visitors").cast("long").alias("cum_visitors"))
    return (out.withColumn("avg_order", safe_div("cum_revenue", F.when(F.col("cum_orders") > 0,
                                                                          F.col("cum_orders"))))
            .withColumn("conversion", safe_div("cum_orders", "cum_visitors")))


def daily_experiment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day with daily and cumulative orders, revenue and visitors of arms A and B."""
    d = _daily_arm_table(spark, data_dir)
    wide = d.groupBy("day").agg(*[
        F.sum(F.when(F.col("arm") == a, F.col(c))).alias(f"{c}_{a.lower()}")
        for a in ("A", "B") for c in ("orders", "revenue", "visitors")])
    span = wide.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    cal = span.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    full = cal.join(wide, "day", "left")
    # The calendar of the test has one row per day, so a running sum over it is small.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def z(c, t):
        return F.coalesce(F.col(c), F.lit(t))

    full = full.select("day", *[z(f"{c}_{a}", 0.0 if c == "revenue" else 0).alias(f"{c}_{a}")
                                for a in ("a", "b") for c in ("orders", "revenue", "visitors")])
    return full.select(
        "day", F.col("orders_a").cast("long").alias("orders_a"), "revenue_a",
        F.col("orders_b").cast("long").alias("orders_b"), "revenue_b",
        F.sum("orders_a").over(w).cast("long").alias("cum_orders_a"),
        F.sum("revenue_a").over(w).alias("cum_revenue_a"),
        F.sum("orders_b").over(w).cast("long").alias("cum_orders_b"),
        F.sum("revenue_b").over(w).alias("cum_revenue_b"),
        F.col("visitors_a").cast("long").alias("visitors_a"),
        F.col("visitors_b").cast("long").alias("visitors_b"),
        F.sum("visitors_a").over(w).cast("long").alias("cum_visitors_a"),
        F.sum("visitors_b").over(w).cast("long").alias("cum_visitors_b"))


def relative_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """B over A minus 1 of cumulative order value and conversion per day and overall."""
    cm = cumulative_metrics(spark, data_dir)
    a = cm.where("arm = 'A'").select("day", F.col("avg_order").alias("ao_a"), F.col("conversion").alias("cv_a"))
    b = cm.where("arm = 'B'").select("day", F.col("avg_order").alias("ao_b"), F.col("conversion").alias("cv_b"))

    def lift(x, y):
        return F.try_subtract(F.try_divide(F.col(x), F.when(F.col(y) != 0, F.col(y))), F.lit(1.0))

    daily = a.join(b, "day").select("day", lift("ao_b", "ao_a").alias("avg_order_lift"),
                                    lift("cv_b", "cv_a").alias("conversion_lift"))
    last = cm.groupBy("arm").agg(F.max_by(F.struct("avg_order", "conversion"), "day").alias("v"))
    overall = last.agg(*[F.max(F.when(F.col("arm") == arm, F.col(f"v.{m}"))).alias(f"{k}_{arm.lower()}")
                         for arm in ("A", "B") for m, k in (("avg_order", "ao"), ("conversion", "cv"))])
    overall = overall.select(F.lit(None).cast("date").alias("day"),
                             lift("ao_b", "ao_a").alias("avg_order_lift"),
                             lift("cv_b", "cv_a").alias("conversion_lift"))
    return daily.unionByName(overall)


def _order_limits(orders: DataFrame, orders_prob: float = 0.95, amount_prob: float = 0.99) -> DataFrame:
    """One row with ``max_orders`` and ``max_amount`` (exact, linearly interpolated)."""
    per_buyer = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))
    mo = exact_percentiles(per_buyer, "orders", [orders_prob]).select(F.col("value").alias("max_orders"))
    ma = exact_percentiles(orders, "amount", [amount_prob]).select(F.col("value").alias("max_amount"))
    return attach_row(mo, ma)


def order_percentiles(spark: SparkSession, data_dir: str,
                      probs: Sequence[float] = (0.90, 0.95, 0.99)) -> DataFrame:
    """Percentiles of orders per buyer and of order amount in the checkout test."""
    _, orders = checkout_orders(spark, data_dir)
    per_buyer = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("v"))
    a = exact_percentiles(per_buyer, "v", probs).select(F.lit("orders_per_buyer").alias("measure"),
                                                        "prob", "value")
    b = exact_percentiles(orders.select(F.col("amount").alias("v")), "v", probs).select(
        F.lit("order_amount").alias("measure"), "prob", "value")
    return a.unionByName(b)


def abnormal_users(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    """Checkout buyers above the order-count or order-amount limits, with the limits."""
    _, orders = checkout_orders(spark, data_dir, events)
    limits = _order_limits(orders)
    per_buyer = orders.groupBy("user_id", "arm").agg(F.count(F.lit(1)).alias("orders"),
                                                     F.max("amount").alias("max_order_amount"))
    j = attach_row(per_buyer, limits)
    return (j.withColumn("too_many", F.col("orders") > F.col("max_orders"))
            .withColumn("too_large", F.col("max_order_amount") > F.col("max_amount"))
            .where(F.col("too_many") | F.col("too_large"))
            .select("user_id", "arm", "orders", "max_order_amount", "too_many", "too_large",
                    "max_orders", "max_amount"))


def shop_ab_tests(spark: SparkSession, data_dir: str, events: DataFrame | None = None,
                  abnormal: DataFrame | None = None) -> DataFrame:
    """Mann-Whitney tests and lifts of conversion and order value, raw and without abnormal users.

    Conversion samples are each buyer's order count plus one weighted zero per arm for
    the visitors who did not buy; the zero count stays that of the raw data.
    """
    ev, orders = checkout_orders(spark, data_dir, events)
    abnormal = (abnormal_users(spark, data_dir, ev) if abnormal is None else abnormal).select("user_id")
    visitors = ev.groupBy("arm", "event_date").agg(F.count_distinct("user_id").alias("v")) \
        .groupBy("arm").agg(F.sum("v").alias("visitors"))
    raw_buyers = orders.groupBy("arm").agg(F.count_distinct("user_id").alias("buyers"))
    zeros = visitors.join(raw_buyers, "arm", "left").select(
        "arm", F.lit(0.0).alias("value"),
        (F.col("visitors") - F.coalesce("buyers", F.lit(0))).cast("double").alias("w"))
    samples = []
    for data, ords in (("raw", orders), ("cleaned", orders.join(abnormal, "user_id", "left_anti"))):
        per_buyer = ords.groupBy("arm", "user_id").agg(F.count(F.lit(1)).cast("double").alias("value")) \
            .select("arm", "value", F.lit(1.0).alias("w"))
        amounts = ords.select("arm", F.col("amount").alias("value"), F.lit(1.0).alias("w"))
        for metric, sample in (("conversion", per_buyer.unionByName(zeros)), ("order_value", amounts)):
            samples.append(sample.select(F.lit(metric).alias("metric"), F.lit(data).alias("data"), "*"))
    tests = compare_arms(reduce(DataFrame.unionByName, samples), ["metric", "data"])
    every = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(d).alias("data"))
        for d in ("raw", "cleaned") for m in ("conversion", "order_value")])).alias("t")).select("t.*")
    return every.join(tests, ["metric", "data"], "left").select(
        "metric", "data", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_a", "n_b")],
        "u_stat", "p_value", "lift", F.coalesce("reject", F.lit(False)).alias("reject"))


def compare_arms(sample: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mann-Whitney test and lift of arm B over A for each value of ``by``.

    ``sample`` has ``by``, ``arm``, ``value`` and ``w``, the number of equal values that a row stands for.
    """
    means = sample.groupBy(*by).agg(*[
        F.try_divide(F.sum(F.when(F.col("arm") == a, F.col("value") * F.col("w"))),
                     F.sum(F.when(F.col("arm") == a, F.col("w")))).alias(f"m_{a}") for a in ("A", "B")])
    lift = F.try_subtract(F.try_divide("m_B", F.when(F.col("m_A") != 0, F.col("m_A"))), F.lit(1.0))
    tests = mann_whitney(sample, "value", "arm", "A", "B", weight="w", by=by)
    return null_safe_join(tests, means.select(*by, lift.alias("lift")), by)


def order_value_tests_by_segment(spark: SparkSession, data_dir: str, alpha: float = 0.05,
                                 dimensions: Sequence[str] = ("region", "device", "source")) -> DataFrame:
    """Whether order values differ between the checkout arms within each region, device and source.

    All segments are tested in one rank table. ``reject`` allows for the number of tests: the bound is
    ``alpha`` divided by all tests with a p-value. Buyers without a sign-up are left out; an
    unknown region or source is a segment of its own.
    """
    _, orders = checkout_orders(spark, data_dir)
    buyers = load(spark, data_dir, "new_users").select("user_id", F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dimensions]).alias("segments"))
    sample = orders.select("user_id", "arm", F.col("amount").alias("value")).join(buyers, "user_id").select(
        F.explode("segments").alias("s"), "arm", "value", F.lit(1.0).alias("w")).select("s.*", "arm", "value", "w")
    tests = materialize(spark, compare_arms(sample, ["dimension", "segment"]), "segment_tests")
    bounded = attach_row(tests, tests.agg((F.lit(alpha) / F.greatest(F.count("p_value"), F.lit(1))).alias("bound")))
    return bounded.select("dimension", "segment", "n_a", "n_b", "lift", "u_stat", "p_value",
                          F.coalesce(F.col("p_value") < F.col("bound"), F.lit(False)).alias("reject"))


# Campaigns by id: regions, first and last day. Days are those on which ads ran.
CAMPAIGNS = {
    1: (("EU", "N.America"), "2025-10-20", "2025-11-02"),
    2: (("CIS",), "2025-11-10", "2025-11-10"),
    3: (("EU", "APAC"), "2025-11-25", "2025-12-03"),
}


def campaign_exposure(spark: SparkSession, data_dir: str, campaigns: dict[int, tuple[Sequence[str], str, str]] | None = None,
                      window_days: int = 14) -> DataFrame:
    """Members of each arm whom a marketing campaign could reach during their test.

    A member's window runs for ``window_days`` from the sign-up. A campaign reaches members of its regions if
    it starts before the window ends and ends after the window started; to touch is not enough.
    """
    members = clean_members(spark, data_dir).join(load(spark, data_dir, "new_users").select("user_id", "region", "first_date"), "user_id")
    first = F.unix_date("first_date")
    # In half days, an interval that starts half a day later or ends half a day later overlaps just when the days say so.
    members = members.select("user_id", "test_name", "arm", "region", (2 * first + 1).alias("from_half"), (2 * (first + window_days)).alias("to_half"))
    rows = [(i, list(regions), start, end) for i, (regions, start, end) in (campaigns or CAMPAIGNS).items()]
    ads = spark.createDataFrame(rows, "campaign_id bigint, regions array<string>, start string, end string").select(
        "campaign_id", F.explode(F.array_distinct("regions")).alias("region"),
        (2 * F.unix_date(F.to_date("start"))).alias("ads_from"), (2 * F.unix_date(F.to_date("end")) + 1).alias("ads_to"))
    met = overlap_join(members, ads, ("from_half", "to_half"), ("ads_from", "ads_to"), 2 * window_days, ["region"])
    reached = met.groupBy("test_name", "campaign_id", "arm").agg(F.count(F.lit(1)).alias("reached"))
    sizes = members.groupBy("test_name", "arm").agg(F.count(F.lit(1)).alias("members"))
    return (reached.join(sizes, ["test_name", "arm"])
            .select("test_name", "campaign_id", "arm", "reached", "members", (F.col("reached") / F.col("members")).alias("share")))


def shop_ab_test_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write cumulative metrics, abnormal users and the test table; return the tests."""
    target = output or run_dir(spark, "shop_ab_test")
    # The members' clean events feed every step; writing them once cuts the lineage.
    write_table(checkout_events(spark, data_dir), f"{target}/checkout_events")
    ev = spark.read.parquet(f"{target}/checkout_events")
    write_table(cumulative_metrics(spark, data_dir, ev), f"{target}/cumulative_metrics")
    write_table(abnormal_users(spark, data_dir, ev), f"{target}/abnormal_users")
    abnormal = spark.read.parquet(f"{target}/abnormal_users")
    write_table(shop_ab_tests(spark, data_dir, ev, abnormal), f"{target}/tests")
    return spark.read.parquet(f"{target}/tests")


def events_per_user_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user in checkout arms A and B: means, medians and a Mann-Whitney test."""
    ev, _ = checkout_orders(spark, data_dir)
    per_user = ev.groupBy("arm", "user_id").agg(F.count(F.lit(1)).alias("events"))
    test = mann_whitney(per_user, "events", "arm", "A", "B")
    med = exact_percentiles(per_user, "events", [0.5], ["arm"])
    stats = per_user.groupBy("arm").agg(F.avg(F.col("events").cast("double")).alias("mean")) \
        .join(med.select("arm", F.col("value").alias("median")), "arm")
    one = stats.agg(*[F.max(F.when(F.col("arm") == a, F.col(c))).alias(f"{c}_{a.lower()}")
                      for a in ("A", "B") for c in ("mean", "median")])
    return (attach_row(test, one)
            .select("n_a", "mean_a", "median_a", "n_b", "mean_b", "median_b", "u_stat", "p_value",
                    "reject"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ARMS = """a AS (SELECT user_id, test_name, min(arm) AS arm, count(DISTINCT arm) AS arms
      FROM test_members GROUP BY 1, 2)"""
_GOOD = "g AS (" + CLEAN_EVENTS_SQL + ")"
_CHECKOUT = ", ".join([_GOOD, _ARMS, """
m AS (SELECT user_id, arm FROM a WHERE test_name = 'checkout_v2' AND arms = 1),
ev AS (SELECT g.*, m.arm FROM g JOIN m USING (user_id)),
o AS (SELECT * FROM ev WHERE event_name = 'purchase' AND amount IS NOT NULL),
pb AS (SELECT user_id, count(*) AS v FROM o GROUP BY 1)"""])

ARM_ASSIGNMENTS_SQL = "WITH " + _ARMS + " SELECT user_id, test_name, arm, arms FROM a"

ARM_BALANCE_SQL = "WITH " + _ARMS + """,
c AS (SELECT test_name, CASE WHEN arms > 1 THEN '*multi*' ELSE arm END AS arm, count(*) AS users
      FROM a GROUP BY 1, 2)
SELECT test_name, arm, users, users / sum(users) OVER (PARTITION BY test_name) AS share FROM c
"""

GROUP_PAIR_OVERLAP_SQL = """
WITH gr AS (SELECT DISTINCT test_name, arm FROM test_members),
p AS (SELECT x.test_name AS test_a, x.arm AS arm_a, y.test_name AS test_b, y.arm AS arm_b
      FROM gr x JOIN gr y ON x.test_name < y.test_name OR (x.test_name = y.test_name AND x.arm < y.arm)),
mm AS (SELECT DISTINCT user_id, test_name, arm FROM test_members)
SELECT test_a, arm_a, test_b, arm_b,
       (SELECT count(*) FROM mm x JOIN mm y ON x.user_id = y.user_id
        WHERE x.test_name = p.test_a AND x.arm = p.arm_a AND y.test_name = p.test_b AND y.arm = p.arm_b) AS users
FROM p
"""

SINGLE_TEST_MEMBERS_SQL = """
SELECT DISTINCT user_id, arm FROM test_members
WHERE test_name = 'checkout_v2'
  AND user_id NOT IN (SELECT user_id FROM test_members WHERE test_name <> 'checkout_v2')
"""

AUDIENCE_SHARE_SQL = """
WITH nu AS (SELECT * FROM new_users WHERE first_date <= DATE '2025-11-09'),
p AS (SELECT user_id FROM nu
      WHERE user_id IN (SELECT user_id FROM test_members WHERE test_name = 'checkout_v2')
        AND user_id IN (SELECT user_id FROM app_events))
SELECT nu.region, count(*) AS new_users, count(p.user_id) AS participants,
       100.0 * count(p.user_id) / count(*) AS pct
FROM nu LEFT JOIN p ON nu.user_id = p.user_id GROUP BY nu.region
"""

ENROLLED_EVENTS_SQL = "WITH " + _GOOD + """,
m AS (SELECT DISTINCT user_id, arm FROM test_members WHERE test_name = 'checkout_v2'),
e AS (SELECT m.user_id, m.arm, n.first_date FROM m JOIN new_users n ON m.user_id = n.user_id
      WHERE n.first_date <= DATE '2025-11-09')
SELECT DISTINCT e.user_id, e.arm, e.first_date, g.event_time, g.event_name FROM e JOIN g ON e.user_id = g.user_id
"""

ARM_FUNNEL_SQL = "WITH " + _GOOD + ", " + _ARMS + """,
mm AS (SELECT user_id, test_name, arm FROM a WHERE arms = 1
       UNION ALL
       SELECT user_id, test_name, 'A1A2' FROM a WHERE arms = 1 AND test_name = 'onboarding_aab' AND arm IN ('A1', 'A2')),
f AS (SELECT user_id, bool_or(event_name = 'main_screen') AS s1, bool_or(event_name = 'product_page') AS s2,
             bool_or(event_name = 'product_cart') AS s3, bool_or(event_name = 'purchase') AS s4
      FROM g GROUP BY user_id),
agg AS (SELECT mm.test_name, mm.arm, count(*) AS arm_users, count(*) FILTER (WHERE s1) AS u1, count(*) FILTER (WHERE s2) AS u2,
               count(*) FILTER (WHERE s3) AS u3, count(*) FILTER (WHERE s4) AS u4
        FROM mm JOIN f ON mm.user_id = f.user_id GROUP BY 1, 2)
SELECT test_name, arm, 'main_screen' AS step, u1 AS users, arm_users, 100.0 * u1 / nullif(arm_users, 0) AS pct FROM agg
UNION ALL SELECT test_name, arm, 'product_page', u2, arm_users, 100.0 * u2 / nullif(arm_users, 0) FROM agg
UNION ALL SELECT test_name, arm, 'product_cart', u3, arm_users, 100.0 * u3 / nullif(arm_users, 0) FROM agg
UNION ALL SELECT test_name, arm, 'purchase', u4, arm_users, 100.0 * u4 / nullif(arm_users, 0) FROM agg
"""

DAILY_ARM_EVENT_MIX_SQL = "WITH " + _GOOD + ", " + _ARMS + """,
m AS (SELECT user_id, arm FROM a WHERE test_name = 'checkout_v2' AND arms = 1)
SELECT g.event_date AS day, g.event_name, m.arm, count(*) AS events, count(DISTINCT g.user_id) AS users
FROM g JOIN m ON g.user_id = m.user_id GROUP BY 1, 2, 3
"""

CUMULATIVE_ARM_METRICS_SQL = "WITH " + _CHECKOUT + """,
vis AS (SELECT arm, event_date AS day, count(DISTINCT user_id) AS visitors FROM ev GROUP BY 1, 2),
od AS (SELECT arm, event_date AS day, count(*) AS orders, sum(amount) AS revenue FROM o GROUP BY 1, 2),
fb AS (SELECT arm, day, count(*) AS new_buyers
       FROM (SELECT arm, user_id, min(event_date) AS day FROM o GROUP BY 1, 2) GROUP BY 1, 2),
span AS (SELECT arm, min(day) AS d0, max(day) AS d1 FROM vis GROUP BY arm),
cal AS (SELECT arm, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
d AS (SELECT cal.arm, cal.day, coalesce(visitors, 0) AS visitors, coalesce(orders, 0) AS orders,
             coalesce(revenue, 0.0) AS revenue, coalesce(new_buyers, 0) AS new_buyers
      FROM cal LEFT JOIN vis USING (arm, day) LEFT JOIN od USING (arm, day) LEFT JOIN fb USING (arm, day)),
c AS (SELECT arm, day, sum(orders) OVER w AS cum_orders, sum(new_buyers) OVER w AS cum_buyers,
             sum(revenue) OVER w AS cum_revenue, sum(visitors) OVER w AS cum_visitors
      FROM d WINDOW w AS (PARTITION BY arm ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT arm, day, CAST(cum_orders AS BIGINT) AS cum_orders, CAST(cum_buyers AS BIGINT) AS cum_buyers, cum_revenue,
       CAST(cum_visitors AS BIGINT) AS cum_visitors, cum_revenue / nullif(cum_orders, 0) AS avg_order,
       cum_orders / nullif(cum_visitors, 0) AS conversion
FROM c
"""

CHECKOUT_ORDER_PERCENTILES_SQL = "WITH " + _CHECKOUT + """
SELECT 'orders_per_buyer' AS measure, unnest([0.9, 0.95, 0.99]::DOUBLE[]) AS prob,
       unnest(quantile_cont(v, [0.9, 0.95, 0.99])) AS value FROM pb
UNION ALL
SELECT 'order_amount', unnest([0.9, 0.95, 0.99]::DOUBLE[]), unnest(quantile_cont(amount, [0.9, 0.95, 0.99])) FROM o
"""

ABNORMAL_BUYERS_SQL = "WITH " + _CHECKOUT + """,
lim AS (SELECT (SELECT quantile_cont(v, 0.95) FROM pb) AS max_orders,
               (SELECT quantile_cont(amount, 0.99) FROM o) AS max_amount),
per AS (SELECT user_id, arm, count(*) AS orders, max(amount) AS max_order_amount FROM o GROUP BY 1, 2)
SELECT user_id, arm, orders, max_order_amount, orders > max_orders AS too_many,
       max_order_amount > max_amount AS too_large, max_orders, max_amount
FROM per, lim WHERE orders > max_orders OR max_order_amount > max_amount
"""
