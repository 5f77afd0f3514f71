"""App product analytics over the clean event log: names, activity, funnels, segments.

Every job starts from :func:`prodlytics.sources.app_events.good_events` (canonical
names, duplicates removed) unless it is about the raw spellings themselves. Funnel
and segment jobs reduce events to one row per user with ``bool_or`` flags (partial
aggregation before the shuffle), then count users per step or segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.numeric import pct, safe_div
from prodlytics.functions.text import canonical_event_name, keyword_category, trim_lower
from prodlytics.functions.timeparts import monday_of, period_key, utc_date
from prodlytics.operators.cohorts import retention_table, user_periods
from prodlytics.operators.hypothesis import z_test_columns
from prodlytics.operators.profiling import describe_discrete, value_counts
from prodlytics.operators.ranks import exact_percentiles
from prodlytics.operators.shares import attach_row
from prodlytics.sources.app_events import (CANONICAL_NAME_SQL, CLEAN_EVENTS_SQL, KNOWN_NAMES_SQL,
                                           good_events, ingest_app_events)
from prodlytics.sources.sinks import write_table
from prodlytics.session import run_dir
from prodlytics.sources.tables import load

FUNNEL_STEPS = ("main_screen", "product_page", "product_cart", "purchase")
SEGMENT_ACTIONS = ("tips_show", "tips_click", "search", "map", "photos_show", "favorites_add")


def app_events_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean event table written by event date, with bad rows quarantined."""
    return ingest_app_events(spark, data_dir, output)


def canonical_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event-name spelling with its canonical name and raw row count."""
    raw = load(spark, data_dir, "app_events")
    counts = raw.groupBy(F.col("event_name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_name", canonical_event_name("raw_name").alias("canonical"), "rows")


def event_keyword_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every trimmed lower-case event name by ordered keyword rules."""
    raw = load(spark, data_dir, "app_events")
    counts = raw.groupBy(trim_lower("event_name").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("name", keyword_category("name").alias("category"), "rows")


def filter_impact(spark: SparkSession, data_dir: str, from_date: str = "2025-10-13") -> DataFrame:
    """Share of raw rows and of users kept by an event-time cutoff, in one pass."""
    raw = load(spark, data_dir, "app_events")
    kept = utc_date("event_time") >= F.to_date(F.lit(from_date))
    agg = raw.agg(F.count(F.lit(1)).alias("rows_total"), F.count_if(kept).alias("rows_kept"),
                  F.count_distinct("user_id").alias("users_total"),
                  F.count_distinct(F.when(kept, F.col("user_id"))).alias("users_kept"))
    return agg.select("rows_total", "rows_kept", pct("rows_kept", "rows_total").alias("pct_rows"),
                      "users_total", "users_kept", pct("users_kept", "users_total").alias("pct_users"))


def column_value_counts(spark: SparkSession, data_dir: str, table: str = "app_events",
                        column: str = "device") -> DataFrame:
    """Distinct values of a column with rows and share."""
    return value_counts(load(spark, data_dir, table), column)


def describe_text_and_time(spark: SparkSession, data_dir: str, table: str = "app_events") -> DataFrame:
    """Count, distinct, top value and frequency of string columns; first and last of times."""
    return describe_discrete(load(spark, data_dir, table))


def activity_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user: mean, exact median, extremes and the number of single-event users."""
    per_user = good_events(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    stats = per_user.agg(F.count(F.lit(1)).alias("users"),
                         F.avg(F.col("events").cast("double")).alias("mean_events"),
                         F.min("events").alias("min_events"), F.max("events").alias("max_events"),
                         F.count_if(F.col("events") == 1).alias("single_event_users"))
    med = exact_percentiles(per_user, "events", [0.5]).select(F.col("value").alias("median_events"))
    return (attach_row(stats, med, "left")
            .select("users", "mean_events", "median_events", "min_events", "max_events",
                    "single_event_users"))


def user_flags(events: DataFrame, names: Sequence[str], user: str = "user_id") -> DataFrame:
    """One row per user with a ``did_<name>`` flag per event name (order ignored)."""
    return events.groupBy(user).agg(*[
        F.bool_or(F.col("event_name") == n).alias(f"did_{n}") for n in dict.fromkeys(names)])


def funnel_reach(spark: SparkSession, data_dir: str, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Events and users per step with shares of all users, the previous and the first step."""
    ev = good_events(spark, data_dir)
    flags = user_flags(ev, steps)
    users = flags.agg(F.count(F.lit(1)).alias("all_users"),
                      *[F.count_if(F.col(f"did_{s}")).alias(f"u{i}") for i, s in enumerate(steps)])
    events = ev.agg(*[F.count_if(F.col("event_name") == s).alias(f"e{i}") for i, s in enumerate(steps)])
    row = attach_row(users, events)
    structs = []
    for i, s in enumerate(steps):
        prev = F.col(f"u{i - 1}") if i > 0 else F.col("u0")
        structs.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(s).alias("step"),
            F.col(f"e{i}").cast("long").alias("events"), F.col(f"u{i}").cast("long").alias("users"),
            pct(f"u{i}", "all_users").alias("pct_all"),
            (pct(f"u{i}", prev) if i > 0 else F.when(F.col("u0") > 0, F.lit(100.0))).alias("pct_previous"),
            pct(f"u{i}", "u0").alias("pct_first")))
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def anchored_funnel(spark: SparkSession, data_dir: str, anchor: str = "tips_show",
                    steps: Sequence[str] = ("main_screen", "product_page", "contacts_show")) -> DataFrame:
    """Users per step among users who ever did the anchor event."""
    flags = user_flags(good_events(spark, data_dir), [anchor, *steps]).where(F.col(f"did_{anchor}"))
    agg = flags.agg(F.count(F.lit(1)).alias("anchor_users"),
                    *[F.count_if(F.col(f"did_{s}")).alias(f"u{i}") for i, s in enumerate(steps)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(anchor).alias("anchor"), F.lit(s).alias("step"),
                 F.col(f"u{i}").cast("long").alias("users"),
                 F.col("anchor_users").cast("long").alias("anchor_users"),
                 pct(f"u{i}", "anchor_users").alias("pct"))
        for i, s in enumerate(steps)])).alias("r")).select("r.*")


def behaviour_segments(spark: SparkSession, data_dir: str, actions: Sequence[str] = SEGMENT_ACTIONS,
                       target: str = "contacts_show") -> DataFrame:
    """Disjoint user segments by the set of actions done, with conversion to ``target``."""
    flags = user_flags(good_events(spark, data_dir), [*actions, target])
    segment = F.concat_ws("+", *[F.when(F.col(f"did_{a}"), F.lit(a)) for a in actions])
    return (flags.groupBy(segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col(f"did_{target}")).alias("converted"))
            .withColumn("rate", safe_div("converted", "users")))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-week cohort of app users active in each later week."""
    pairs = user_periods(good_events(spark, data_dir), "user_id", monday_of(utc_date("event_time")))
    return retention_table(pairs, "week").select(
        F.col("cohort").alias("cohort_week"), "age", "users", "cohort_users", "retention")


def _selected_events(spark, data_dir, events=None, sources=None, start=None, end=None,
                     with_source=False) -> DataFrame:
    ev = good_events(spark, data_dir).withColumn("day", utc_date("event_time"))
    if sources or with_source:
        ev = ev.join(load(spark, data_dir, "new_users").select("user_id", "source"), "user_id", "left")
    if events:
        ev = ev.where(F.col("event_name").isin(list(events)))
    if sources:
        ev = ev.where(F.col("source").isin(list(sources)))
    if start:
        ev = ev.where(F.col("day") >= F.to_date(F.lit(start)))
    if end:
        ev = ev.where(F.col("day") <= F.to_date(F.lit(end)))
    return ev


def daily_activity(spark: SparkSession, data_dir: str, dim: str = "event_name",
                   events: Sequence[str] | None = None, sources: Sequence[str] | None = None,
                   start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily events and distinct users per value of ``dim`` (event name or source)."""
    if dim not in ("event_name", "source"):
        raise ValueError("dim must be event_name or source")
    ev = _selected_events(spark, data_dir, events, sources, start, end, with_source=dim == "source")
    return ev.groupBy("day", F.col(dim).alias("dim_value")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def daily_event_spread(spark: SparkSession, data_dir: str, events: Sequence[str] | None = None,
                       sources: Sequence[str] | None = None, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Quartiles and extremes of the daily count of each event, days without it counting 0.

    Days without the event enter the exact percentiles as one weighted zero per event
    instead of materialising a day-by-event grid.
    """
    ev = _selected_events(spark, data_dir, events, sources, start, end)
    daily = ev.groupBy("event_name", "day").agg(F.count(F.lit(1)).alias("n"))
    span = ev.agg((F.datediff(F.max("day"), F.min("day")) + 1).alias("days"))
    per_event = daily.groupBy("event_name").agg(F.count(F.lit(1)).alias("active_days"))
    zeros = (attach_row(per_event, span)
             .select("event_name", F.lit(0).cast("long").alias("n"),
                     (F.col("days") - F.col("active_days")).alias("w"))
             .where(F.col("w") > 0))
    sample = daily.select("event_name", "n", F.lit(1).cast("long").alias("w")).unionByName(zeros)
    q = exact_percentiles(sample, "n", [0.0, 0.25, 0.5, 0.75, 1.0], ["event_name"], weight="w")
    names = ["min", "q1", "median", "q3", "max"]
    return q.groupBy("event_name").agg(
        F.first("n").alias("days"),
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(nm)
          for p, nm in zip([0.0, 0.25, 0.5, 0.75, 1.0], names)])


def quantiles_by_group(spark: SparkSession, data_dir: str,
                       probs: Sequence[float] = (0.5, 0.9, 0.95, 0.99)) -> DataFrame:
    """Exact percentiles of purchase amount per device."""
    orders = good_events(spark, data_dir).where(
        (F.col("event_name") == "purchase") & F.col("amount").isNotNull())
    return exact_percentiles(orders, "amount", probs, ["device"]).select("device", "prob", "n", "value")


def tips_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-test of contact views: users who saw and clicked tips against those who only saw them."""
    ev = load(spark, data_dir, "app_events").select(
        "user_id", canonical_event_name("event_name").alias("event_name"))
    flags = user_flags(ev.where(F.col("event_name").isNotNull()),
                       ["tips_show", "tips_click", "contacts_show"])
    seg_a = F.col("did_tips_show") & F.col("did_tips_click")
    seg_b = F.col("did_tips_show") & ~F.col("did_tips_click")
    agg = flags.agg(F.count_if(seg_a).alias("users_a"), F.count_if(seg_a & F.col("did_contacts_show"))
                    .alias("converted_a"),
                    F.count_if(seg_b).alias("users_b"), F.count_if(seg_b & F.col("did_contacts_show"))
                    .alias("converted_b"))
    z = z_test_columns("converted_a", "users_a", "converted_b", "users_b")
    return agg.select(F.lit("tips_click").alias("segment_a"), "users_a", "converted_a",
                      F.lit("tips_show_only").alias("segment_b"), "users_b", "converted_b",
                      z["z"].alias("z"), z["p_value"].alias("p_value"), z["reject"].alias("reject"))


def classifieds_conversion_job(spark: SparkSession, data_dir: str, output: str | None = None
                               ) -> DataFrame:
    """Write the name mapping, weekly retention and the tips conversion test; return the test."""
    target = output or run_dir(spark, "classifieds_conversion")
    write_table(canonical_event_names(spark, data_dir), f"{target}/event_names")
    write_table(weekly_retention(spark, data_dir), f"{target}/weekly_retention")
    write_table(tips_conversion_test(spark, data_dir), f"{target}/tips_test")
    return spark.read.parquet(f"{target}/tips_test")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_GOOD = "g AS (" + CLEAN_EVENTS_SQL + ")"

RAW_NAME_MAPPING_SQL = f"""
SELECT event_name AS raw_name,
       CASE WHEN {CANONICAL_NAME_SQL.format(c='event_name')} IN {KNOWN_NAMES_SQL}
            THEN {CANONICAL_NAME_SQL.format(c='event_name')} END AS canonical,
       count(*) AS rows
FROM app_events GROUP BY event_name
"""

EVENT_CATEGORY_SQL = """
WITH n AS (SELECT lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')) AS name, count(*) AS rows
           FROM app_events GROUP BY 1)
SELECT name,
       CASE WHEN contains(name, 'purchase') OR contains(name, 'cart') THEN 'buying'
            WHEN contains(name, 'contacts') THEN 'contact'
            WHEN contains(name, 'search') OR contains(name, 'map') THEN 'finding'
            WHEN contains(name, 'tips') AND contains(name, 'click') THEN 'tips_click'
            WHEN contains(name, 'tips') OR contains(name, 'photos') OR contains(name, 'favorites') THEN 'browsing'
       END AS category, rows
FROM n
"""

CUTOFF_IMPACT_SQL = """
WITH a AS (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-10-13' AS kept FROM app_events)
SELECT count(*) AS rows_total, count(*) FILTER (WHERE kept) AS rows_kept, 100.0 * count(*) FILTER (WHERE kept) / count(*) AS pct_rows,
       count(DISTINCT user_id) AS users_total, count(DISTINCT CASE WHEN kept THEN user_id END) AS users_kept,
       100.0 * count(DISTINCT CASE WHEN kept THEN user_id END) / count(DISTINCT user_id) AS pct_users
FROM a
"""

DEVICE_VALUE_COUNTS_SQL = """
SELECT device AS value, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM app_events GROUP BY device
"""

EVENTS_PER_USER_SUMMARY_SQL = "WITH " + _GOOD + """,
u AS (SELECT user_id, count(*) AS events FROM g GROUP BY user_id)
SELECT count(*) AS users, avg(events) AS mean_events, quantile_cont(events, 0.5) AS median_events,
       min(events) AS min_events, max(events) AS max_events, count(*) FILTER (WHERE events = 1) AS single_event_users
FROM u
"""

FUNNEL_REACH_SQL = "WITH " + _GOOD + """,
steps AS (SELECT * FROM (VALUES (1, 'main_screen'), (2, 'product_page'), (3, 'product_cart'), (4, 'purchase'))
          AS s(position, step)),
per AS (SELECT s.position, s.step, count(g.user_id) AS events, count(DISTINCT g.user_id) AS users
        FROM steps s LEFT JOIN g ON g.event_name = s.step GROUP BY 1, 2),
tot AS (SELECT count(DISTINCT user_id) AS all_users FROM g)
SELECT position, step, events, users, 100.0 * users / nullif(all_users, 0) AS pct_all,
       CASE WHEN position = 1 THEN CASE WHEN users > 0 THEN 100.0 END
            ELSE 100.0 * users / nullif(lag(users) OVER (ORDER BY position), 0) END AS pct_previous,
       100.0 * users / nullif(first_value(users) OVER (ORDER BY position), 0) AS pct_first
FROM per, tot
"""

ANCHORED_FUNNEL_SQL = "WITH " + _GOOD + """,
a AS (SELECT DISTINCT user_id FROM g WHERE event_name = 'tips_show'),
steps AS (SELECT * FROM (VALUES ('main_screen'), ('product_page'), ('contacts_show')) AS s(step))
SELECT 'tips_show' AS anchor, s.step,
       (SELECT count(DISTINCT g.user_id) FROM g JOIN a USING (user_id) WHERE g.event_name = s.step) AS users,
       (SELECT count(*) FROM a) AS anchor_users,
       100.0 * (SELECT count(DISTINCT g.user_id) FROM g JOIN a USING (user_id) WHERE g.event_name = s.step)
             / nullif((SELECT count(*) FROM a), 0) AS pct
FROM steps s
"""

BEHAVIOUR_SEGMENTS_SQL = "WITH " + _GOOD + """,
f AS (SELECT user_id,
             bool_or(event_name = 'tips_show') AS a1, bool_or(event_name = 'tips_click') AS a2,
             bool_or(event_name = 'search') AS a3, bool_or(event_name = 'map') AS a4,
             bool_or(event_name = 'photos_show') AS a5, bool_or(event_name = 'favorites_add') AS a6,
             bool_or(event_name = 'contacts_show') AS t
      FROM g GROUP BY user_id)
SELECT concat_ws('+', CASE WHEN a1 THEN 'tips_show' END, CASE WHEN a2 THEN 'tips_click' END,
                 CASE WHEN a3 THEN 'search' END, CASE WHEN a4 THEN 'map' END,
                 CASE WHEN a5 THEN 'photos_show' END, CASE WHEN a6 THEN 'favorites_add' END) AS segment,
       count(*) AS users, count(*) FILTER (WHERE t) AS converted, count(*) FILTER (WHERE t) / count(*) AS rate
FROM f GROUP BY 1
"""

WEEKLY_APP_RETENTION_SQL = "WITH " + _GOOD + """,
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS w FROM g),
c AS (SELECT user_id, min(w) AS cohort FROM uw GROUP BY user_id),
cells AS (SELECT c.cohort AS cohort_week, CAST((uw.w - c.cohort) // 7 AS INTEGER) AS age, count(*) AS users
          FROM uw JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, age, users,
       coalesce(max(CASE WHEN age = 0 THEN users END) OVER (PARTITION BY cohort_week), 0) AS cohort_users,
       users / nullif(coalesce(max(CASE WHEN age = 0 THEN users END) OVER (PARTITION BY cohort_week), 0), 0)
         AS retention
FROM cells
"""

DAILY_EVENTS_BY_NAME_SQL = "WITH " + _GOOD + """
SELECT event_date AS day, event_name AS dim_value, count(*) AS events, count(DISTINCT user_id) AS users
FROM g GROUP BY 1, 2
"""

DEVICE_ORDER_QUANTILES_SQL = "WITH " + _GOOD + """,
o AS (SELECT device, amount FROM g WHERE event_name = 'purchase' AND amount IS NOT NULL)
SELECT device, unnest([0.5, 0.9, 0.95, 0.99]::DOUBLE[]) AS prob, count(*) AS n,
       unnest(quantile_cont(amount, [0.5, 0.9, 0.95, 0.99])) AS value
FROM o GROUP BY device
"""


# ---------------------------------------------------------------- activity by acquisition channel

def _events_with_source(spark, data_dir) -> DataFrame:
    nu = load(spark, data_dir, "new_users").select("user_id", "source")
    return good_events(spark, data_dir).join(nu, "user_id", "left")


def app_active_users_by_source(spark: SparkSession, data_dir: str,
                               grains: Sequence[str] = ("day", "week", "month")) -> DataFrame:
    """Distinct active app users per day, ``YYYY-WW`` week and month, by acquisition source.

    Users unknown to the sign-up table, or without a source, form the NULL source.
    """
    ev = _events_with_source(spark, data_dir).select("user_id", "source", "event_date")
    keyed = ev.select("user_id", "source", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_key("event_date", g).alias("period")) for g in grains
    ])).alias("k")).select("user_id", "source", "k.grain", "k.period")
    return keyed.groupBy("grain", "period", "source").agg(F.count_distinct("user_id").alias("users"))


def weekly_retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of app users per acquisition source (NULL for unknown users)."""
    nu = load(spark, data_dir, "new_users").select("user_id", "source")
    pairs = user_periods(good_events(spark, data_dir), "user_id", monday_of(utc_date("event_time")))
    pairs = pairs.join(nu, "user_id", "left")
    cells = (pairs.withColumn("age", F.floor(F.datediff("period", "cohort") / 7).cast("int"))
             .groupBy(F.col("cohort").alias("cohort_week"), "source", "age")
             .agg(F.count(F.lit(1)).alias("users")))
    w = Window.partitionBy("cohort_week", "source")
    base = F.coalesce(F.max(F.when(F.col("age") == 0, F.col("users"))).over(w), F.lit(0)).cast("long")
    return (cells.withColumn("cohort_users", base)
            .withColumn("retention", F.try_divide(F.col("users").cast("double"), F.col("cohort_users"))))


ACTIVE_APP_USERS_BY_SOURCE_SQL = "WITH " + _GOOD + """,
e AS (SELECT g.user_id, n.source, g.event_date AS d FROM g LEFT JOIN new_users n ON g.user_id = n.user_id)
SELECT 'day' AS grain, strftime(d, '%Y-%m-%d') AS period, source, count(DISTINCT user_id) AS users FROM e GROUP BY 1, 2, 3
UNION ALL SELECT 'week', strftime(d, '%Y-%W'), source, count(DISTINCT user_id) FROM e GROUP BY 1, 2, 3
UNION ALL SELECT 'month', strftime(d, '%Y-%m'), source, count(DISTINCT user_id) FROM e GROUP BY 1, 2, 3
"""

WEEKLY_RETENTION_BY_SOURCE_SQL = "WITH " + _GOOD + """,
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS w FROM g),
c AS (SELECT user_id, min(w) AS cohort FROM uw GROUP BY user_id),
cells AS (SELECT c.cohort AS cohort_week, n.source, CAST((uw.w - c.cohort) // 7 AS INTEGER) AS age,
                 count(*) AS users
          FROM uw JOIN c USING (user_id) LEFT JOIN new_users n ON uw.user_id = n.user_id GROUP BY 1, 2, 3)
SELECT cohort_week, source, age, users,
       coalesce(max(CASE WHEN age = 0 THEN users END) OVER (PARTITION BY cohort_week, source), 0) AS cohort_users,
       users / nullif(coalesce(max(CASE WHEN age = 0 THEN users END)
                               OVER (PARTITION BY cohort_week, source), 0), 0) AS retention
FROM cells
"""
