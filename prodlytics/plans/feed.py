"""Content feed: per-minute engagement and visit rollups and the dashboard queries on them.

The raw ``feed_log`` arrives out of order, late and with re-delivered events. Every
count here is insensitive to that: users are counted distinct per cell and events are
counted as distinct ``event_id``, so copies and late rows change nothing and no
separate de-duplication shuffle is needed. Minutes are ``ts_ms`` rounded to the nearest
minute, exact half minutes going to the even epoch minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.numeric import pct
from prodlytics.functions.timeparts import (format_utc_ms, minute_timestamp, ms_time_of_day,
                                            ms_weekday_name, round_ms_to_minute, utc_date, utc_date_ms,
                                            utc_timestamp, utc_wall_clock)
from prodlytics.operators.shares import attach_row, with_share
from prodlytics.session import run_dir
from prodlytics.sources.rollup_store import replace_range
from prodlytics.sources.tables import load

ENGAGEMENT_KEY = ["item_topic", "age_segment", "dt", "event"]
VISITS_KEY = ["item_topic", "source_topic", "age_segment", "dt"]
DIMENSIONS = ["item_topic", "source_topic", "age_segment", "event"]


def _feed(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "feed_log")


def engagement_cells(log: DataFrame) -> DataFrame:
    """Distinct users per (item_topic, age_segment, minute, event); NULL keys left out."""
    return (log.where(F.col("item_topic").isNotNull() & F.col("age_segment").isNotNull()
                      & F.col("event").isNotNull())
            .groupBy("item_topic", "age_segment", minute_timestamp("ts_ms").alias("dt"), "event")
            .agg(F.count_distinct("user_id").alias("unique_users")))


def visit_cells(log: DataFrame) -> DataFrame:
    """Distinct events per (item_topic, source_topic, age_segment, minute); NULL keys left out."""
    return (log.where(F.col("item_topic").isNotNull() & F.col("source_topic").isNotNull()
                      & F.col("age_segment").isNotNull())
            .groupBy("item_topic", "source_topic", "age_segment", minute_timestamp("ts_ms").alias("dt"))
            .agg(F.count_distinct("event_id").alias("visits")))


def feed_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_cells(_feed(spark, data_dir))


def feed_visits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_cells(_feed(spark, data_dir))


def _select(cells: DataFrame, topics=None, ages=None, start=None, end=None) -> DataFrame:
    if topics:
        cells = cells.where(F.col("item_topic").isin(list(topics)))
    if ages:
        cells = cells.where(F.col("age_segment").isin(list(ages)))
    if start:
        cells = cells.where(F.col("dt") >= utc_timestamp(start))
    if end:
        cells = cells.where(F.col("dt") <= utc_timestamp(end))
    return cells


def topic_history(spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None,
                  ages: Sequence[str] | None = None, start: str | None = None,
                  end: str | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Visits per item topic and minute under the topic, age and time filters."""
    cells = visit_cells(_feed(spark, data_dir)) if cells is None else cells
    return (_select(cells, topics, ages, start, end).groupBy("item_topic", "dt")
            .agg(F.sum("visits").alias("visits")))


def source_breakdown(spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None,
                     ages: Sequence[str] | None = None, start: str | None = None,
                     end: str | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Visits and their share per source topic under the dashboard filters."""
    cells = visit_cells(_feed(spark, data_dir)) if cells is None else cells
    per = _select(cells, topics, ages, start, end).groupBy("source_topic").agg(
        F.sum("visits").alias("visits"))
    return with_share(per, "visits", "share")


def engagement_depth(spark: SparkSession, data_dir: str, ages: Sequence[str] | None = None,
                     start: str | None = None, end: str | None = None,
                     topics: Sequence[str] | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Mean distinct users per selected cell for each event, as a percentage of the largest mean."""
    cells = engagement_cells(_feed(spark, data_dir)) if cells is None else cells
    per = _select(cells, topics, ages, start, end).groupBy("event").agg(
        F.avg(F.col("unique_users").cast("double")).alias("avg_users"))
    top = per.agg(F.max("avg_users").alias("__top"))
    return (attach_row(per, top)
            .select("event", "avg_users", pct("avg_users", "__top").alias("pct")))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every filter dimension, plus the first and last rounded minute."""
    log = _feed(spark, data_dir)
    values = (log.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])).alias("r"))
        .select("r.*").where(F.col("value").isNotNull()).distinct())
    lo_hi = log.agg(F.min(minute_timestamp("ts_ms")).alias("lo"), F.max(minute_timestamp("ts_ms")).alias("hi"))
    fmt = "yyyy-MM-dd HH:mm:ss"
    bounds = lo_hi.select(F.explode(F.array(
        F.struct(F.lit("dt_min").alias("dimension"),
                 F.date_format(utc_wall_clock("lo"), fmt).alias("value")),
        F.struct(F.lit("dt_max").alias("dimension"),
                 F.date_format(utc_wall_clock("hi"), fmt).alias("value")))).alias("r")).select("r.*")
    return values.unionByName(bounds)


def daypart_top_topics(spark: SparkSession, data_dir: str, weekday: str = "Monday",
                       t1: str = "07:00:00", t2: str = "11:00:00", k: int = 10) -> DataFrame:
    """Top ``k`` item topics per age segment for one weekday and an open time-of-day window."""
    log = _feed(spark, data_dir)
    tod = ms_time_of_day("ts_ms")
    sel = log.where((ms_weekday_name("ts_ms") == weekday) & (tod > t1) & (tod < t2)
                    & F.col("age_segment").isNotNull() & F.col("item_topic").isNotNull())
    counts = sel.groupBy("age_segment", "item_topic").agg(F.count_distinct("event_id").alias("events"))
    w = Window.partitionBy("age_segment").orderBy(F.desc("events"), F.asc("item_topic"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("age_segment", "rank", "item_topic", "events"))


def top_topics_per_segment(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Item topics reaching the most distinct users in each age segment."""
    log = _feed(spark, data_dir).where(F.col("item_topic").isNotNull() & F.col("age_segment").isNotNull())
    counts = log.groupBy("age_segment", "item_topic").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("event_id").alias("events"))
    w = Window.partitionBy("age_segment").orderBy(F.desc("users"), F.desc("events"), F.asc("item_topic"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("age_segment", "rank", "item_topic", "users", "events"))


def topic_share_top_sets(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per age segment: top ``k`` source topics, share within that set, and presence in every set."""
    log = _feed(spark, data_dir).where(F.col("source_topic").isNotNull() & F.col("age_segment").isNotNull())
    counts = log.groupBy("age_segment", "source_topic").agg(F.count_distinct("event_id").alias("events"))
    w = Window.partitionBy("age_segment").orderBy(F.desc("events"), F.asc("source_topic"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = with_share(top, "events", "share", ["age_segment"])
    cum = Window.partitionBy("age_segment").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    segments = counts.agg(F.count_distinct("age_segment").alias("__segs"))
    in_sets = top.groupBy("source_topic").agg(F.count(F.lit(1)).alias("__in"))
    flag = (attach_row(in_sets, segments)
            .select("source_topic", (F.col("__in") == F.col("__segs")).alias("in_all")))
    return (top.withColumn("cum_share", F.sum("share").over(cum)).join(flag, "source_topic")
            .select("age_segment", "rank", "source_topic", "events", "share", "cum_share", "in_all"))


def approx_daily_topic_users(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact distinct events and HyperLogLog++ distinct users per day and item topic.

    Rows are first reduced to one per event (which also absorbs copies), so the second
    aggregation counts events exactly and sketches users without a distinct rewrite.
    A relative standard deviation of 2% keeps 95% of estimates within about 4%.
    """
    log = _feed(spark, data_dir).where(F.col("item_topic").isNotNull())
    per_event = log.groupBy(utc_date_ms("ts_ms").alias("day"), "item_topic", "event_id").agg(
        F.min("user_id").alias("user_id"))
    agg = per_event.groupBy("day", "item_topic").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("users"))
    return agg.select("day", "item_topic", "events", F.least("users", "events").alias("users"))


# ---------------------------------------------------------------- range refresh

def _range_ms(start, end):
    """Raw ``ts_ms`` bounds whose rounded minute can fall in ``[start, end]`` (for pushdown)."""
    lo = F.unix_millis(utc_timestamp(start)) - 30_000
    hi = F.unix_millis(utc_timestamp(end)) + 30_000
    return lo, hi


def long_rollups(engagement: DataFrame, visits: DataFrame) -> DataFrame:
    """Both rollups in one long table ``(rollup, keys..., value)``; absent keys are NULL."""
    s = F.lit(None).cast("string")
    e = engagement.select(F.lit("engagement").alias("rollup"), "item_topic", s.alias("source_topic"),
                          "age_segment", "dt", "event", F.col("unique_users").alias("value"))
    v = visits.select(F.lit("visits").alias("rollup"), "item_topic", "source_topic", "age_segment", "dt",
                      s.alias("event"), F.col("visits").alias("value"))
    return e.unionByName(v)


def refresh_rollups(spark: SparkSession, data_dir: str, store: str, start: str, end: str) -> None:
    """Recompute both rollups for minutes ``[start, end]`` and replace that range in ``store``."""
    lo, hi = _range_ms(start, end)
    log = _feed(spark, data_dir).where(F.col("ts_ms").between(lo, hi))
    in_range = minute_timestamp("ts_ms").between(utc_timestamp(start), utc_timestamp(end))
    log = log.where(in_range)
    replace_range(spark, engagement_cells(log), f"{store}/engagement", start, end)
    replace_range(spark, visit_cells(log), f"{store}/visits", start, end)


def read_rollups(spark: SparkSession, store: str, start: str | None = None, end: str | None = None
                 ) -> DataFrame:
    """The stored rollups as one long table, optionally limited to minutes in a range."""
    def table(name):
        t = spark.read.parquet(f"{store}/{name}")
        if start:
            t = t.where((F.col("dt_date") >= utc_date(utc_timestamp(start))) & (F.col("dt") >= utc_timestamp(start)))
        if end:
            t = t.where((F.col("dt_date") <= utc_date(utc_timestamp(end))) & (F.col("dt") <= utc_timestamp(end)))
        return t.drop("dt_date")

    return long_rollups(table("engagement"), table("visits"))


def feed_rollup_refresh(spark: SparkSession, data_dir: str, start: str | None = None,
                        end: str | None = None, store: str | None = None) -> DataFrame:
    """Refresh the stored rollups for a range (default: the whole log) and return that range.

    Without ``start``/``end`` the range is the log's span of rounded minutes, read as two
    scalars before the refresh.
    """
    store = store or run_dir(spark, "feed_rollups")
    if start is None or end is None:
        b = _feed(spark, data_dir).agg(F.min(round_ms_to_minute("ts_ms")).alias("lo"),
                                       F.max(round_ms_to_minute("ts_ms")).alias("hi")).first()
        if b["lo"] is None:
            return read_rollups_empty(spark)
        start = start or format_utc_ms(b["lo"])
        end = end or format_utc_ms(b["hi"])
    refresh_rollups(spark, data_dir, store, start, end)
    return read_rollups(spark, store, start, end)


def read_rollups_empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "rollup string, item_topic string, source_topic string, "
                                     "age_segment string, dt timestamp, event string, value bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB)

MINUTE_SQL = ("epoch_ms((CASE WHEN ts_ms % 60000 > 30000 OR (ts_ms % 60000 = 30000 AND (ts_ms // 60000) % 2 = 1) "
              "THEN ts_ms // 60000 + 1 ELSE ts_ms // 60000 END) * 60000)")

ENGAGEMENT_CELLS_SQL = f"""
SELECT item_topic, age_segment, {MINUTE_SQL} AS dt, event, count(DISTINCT user_id) AS unique_users
FROM feed_log WHERE item_topic IS NOT NULL AND age_segment IS NOT NULL AND event IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

VISIT_CELLS_SQL = f"""
SELECT item_topic, source_topic, age_segment, {MINUTE_SQL} AS dt, count(DISTINCT event_id) AS visits
FROM feed_log WHERE item_topic IS NOT NULL AND source_topic IS NOT NULL AND age_segment IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TOPIC_MINUTE_VISITS_SQL = "WITH v AS (" + VISIT_CELLS_SQL + """)
SELECT item_topic, dt, CAST(sum(visits) AS BIGINT) AS visits FROM v GROUP BY 1, 2
"""

SOURCE_TOPIC_SHARE_SQL = "WITH v AS (" + VISIT_CELLS_SQL + """),
s AS (SELECT source_topic, CAST(sum(visits) AS BIGINT) AS visits FROM v GROUP BY 1)
SELECT source_topic, visits, visits / sum(visits) OVER () AS share FROM s
"""

EVENT_DEPTH_SQL = "WITH e AS (" + ENGAGEMENT_CELLS_SQL + """),
a AS (SELECT event, avg(unique_users) AS avg_users FROM e GROUP BY 1)
SELECT event, avg_users, 100.0 * avg_users / max(avg_users) OVER () AS pct FROM a
"""

FILTER_VALUES_SQL = f"""
SELECT DISTINCT 'item_topic' AS dimension, item_topic AS value FROM feed_log WHERE item_topic IS NOT NULL
UNION ALL SELECT DISTINCT 'source_topic', source_topic FROM feed_log WHERE source_topic IS NOT NULL
UNION ALL SELECT DISTINCT 'age_segment', age_segment FROM feed_log WHERE age_segment IS NOT NULL
UNION ALL SELECT DISTINCT 'event', event FROM feed_log WHERE event IS NOT NULL
UNION ALL SELECT 'dt_min', strftime(min({MINUTE_SQL}), '%Y-%m-%d %H:%M:%S') FROM feed_log
UNION ALL SELECT 'dt_max', strftime(max({MINUTE_SQL}), '%Y-%m-%d %H:%M:%S') FROM feed_log
"""

MONDAY_MORNING_TOP_TOPICS_SQL = """
WITH s AS (SELECT * FROM feed_log
           WHERE dayname(epoch_ms(ts_ms)) = 'Monday'
             AND strftime(epoch_ms(ts_ms), '%H:%M:%S') > '07:00:00'
             AND strftime(epoch_ms(ts_ms), '%H:%M:%S') < '11:00:00'
             AND age_segment IS NOT NULL AND item_topic IS NOT NULL),
c AS (SELECT age_segment, item_topic, count(DISTINCT event_id) AS events FROM s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY age_segment ORDER BY events DESC, item_topic) AS rank FROM c)
SELECT age_segment, CAST(rank AS INTEGER) AS rank, item_topic, events FROM r WHERE rank <= 10
"""

TOP_REACH_TOPICS_SQL = """
WITH c AS (SELECT age_segment, item_topic, count(DISTINCT user_id) AS users, count(DISTINCT event_id) AS events
           FROM feed_log WHERE item_topic IS NOT NULL AND age_segment IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY age_segment ORDER BY users DESC, events DESC, item_topic) AS rank
      FROM c)
SELECT age_segment, CAST(rank AS INTEGER) AS rank, item_topic, users, events FROM r WHERE rank <= 3
"""

TOP_SOURCE_SETS_SQL = """
WITH c AS (SELECT age_segment, source_topic, count(DISTINCT event_id) AS events
           FROM feed_log WHERE source_topic IS NOT NULL AND age_segment IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY age_segment ORDER BY events DESC, source_topic) AS rank FROM c),
t AS (SELECT *, events / sum(events) OVER (PARTITION BY age_segment) AS share FROM r WHERE rank <= 5),
segs AS (SELECT count(DISTINCT age_segment) AS n FROM c),
ins AS (SELECT source_topic, count(*) = (SELECT n FROM segs) AS in_all FROM t GROUP BY 1)
SELECT age_segment, CAST(rank AS INTEGER) AS rank, source_topic, events, share,
       sum(share) OVER (PARTITION BY age_segment ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cum_share, in_all
FROM t JOIN ins USING (source_topic)
"""

BOTH_ROLLUPS_SQL = "WITH e AS (" + ENGAGEMENT_CELLS_SQL + "), v AS (" + VISIT_CELLS_SQL + """)
SELECT 'engagement' AS rollup, item_topic, CAST(NULL AS VARCHAR) AS source_topic, age_segment, dt, event,
       unique_users AS value FROM e
UNION ALL
SELECT 'visits', item_topic, source_topic, age_segment, dt, CAST(NULL AS VARCHAR), visits FROM v
"""


def feed_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and users per UTC hour of day and event type, for time-of-day planning."""
    log = _feed(spark, data_dir)
    hour = F.pmod(F.floor(F.col("ts_ms") / 3_600_000).cast("long"), F.lit(24)).cast("int")
    return log.groupBy(hour.alias("hour"), "event").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("user_id").alias("users"))


HOURLY_PROFILE_SQL = """
SELECT CAST(hour(epoch_ms(ts_ms)) AS INTEGER) AS hour, event, count(DISTINCT event_id) AS events,
       count(DISTINCT user_id) AS users
FROM feed_log GROUP BY 1, 2
"""
