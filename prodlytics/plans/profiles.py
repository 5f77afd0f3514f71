"""Stored profiles of app users, kept up to date from newly arrived events.

Three tables lie below one folder:

- ``events``: the clean events of every batch, by ``event_date`` and ``batch``. A batch writes only its own
  partitions, so running it again replaces them by the same rows.
- ``days``: one row per user and day, by ``event_date``. A batch recomputes the days that it has events of, from the
  events of all batches; an event that came in several of them counts once.
- ``profiles``: one row per user, summed up from the days.

So the order of the batches doesn't matter, the log is never read again, and a batch that stopped half-way is
mended by running it again. Only one batch may run at a time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.session import run_dir
from prodlytics.sources.app_events import EVENT_KEY, clean_events
from prodlytics.sources.sinks import write_table
from prodlytics.sources.tables import load

EVENTS = ("user_id bigint, event_time timestamp, event_name string, amount double, device string, "
          "event_date date, batch string")
DAYS = ("user_id bigint, first_event timestamp, last_event timestamp, events bigint, purchases bigint, revenue double, "
        "latest struct<back: bigint, device: string>, event_date date")


def _latest_device() -> Column:
    """The smallest of these is the latest event with a known device, then the first device by code points."""
    return F.min(F.when(F.col("device").isNotNull(), F.struct((-F.unix_micros("event_time")).alias("back"), "device")))


def _replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Replaces the partitions that ``df`` has rows of; the others stay."""
    (df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def daily_profiles(events: DataFrame) -> DataFrame:
    """One row per user and day from distinct events."""
    bought = F.col("event_name") == "purchase"
    return events.groupBy("user_id", "event_date").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"), F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("amount"))), F.lit(0.0)).alias("revenue"), _latest_device().alias("latest"))


def user_profiles(days: DataFrame) -> DataFrame:
    """One row per user from their days."""
    return days.groupBy("user_id").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("active_days"), F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"), F.min("latest")["device"].alias("last_device"))


def update_profiles(spark: SparkSession, raw: DataFrame, path: str, batch: str) -> None:
    """Adds newly arrived raw events, named ``batch``, to the tables below ``path``."""
    new = clean_events(raw).select(*EVENT_KEY, "event_date").withColumn("batch", F.lit(batch))
    _replace_partitions(new, f"{path}/events", "event_date", "batch")
    events = spark.read.schema(EVENTS).parquet(f"{path}/events")
    touched = [r[0] for r in events.where(F.col("batch") == batch).select("event_date").distinct().collect()]  # dates
    known = events.where(F.col("event_date").isin(touched)).drop("batch").distinct()
    _replace_partitions(daily_profiles(known), f"{path}/days", "event_date")
    write_table(user_profiles(spark.read.schema(DAYS).parquet(f"{path}/days")), f"{path}/profiles")


def refresh_user_profiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Feeds the event log to the stored profiles, one batch per month of arrival, and returns the profiles."""
    target = output or run_dir(spark, "user_profiles")
    log = load(spark, data_dir, "app_events")
    first, last = log.agg(F.min(F.unix_seconds("received_at")), F.max(F.unix_seconds("received_at"))).first()
    if first is None:
        update_profiles(spark, log, target, "none")
        return spark.read.parquet(f"{target}/profiles")
    start, end = (datetime.fromtimestamp(s, timezone.utc) for s in (first, last))
    months = [divmod(m, 12) for m in range(start.year * 12 + start.month - 1, end.year * 12 + end.month + 1)]
    bounds = [datetime(year, month + 1, 1, tzinfo=timezone.utc) for year, month in months]
    for begin, stop in zip(bounds, bounds[1:]):
        arrived = log.where((F.col("received_at") >= F.lit(begin)) & (F.col("received_at") < F.lit(stop)))
        update_profiles(spark, arrived, target, f"{begin:%Y-%m}")
    return spark.read.parquet(f"{target}/profiles")


# Reference SQL (DuckDB) over clean events, which ``{events}`` stands for.
USER_PROFILES_SQL = """
SELECT user_id, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS events,
       count(DISTINCT event_date) AS active_days, count(*) FILTER (event_name = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (event_name = 'purchase'), 0) AS revenue,
       first(device ORDER BY event_time DESC, device) FILTER (device IS NOT NULL) AS last_device
FROM ({events}) GROUP BY user_id
"""
