"""Cleaning ingest of the raw app event log.

Raw client events arrive with names in varying case and spacing, synonyms, junk,
copies and late rows. The ingest maps each name to its canonical form, sends rows with
unknown or missing names to a quarantine table unchanged, and keeps one row per
distinct ``(user_id, event_time, event_name, amount, device)`` with the earliest
arrival time. The output is partitioned by UTC event date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.functions.text import canonical_event_name
from prodlytics.functions.timeparts import utc_date
from prodlytics.session import run_dir
from prodlytics.sources.sinks import write_table
from prodlytics.sources.tables import load

EVENT_KEY = ["user_id", "event_time", "event_name", "amount", "device"]


def with_canonical_names(raw: DataFrame) -> DataFrame:
    """Adds ``canonical`` (NULL for unknown or missing names)."""
    return raw.withColumn("canonical", canonical_event_name("event_name"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Good events: canonical names, one row per distinct event key, earliest arrival."""
    named = with_canonical_names(raw).where(F.col("canonical").isNotNull())
    return (named.groupBy("user_id", "event_time", F.col("canonical").alias("event_name"),
                          "amount", "device")
            .agg(F.min("received_at").alias("received_at"))
            .select("user_id", "event_time", utc_date("event_time").alias("event_date"),
                    "event_name", "amount", "device", "received_at"))


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw rows with a missing or unknown event name, unchanged."""
    return with_canonical_names(raw).where(F.col("canonical").isNull()).drop("canonical")


def good_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event table computed from the raw log (not written)."""
    return clean_events(load(spark, data_dir, "app_events"))


def ingest_app_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean event table (by ``event_date``) and the quarantine table.

    ``output`` receives ``events/`` and ``quarantine/``; both are overwritten, so a
    rerun over the same input leaves the same tables. Returns the written events.
    """
    target = output or run_dir(spark, "app_events_ingest")
    raw = load(spark, data_dir, "app_events")
    write_table(clean_events(raw), f"{target}/events", ["event_date"])
    write_table(quarantined(raw), f"{target}/quarantine")
    events = spark.read.parquet(f"{target}/events")
    return events.select("user_id", "event_time", "event_date", "event_name", "amount", "device",
                         "received_at")


# Reference SQL (DuckDB) for the clean event table over the raw ``app_events`` view.
CANONICAL_NAME_SQL = """CASE
  WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = 'show_contacts' THEN 'contacts_show'
  WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN
       ('search_1', 'search_2', 'search_3', 'search_4', 'search_5', 'search_6', 'search_7') THEN 'search'
  ELSE lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) END"""

KNOWN_NAMES_SQL = ("('login', 'main_screen', 'search', 'product_page', 'tips_show', 'tips_click', "
                   "'photos_show', 'map', 'favorites_add', 'product_cart', 'contacts_show', "
                   "'contacts_call', 'purchase', 'tutorial')")

CLEAN_EVENTS_SQL = f"""
SELECT user_id, event_time AT TIME ZONE 'UTC' AS event_time,
       CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, canonical AS event_name, amount, device,
       min(received_at) AT TIME ZONE 'UTC' AS received_at
FROM (SELECT *, {CANONICAL_NAME_SQL.format(c='event_name')} AS canonical FROM app_events)
WHERE canonical IN {KNOWN_NAMES_SQL}
GROUP BY user_id, event_time, canonical, amount, device
"""
