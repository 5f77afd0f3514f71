"""Structured Streaming jobs over the feed log read in arrival order.

Two jobs:

``ingest_feed_stream``
    Lands every event once in a typed table keyed by ``event_id``. Each micro-batch is
    reduced to the earliest arrival per ``event_id`` and only ids absent from the target
    are appended. The check against the target reads only the target's partitions for
    the batch's event dates (the target is partitioned by UTC event date), so the cost
    of a batch does not grow with the history. A replayed batch finds its ids already
    present and adds nothing, which together with the checkpoint makes the job
    exactly-once across stops and restarts.

``stream_rollups``
    Maintains the per-minute engagement (distinct users) and visit (distinct events)
    rollups. The rounded minute ``dt`` carries a watermark of ``lateness`` plus two
    minutes; a cell is emitted once, in append mode, when the watermark passes its
    minute, so no stored cell ever holds a partial count. A user or event that a cell has
    already counted is dropped by key: the state store holds one small row for each, spread
    over all tasks and removed with the minute, so a busy cell is no single large value.
    Each micro-batch's closed cells go to their own folder, overwritten on replay, so output is
    exactly-once. When a finite input has been read completely, :func:`close_open_minutes`
    writes the minutes the watermark has not yet passed from the batch rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from prodlytics.functions.timeparts import minute_timestamp, utc_date_ms
from prodlytics.plans.feed import ENGAGEMENT_KEY, VISITS_KEY, engagement_cells, long_rollups, visit_cells
from prodlytics.sources.tables import schema_of, table_path

FEED_COLUMNS = ["event_id", "ts", "user_id", "event", "item_topic", "source_topic", "age_segment",
                "received_ms"]


# Files a micro-batch reads at most, which bounds its rows and the open minutes in the state.
FILES_PER_BATCH = 64


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     pattern: str | None = None) -> DataFrame:
    """The feed log as a stream of the Parquet files at ``source``, a folder or a single file.

    Files are read in the order in which they were last changed, so whoever writes them must do so
    in arrival order. ``pattern`` limits the files read (a glob on file names).
    """
    r = spark.readStream.schema(schema_of("feed_log"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    source = source.rstrip("/")
    return r.parquet(f"{source[:-1]}[{source[-1]}]")  # streams take a single file only as a glob


def read_feed_batch(spark: SparkSession, source: str, pattern: str | None = None) -> DataFrame:
    r = spark.read.schema(schema_of("feed_log"))
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    return r.parquet(source)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------- ingest

def earliest_per_event(batch: DataFrame) -> DataFrame:
    """One row per ``event_id``: the columns of its earliest arrival."""
    first = batch.groupBy("event_id").agg(F.min(F.struct(
        "received_ms", "ts_ms", "user_id", "event", "item_topic", "source_topic", "age_segment")).alias("f"))
    return first.select(
        "event_id", F.timestamp_millis("f.ts_ms").alias("ts"), "f.user_id", "f.event", "f.item_topic",
        "f.source_topic", "f.age_segment", "f.received_ms", utc_date_ms("f.ts_ms").alias("event_date"))


def upsert_new_events(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Append the events of ``batch`` whose ``event_id`` is not yet in ``target``."""
    rows = earliest_per_event(batch).persist()
    try:
        dates = [r["event_date"] for r in rows.select("event_date").distinct().collect()]
        if not dates:
            return
        existing = _read_or_none(spark, target)
        new = rows
        if existing is not None:
            known = existing.where(F.col("event_date").isin(dates)).select("event_id")
            new = rows.join(known, "event_id", "left_anti")
        new.write.mode("append").partitionBy("event_date").parquet(target)
    finally:
        rows.unpersist()


def ingest_feed_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       pattern: str | None = None):
    """Start (and, for ``available_now``, finish) the ingest stream; returns the query."""
    stream = read_feed_stream(spark, source, max_files_per_trigger, pattern)
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, _id: upsert_new_events(df.sparkSession, df, target)))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*FEED_COLUMNS)


# ---------------------------------------------------------------- rollups

def _with_minute(stream: DataFrame, lateness_minutes: int) -> DataFrame:
    delay = f"{lateness_minutes + 2} minutes"
    return stream.withColumn("dt", minute_timestamp("ts_ms")).withWatermark("dt", delay)


def engagement_stream(stream: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    s = _with_minute(stream, lateness_minutes).where(
        F.col("item_topic").isNotNull() & F.col("age_segment").isNotNull() & F.col("event").isNotNull())
    once = s.select(*ENGAGEMENT_KEY, "user_id").dropDuplicates([*ENGAGEMENT_KEY, "user_id"])
    return once.groupBy(*ENGAGEMENT_KEY).agg(F.count("user_id").alias("unique_users"))


def visits_stream(stream: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    s = _with_minute(stream, lateness_minutes).where(
        F.col("item_topic").isNotNull() & F.col("source_topic").isNotNull() & F.col("age_segment").isNotNull())
    once = s.select(*VISITS_KEY, "event_id").dropDuplicates([*VISITS_KEY, "event_id"])
    return once.groupBy(*VISITS_KEY).agg(F.count("event_id").alias("visits"))


def _write_batch(df: DataFrame, batch_id: int, table: str) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def stream_rollups(spark: SparkSession, source: str, store: str, checkpoint: str,
                   lateness_minutes: int = 10, max_files_per_trigger: int | None = None,
                   available_now: bool = True, pattern: str | None = None) -> dict:
    """Run both rollup streams into ``store/engagement`` and ``store/visits``.

    Returns the final watermark of each stream (epoch milliseconds, or None).
    """
    marks = {}
    for name, build in (("engagement", engagement_stream), ("visits", visits_stream)):
        cells = build(read_feed_stream(spark, source, max_files_per_trigger, pattern), lateness_minutes)
        table = f"{store}/{name}"
        w = (cells.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}")
             .foreachBatch(lambda df, i, t=table: _write_batch(df, i, t)))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        q = w.start()
        if not available_now:
            marks[name] = q
            continue
        q.awaitTermination()
        marks[name] = _watermark_ms(spark, f"{checkpoint}/{name}")
    return marks


def _watermark_ms(spark: SparkSession, checkpoint: str) -> int | None:
    """The watermark up to which a stream has emitted its cells, from its checkpoint.

    The checkpoint knows it also when the last run found no new data.
    """
    mark = F.get_json_object("value", "$.batchWatermarkMs").cast("long")
    logged = spark.read.text(f"{checkpoint}/offsets").where(F.col("value").contains("batchWatermarkMs"))
    return logged.agg(F.max(mark)).first()[0] or None


def close_open_minutes(spark: SparkSession, source: str, store: str, watermarks: dict,
                       pattern: str | None = None) -> None:
    """Write the cells the watermark has not passed, once the finite input is fully read.

    A cell is still open when its minute is after the watermark; none of its rows were
    dropped, so the batch rollup over the source gives exactly the state's values.
    """
    log = read_feed_batch(spark, source, pattern)
    for name, cells_of in (("engagement", engagement_cells), ("visits", visit_cells)):
        wm = watermarks.get(name)
        part = log if wm is None else log.where(F.col("ts_ms") > F.lit(wm - 30_000))
        cells = cells_of(part)
        if wm is not None:
            cells = cells.where(F.col("dt") > F.timestamp_millis(F.lit(wm)))
        cells.write.mode("overwrite").parquet(f"{store}/{name}/batch_id=closed")


def read_stream_rollups(spark: SparkSession, store: str) -> DataFrame:
    e = _read_or_none(spark, f"{store}/engagement")
    v = _read_or_none(spark, f"{store}/visits")
    if e is None or v is None:
        raise RuntimeError(f"no rollups under {store}")
    return long_rollups(e.drop("batch_id"), v.drop("batch_id"))


# ---------------------------------------------------------------- whole-log runs

def feed_log_stream_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the feed log below ``data_dir`` into an event table and return the table."""
    from prodlytics.session import run_dir
    base = run_dir(spark, "feed_ingest")
    target = target or f"{base}/events"
    checkpoint = checkpoint or f"{base}/checkpoint"
    ingest_feed_stream(spark, table_path(data_dir, "feed_log"), target, checkpoint, max_files_per_trigger)
    return read_ingested(spark, target)


def feed_rollup_stream(spark: SparkSession, data_dir: str, store: str | None = None,
                       checkpoint: str | None = None, lateness_minutes: int = 10,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the feed log into both rollups, close the remaining minutes, return the rollups."""
    from prodlytics.session import run_dir
    base = run_dir(spark, "feed_rollup_stream")
    store = store or f"{base}/rollups"
    checkpoint = checkpoint or f"{base}/checkpoint"
    source = table_path(data_dir, "feed_log")
    marks = stream_rollups(spark, source, store, checkpoint, lateness_minutes, max_files_per_trigger)
    close_open_minutes(spark, source, store, marks)
    return read_stream_rollups(spark, store)


# Reference SQL (DuckDB): the event table the ingest stream converges to.
EARLIEST_ARRIVAL_PER_EVENT_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ms, ts_ms, user_id NULLS FIRST,
                                        event NULLS FIRST, item_topic NULLS FIRST, source_topic NULLS FIRST,
                                        age_segment NULLS FIRST) AS rn FROM feed_log)
SELECT event_id, epoch_ms(ts_ms) AS ts, user_id, event, item_topic, source_topic, age_segment, received_ms
FROM o WHERE rn = 1
"""
