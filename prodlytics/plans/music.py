"""A music service's play log: cleaning, and plays compared by city, weekday and time of day.

A play has ``user_id``, ``track``, ``artist``, ``genre``, ``city``, ``play_time`` (``HH:mm:ss``) and ``weekday``
(English name). The log carries no date, so equal rows are taken for one play sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.session import run_dir
from prodlytics.sources.sinks import write_table

PLAY = ["user_id", "track", "artist", "genre", "city", "play_time", "weekday"]
# Spellings of one genre, and the one that is kept.
HIPHOP_SPELLINGS = ["hip", "hop", "hip-hop"]
HIPHOP = "hiphop"
# Weekday and open interval of the time of day; None takes every play.
WINDOWS: dict[str, tuple[str, str, str] | None] = {
    "monday_morning": ("Monday", "07:00:00", "11:00:00"),
    "friday_evening": ("Friday", "17:00:00", "23:00:00"),
    "all": None,
}


def filled_plays(plays: DataFrame) -> DataFrame:
    """Plays with a genre, its spellings merged, and ``unknown`` for a missing track or artist."""
    genre = F.when(F.col("genre").isin(HIPHOP_SPELLINGS), HIPHOP).otherwise(F.col("genre"))
    known = {c: F.coalesce(c, F.lit("unknown")) for c in ("track", "artist")}
    return plays.where("genre IS NOT NULL").withColumns({**known, "genre": genre}).select(PLAY)


def clean_plays(plays: DataFrame) -> DataFrame:
    """One row per distinct play. Cleaning the result again changes nothing."""
    return filled_plays(plays).distinct()


def store_clean_plays(spark: SparkSession, plays: DataFrame, output: str | None = None) -> DataFrame:
    """Writes the clean plays to ``plays`` below ``output`` and what became of the rows to ``report``.

    The report has one row: ``rows_read``, ``missing_genre``, ``repeated`` and ``rows_kept``. Returns the plays.
    """
    target = output or run_dir(spark, "music_plays")
    write_table(clean_plays(plays), f"{target}/plays")
    stored = spark.read.parquet(f"{target}/plays")
    read = plays.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("genre").isNull()).alias("missing_genre"))
    kept = stored.agg(F.count(F.lit(1)).alias("rows_kept"))  # one row, like the counts of the log
    repeated = F.col("rows_read") - F.col("missing_genre") - F.col("rows_kept")
    write_table(read.join(F.broadcast(kept)).select("rows_read", "missing_genre", repeated.alias("repeated"), "rows_kept"),
                f"{target}/report")
    return stored


def _in_window(name: str) -> Column:
    if WINDOWS[name] is None:
        return F.lit(True)
    weekday, after, before = WINDOWS[name]
    return (F.col("weekday") == weekday) & (F.col("play_time") > after) & (F.col("play_time") < before)


def top_genres(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played genres per city in every window of ``WINDOWS``, from clean plays.

    Ties go to the genre that comes first by its code points. ``in_all`` marks genres in the list of every
    city that has one for the window. All windows are counted in one pass over the plays.
    """
    counts = plays.groupBy("city", "genre").agg(*[F.count_if(_in_window(w)).alias(w) for w in WINDOWS])
    ranked = counts.unpivot(["city", "genre"], list(WINDOWS), "window", "plays").where("plays > 0").withColumn(
        "rank", F.row_number().over(Window.partitionBy("city", "window").orderBy(F.desc("plays"), "genre")))
    lists = ranked.where(F.col("rank") <= k)
    cities = F.size(F.collect_set(F.struct("city")).over(Window.partitionBy("window")))  # a NULL city counts too
    return lists.withColumn("cities", cities).select(
        "city", "window", "rank", "genre", "plays",
        (F.count(F.lit(1)).over(Window.partitionBy("window", "genre")) == F.col("cities")).alias("in_all"))


def plays_by_city_day(plays: DataFrame, weekdays: tuple[str, ...] = ("Monday", "Wednesday", "Friday")) -> DataFrame:
    """Plays of each city on the given weekdays, one column per weekday."""
    return plays.groupBy("city").agg(*[F.count_if(F.col("weekday") == d).alias(d.lower()) for d in weekdays])


def plays_report(spark: SparkSession, plays: DataFrame, output: str | None = None) -> DataFrame:
    """From the raw log to the comparison of cities: one row per ``section``, ``city``, ``item`` and ``plays``.

    Sections: plays per ``weekday``, per ``hour`` of the day, and the top genres of each window.
    """
    clean = store_clean_plays(spark, plays, output)
    parts = [clean.groupBy("city", item.alias("item")).agg(F.count(F.lit(1)).alias("plays"))
             .select(F.lit(section).alias("section"), "city", "item", "plays")
             for section, item in (("weekday", F.col("weekday")), ("hour", F.substring("play_time", 1, 2)))]
    genres = top_genres(clean).select(F.concat(F.lit("top genres: "), "window").alias("section"), "city",
                                      F.col("genre").alias("item"), "plays")
    return parts[0].unionAll(parts[1]).unionAll(genres)
