"""Game sales per title and platform: cleaning, platform lifecycles, regions and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.text import trim_lower
from prodlytics.operators.hypothesis import t_test
from prodlytics.operators.reshape import transpose
from prodlytics.operators.shares import with_share
from prodlytics.session import run_dir
from prodlytics.sources.sinks import write_table
from prodlytics.sources.tables import load

REGIONS = {"north america": "na_sales", "europe": "eu_sales", "japan": "jp_sales", "other": "other_sales"}


def with_typed_scores(games: DataFrame) -> DataFrame:
    """Both scores on a scale of 0 to 10, the state of the user score, and world sales.

    ``user_score_status`` is ``missing``, ``pending`` (to be decided), ``scored`` or ``invalid``.
    """
    text = trim_lower("user_score")
    status = (F.when(text.isNull(), "missing").when(text == "tbd", "pending")
              .when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), "scored").otherwise("invalid"))
    return games.select(
        "*", status.alias("user_score_status"), F.when(status == "scored", text.try_cast("double")).alias("typed"),
        (F.col("critic_score") / 10).alias("critic"), sum(F.col(c) for c in REGIONS.values()).alias("total_sales")
    ).withColumns({"user_score": F.col("typed"), "critic_score": F.col("critic")}).drop("typed", "critic")


def clean_games(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write ``games/`` and, for rows without a name, ``quarantine/``; return the games."""
    target = output or run_dir(spark, "games")
    raw = load(spark, data_dir, "game_sales")
    write_table(raw.where("name IS NULL"), f"{target}/quarantine")
    write_table(with_typed_scores(raw.where("name IS NOT NULL")).select(
        "game_id", "name", "platform", "release_year", "genre", "total_sales", "critic_score", "user_score",
        "user_score_status", "rating"), f"{target}/games")
    return spark.read.parquet(f"{target}/games")


def platform_lifecycles(games: DataFrame) -> DataFrame:
    """First and last year, years on sale, games and sales per platform."""
    return games.where("release_year IS NOT NULL").groupBy("platform").agg(
        F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"),
        (F.max("release_year") - F.min("release_year") + 1).alias("years"),
        F.count(F.lit(1)).alias("games"), F.sum("total_sales").alias("sales"))


def regional_shares(games: DataFrame, by: str, regions: dict[str, str], top: int, everywhere: bool) -> DataFrame:
    """Sales of the leading values of ``by`` in each region, as shares of what the leading set sells there.

    The set holds the values that are among the ``top`` in all regions (``everywhere``), or the ``top`` by
    total sales. Ties go to the first name. ``regions`` maps names to sales columns, and ``cum_share`` adds
    the shares up from the largest total down.
    """
    sums = games.where(F.col(by).isNotNull()).groupBy(F.col(by).alias("member")).agg(
        F.sum("total_sales").alias("total"), *[F.sum(c).alias(r) for r, c in regions.items()])
    place = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("sales"), "member"))
    if everywhere:
        ranked = sums.unpivot("member", list(regions), "region", "sales").withColumn("place", place).where(F.col("place") <= top)
        leading = ranked.groupBy("member").agg(F.count(F.lit(1)).alias("regions")).where(F.col("regions") == len(regions))
        leaders = sums.join(leading.select("member"), "member")
    else:
        leaders = sums.orderBy(F.desc("total"), "member").limit(top)
    rows = with_share(leaders.unpivot(["member", "total"], list(regions), "region", "sales"), "sales", "share", ["region"])
    so_far = Window.partitionBy("region").orderBy(F.desc("total"), "member").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("member", "region", "sales", "share", F.sum("share").over(so_far).alias("cum_share"),
                       F.count(F.lit(1)).over(so_far).alias("rank"))


def regional_top_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the platforms that lead in every region, and the leading genres, share each region's sales."""
    games = with_typed_scores(load(spark, data_dir, "game_sales").where("name IS NOT NULL"))
    regions = {"na": "na_sales", "eu": "eu_sales", "jp": "jp_sales"}
    parts = [regional_shares(games, by, regions, top, everywhere).select(F.lit(by).alias("dimension"), "member", "region", "sales", "share", "cum_share")
             for by, top, everywhere in (("platform", 10, True), ("genre", 5, False))]
    return parts[0].unionByName(parts[1])


def region_sales_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with one row per region and one column per platform."""
    sales = load(spark, data_dir, "game_sales").groupBy("platform").agg(*[F.sum(c).alias(r) for r, c in REGIONS.items()])
    return transpose(sales, "platform", "region")


def games_report(spark: SparkSession, data_dir: str, platforms: tuple[str, str] = ("Desk", "OrbX"),
                 genres: tuple[str, str] = ("Action", "Sports")) -> DataFrame:
    """What sells where and whether scores matter: one row per ``section``, ``item`` and ``metric``.

    Sections: sales by year, platform lifecycles, shares of the leading platforms and genres within each region,
    correlation of scores with sales per platform, and t-tests of user scores between two
    ``platforms`` and two ``genres``.
    """
    games = with_typed_scores(load(spark, data_dir, "game_sales").where("name IS NOT NULL"))

    def rows(df: DataFrame, section: str, item: str | Column, *metrics: str) -> DataFrame:
        item = F.col(item) if isinstance(item, str) else item
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m")
        ).select("section", "item", "m.*")

    years = games.groupBy("release_year").agg(F.count(F.lit(1)).alias("games"), F.sum("total_sales").alias("sales"))
    scores = games.groupBy("platform").agg(F.corr("critic_score", "total_sales").alias("critics"),
                                           F.corr("user_score", "total_sales").alias("users"))
    parts = [rows(years, "year", "release_year", "games", "sales"),
             rows(platform_lifecycles(games), "platform", "platform", "first_year", "last_year", "years", "games", "sales"),
             rows(scores, "score correlation", "platform", "critics", "users")]
    main = {r: c for r, c in REGIONS.items() if r != "other"}
    parts += [rows(regional_shares(games, by, main, top, everywhere), f"regional {by}", F.concat_ws(": ", "region", "member"), "rank", "share", "cum_share")
              for by, top, everywhere in (("platform", 10, True), ("genre", 5, False))]
    parts += [rows(t_test(games, "user_score", by, a, b), f"{by} user scores", F.lit(f"{a} - {b}"), "mean_1", "mean_2", "t", "p_value")
              for by, (a, b) in (("platform", platforms), ("genre", genres))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_GAMES_SQL = """
WITH t AS (SELECT *, lower(trim(user_score)) AS s FROM game_sales WHERE name IS NOT NULL)
SELECT game_id, name, platform, release_year, genre, na_sales + eu_sales + jp_sales + other_sales AS total_sales,
       critic_score / 10 AS critic_score,
       CASE WHEN regexp_full_match(s, '[0-9]+(\\.[0-9]+)?') THEN CAST(s AS DOUBLE) END AS user_score,
       CASE WHEN s IS NULL THEN 'missing' WHEN s = 'tbd' THEN 'pending'
            WHEN regexp_full_match(s, '[0-9]+(\\.[0-9]+)?') THEN 'scored' ELSE 'invalid' END AS user_score_status, rating
FROM t
"""

REGIONAL_SHARES_SQL = """
WITH g AS (SELECT *, na_sales + eu_sales + jp_sales + other_sales AS total FROM game_sales WHERE name IS NOT NULL),
l AS (SELECT 'platform' AS dimension, platform AS member, sum(total) AS total, sum(na_sales) AS na, sum(eu_sales) AS eu, sum(jp_sales) AS jp
      FROM g GROUP BY platform
      UNION ALL
      SELECT 'genre', genre, sum(total), sum(na_sales), sum(eu_sales), sum(jp_sales) FROM g WHERE genre IS NOT NULL GROUP BY genre),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY total DESC, member) AS by_total,
             greatest(row_number() OVER (PARTITION BY dimension ORDER BY na DESC, member),
                      row_number() OVER (PARTITION BY dimension ORDER BY eu DESC, member),
                      row_number() OVER (PARTITION BY dimension ORDER BY jp DESC, member)) AS worst FROM l),
s AS (SELECT * FROM r WHERE CASE dimension WHEN 'platform' THEN worst <= 10 ELSE by_total <= 5 END),
u AS (SELECT dimension, member, total, 'na' AS region, na AS sales FROM s
      UNION ALL SELECT dimension, member, total, 'eu', eu FROM s
      UNION ALL SELECT dimension, member, total, 'jp', jp FROM s),
p AS (SELECT *, sales / nullif(sum(sales) OVER (PARTITION BY dimension, region), 0) AS share FROM u)
SELECT dimension, member, region, sales, share,
       sum(share) OVER (PARTITION BY dimension, region ORDER BY total DESC, member ROWS UNBOUNDED PRECEDING) AS cum_share FROM p
"""
