"""Register of places to eat: types, chains and streets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.functions.text import trim_lower
from prodlytics.operators.ranks import exact_percentiles, group_medians, row_ranks
from prodlytics.operators.shares import attach_row, with_share
from prodlytics.sources.tables import load

# Words that tell the street among the parts of an address.
STREET_WORDS = ["улица", "проспект", "переулок", "шоссе", "бульвар", "проезд", "набережная", "площадь"]


def single_spaced(col: str | Column) -> Column:
    """Lower case, without outer white space, inner runs of it as one space."""
    return F.regexp_replace(trim_lower(col), r"\s+", " ")


def street_of(address: str) -> Column:
    """The part of an address that names a street, in one spelling; NULL without one."""
    part = F.get(F.filter(F.split(F.lower(address), ","),
                          lambda p: p.rlike(rf"(^|\s)({'|'.join(STREET_WORDS)})(\s|$)")), F.lit(0))
    return F.translate(single_spaced(part), "ё", "е")


def venue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues, chain outlets and mean seats per venue type."""
    types = load(spark, data_dir, "venues").groupBy(trim_lower("venue_type").alias("venue_type")).agg(
        F.count(F.lit(1)).alias("venues"), F.count_if("is_chain").alias("chain_venues"), F.avg("seats").alias("mean_seats"))
    return with_share(types, "venues", "share").select(
        "venue_type", "venues", "share", "chain_venues", (F.col("chain_venues") / F.col("venues")).alias("chain_share"), "mean_seats")


def chain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets and mean seats per chain, each against the median chain."""
    chains = load(spark, data_dir, "venues").where("is_chain").groupBy(single_spaced("name").alias("chain")).agg(
        F.count(F.lit(1)).alias("outlets"), F.avg("seats").alias("mean_seats"))
    usual = attach_row(attach_row(chains, group_medians(chains, "outlets", out="usual_outlets"), "left"),
                       group_medians(chains, "mean_seats", out="usual_seats"), "left")
    return usual.select("chain", "outlets", "mean_seats", (F.col("outlets") > F.col("usual_outlets")).alias("many_outlets"),
                        (F.col("mean_seats") > F.col("usual_seats")).alias("many_seats"))


def street_stats(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Venues and spread of seats per street, ranked by venues."""
    v = load(spark, data_dir, "venues").select(street_of("address").alias("street"), "seats").where("street IS NOT NULL")
    streets = v.groupBy("street").agg(F.count(F.lit(1)).alias("venues"), F.avg("seats").alias("seats_mean"),
                                      F.min("seats").alias("seats_min"), F.max("seats").alias("seats_max"))
    quartiles = exact_percentiles(v, "seats", [0.25, 0.5, 0.75], ["street"]).groupBy("street").agg(*[
        F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n)
        for p, n in [(0.25, "seats_q1"), (0.5, "seats_median"), (0.75, "seats_q3")]])
    ranked = row_ranks(spark, streets.join(quartiles, "street", "left"), [F.desc("venues"), F.asc("street")])
    return ranked.select("street", "venues", "rank", (F.col("rank") <= top).alias("top"), (F.col("venues") == 1).alias("single"),
                         "seats_mean", "seats_min", "seats_q1", "seats_median", "seats_q3", "seats_max")


def venues_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register at a glance: one row per ``section``, ``item`` and ``metric``.

    Sections are venue types, chains as a whole, the top streets, and streets with one venue.
    """
    def rows(df: DataFrame, section: str, item: Column, metrics: dict[str, Column]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), c.cast("double").alias("value")) for m, c in metrics.items()])).alias("m")
        ).select("section", "item", "m.*")

    streets = street_stats(spark, data_dir)
    chains = chain_profile(spark, data_dir).agg(
        F.count(F.lit(1)).alias("chains"), F.avg("outlets").alias("outlets"), F.avg("mean_seats").alias("seats"),
        F.count_if(F.col("many_outlets") & ~F.col("many_seats")).alias("small"))
    col = F.col
    return (rows(venue_mix(spark, data_dir), "type", col("venue_type"),
                 {m: col(m) for m in ("venues", "share", "chain_share", "mean_seats")})
            .unionAll(rows(chains, "chains", F.lit("all"), {"chains": col("chains"), "mean_outlets": col("outlets"),
                                                            "mean_seats": col("seats"), "many_small_outlets": col("small")}))
            .unionAll(rows(streets.where("top"), "top street", col("street"), {m: col(m) for m in ("rank", "venues", "seats_median")}))
            .unionAll(rows(streets.agg(F.count_if("single").alias("n")), "single-venue streets", F.lit("all"), {"streets": col("n")})))


# ---------------------------------------------------------------- reference SQL (DuckDB)

VENUE_TYPES_SQL = """
SELECT lower(trim(venue_type)) AS venue_type, count(*) AS venues, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE is_chain) AS chain_venues, count(*) FILTER (WHERE is_chain) / count(*) AS chain_share,
       avg(seats) AS mean_seats
FROM venues GROUP BY 1
"""

CHAINS_SQL = """
WITH c AS (SELECT regexp_replace(lower(trim(name)), '\\s+', ' ', 'g') AS chain, count(*) AS outlets, avg(seats) AS mean_seats
           FROM venues WHERE is_chain GROUP BY 1)
SELECT *, outlets > (SELECT median(outlets) FROM c) AS many_outlets, mean_seats > (SELECT median(mean_seats) FROM c) AS many_seats
FROM c
"""

STREETS_SQL = f"""
WITH p AS (SELECT seats, list_filter(string_split(lower(address), ','),
                  lambda x: regexp_matches(x, '(^|\\s)({'|'.join(STREET_WORDS)})(\\s|$)'))[1] AS part FROM venues),
s AS (SELECT replace(trim(regexp_replace(part, '\\s+', ' ', 'g')), 'ё', 'е') AS street, seats FROM p WHERE part IS NOT NULL),
g AS (SELECT street, count(*) AS venues, avg(seats) AS seats_mean, min(seats) AS seats_min, quantile_cont(seats, 0.25) AS seats_q1,
             quantile_cont(seats, 0.5) AS seats_median, quantile_cont(seats, 0.75) AS seats_q3, max(seats) AS seats_max
      FROM s GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY venues DESC, street) AS INTEGER) AS rank FROM g)
SELECT *, rank <= 10 AS top, venues = 1 AS single FROM r
"""
