"""Property listings: cleaning, derived price fields, binning, ranks and price drivers.

The cleaning job folds place names, fills flags, derives unit price, date parts, floor
class and area shares, and writes the cleaned table; the analyses read the same
derivations. Ranks, medians and quartiles use the distributed exact-rank operator, so
the dominant city (two thirds of the rows) is never sorted on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.numeric import round_half_even, safe_div
from prodlytics.functions.text import clean_place_name
from prodlytics.functions.timeparts import month_name, weekday_name
from prodlytics.operators.profiling import describe_numeric, missing_report, table_profile
from prodlytics.operators.ranks import exact_percentiles, join_groups, null_safe_join, percentile_rank
from prodlytics.operators.shares import attach_row
from prodlytics.plans.gym import correlation_table
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import load


def _listings(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "listings")


def floor_class(floor="floor", floors_total="floors_total"):
    return (F.when(F.col(floor) == 1, F.lit("first"))
            .when(F.col(floor) == F.col(floors_total), F.lit("last")).otherwise(F.lit("other")))


def cleaned_listings(raw: DataFrame) -> DataFrame:
    """The cleaned listing rows with the derived fields of the price analysis."""
    date_post = F.to_date(F.substring("first_day_exposition", 1, 10))
    return raw.select(
        "listing_id", clean_place_name("locality_name").alias("clean_name"), date_post.alias("date_post"),
        weekday_name(date_post).alias("weekday"), month_name(date_post).alias("month"),
        F.year(date_post).alias("year"),
        F.when((F.col("rooms") == 0) & F.col("studio"), F.lit(1)).otherwise(F.col("rooms")).alias("rooms"),
        F.coalesce("balcony", F.lit(0)).alias("balcony"),
        F.coalesce("is_apartment", F.lit(False)).alias("is_apartment"),
        round_half_even(F.try_divide("last_price", "total_area")).cast("long").alias("price_meter"),
        floor_class().alias("floor_class"),
        round_half_even(F.try_divide(F.col("living_area") * 100.0, "total_area"), 3).alias("living_percent"),
        round_half_even(F.try_divide(F.col("kitchen_area") * 100.0, "total_area"), 3).alias("kitchen_percent"),
        "last_price", "total_area", "ceiling_height")


def listings_cleaning_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned listings table and return it."""
    return materialize(spark, cleaned_listings(_listings(spark, data_dir)), "listings_clean", output)


def place_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and distinct raw spellings per cleaned place name."""
    l = _listings(spark, data_dir)
    return l.groupBy(clean_place_name("locality_name").alias("clean_name")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("locality_name").alias("spellings"))


def locality_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean price per locality and year with the locality's first and last year."""
    c = cleaned_listings(_listings(spark, data_dir)).where(F.col("clean_name").isNotNull())
    per = c.groupBy("clean_name", "year").agg(F.count(F.lit(1)).alias("listings"),
                                              F.avg("last_price").alias("mean_price"))
    w = Window.partitionBy("clean_name")
    return per.select("clean_name", "year", "listings", "mean_price",
                      F.min("year").over(w).alias("first_year"), F.max("year").over(w).alias("last_year"))


def unit_price_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` localities by listings with their mean per-row price per square metre."""
    c = cleaned_listings(_listings(spark, data_dir)).where(F.col("clean_name").isNotNull())
    per = c.groupBy("clean_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.try_divide("last_price", "total_area")).alias("mean_price_meter"))
    ranked = per.orderBy(F.desc("listings"), F.desc("mean_price_meter"), F.asc("clean_name")).limit(k)
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("listings"), F.desc("mean_price_meter"),
                                                            F.asc("clean_name"))).alias("rank"),
                         "clean_name", "listings", "mean_price_meter")


def price_by_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, mean and exact median unit price by weekday, month and year of publication."""
    c = cleaned_listings(_listings(spark, data_dir))
    long = c.select("price_meter", F.explode(F.array(
        F.struct(F.lit("weekday").alias("part"), F.col("weekday").alias("value")),
        F.struct(F.lit("month").alias("part"), F.col("month").alias("value")),
        F.struct(F.lit("year").alias("part"), F.col("year").cast("string").alias("value")))).alias("r")) \
        .select("r.part", "r.value", F.col("price_meter").cast("double").alias("pm"))
    stats = long.groupBy("part", "value").agg(F.count(F.lit(1)).alias("listings"),
                                              F.avg("pm").alias("mean_price_meter"))
    return null_safe_join(stats, _median_table(long), ["part", "value"], how="left")


def _median_table(long: DataFrame) -> DataFrame:
    q = exact_percentiles(long.withColumnRenamed("value", "key"), "pm", [0.5], ["part", "key"])
    return q.select("part", F.col("key").alias("value"), F.col("value").alias("median_price_meter"))


def floor_class_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, mean and exact median price for first, last and other floors."""
    l = _listings(spark, data_dir).withColumn("floor_class", floor_class())
    stats = l.groupBy("floor_class").agg(F.count(F.lit(1)).alias("listings"),
                                         F.avg("last_price").alias("mean_price"))
    med = exact_percentiles(l, "last_price", [0.5], ["floor_class"]).select(
        "floor_class", F.col("value").alias("median_price"))
    return stats.join(med, "floor_class", "left")


def bin_equal_width(spark: SparkSession, data_dir: str, column: str = "total_area", n: int = 10,
                    value: str = "last_price") -> DataFrame:
    """Count and mean value in ``n`` right-closed equal-width bins; empty bins kept."""
    l = _listings(spark, data_dir).where(F.col(column).isNotNull()).select(
        F.col(column).cast("double").alias("v"), F.col(value).cast("double").alias("y"))
    rng = l.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    j = attach_row(l, rng)
    width = (F.col("hi") - F.col("lo")) / n
    inner = F.transform(F.sequence(F.lit(1), F.lit(max(n - 1, 1))), lambda i: F.col("lo") + i * width) \
        if n > 1 else F.array().cast("array<double>")
    j = j.withColumn("bin", (F.size(F.filter(inner, lambda e: e < F.col("v"))) + 1).cast("int"))
    counts = j.groupBy("bin").agg(F.count(F.lit(1)).alias("count"), F.avg("y").alias("mean_value"))
    grid = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("bin"))
    out = grid.join(counts, "bin", "left")
    w = (F.col("hi") - F.col("lo")) / n
    return out.select(F.col("bin").cast("int").alias("bin"), (F.col("lo") + (F.col("bin") - 1) * w).alias("lo"),
                      F.when(F.col("bin") == n, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("hi"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean_value")


def bin_rounded_distance(spark: SparkSession, data_dir: str, locality: str | None = None) -> DataFrame:
    """Listings, mean price and mean unit price per whole kilometre from the centre."""
    l = _listings(spark, data_dir).where(F.col("city_centers_nearest").isNotNull())
    if locality is not None:
        l = l.where(clean_place_name("locality_name") == locality)
    return l.groupBy(round_half_even(F.col("city_centers_nearest") / 1000.0).cast("long").alias("km")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("last_price").alias("mean_price"),
        F.avg(F.try_divide("last_price", "total_area")).alias("mean_price_meter"))


def box_stats(spark: SparkSession, data_dir: str, column: str = "last_price", by: str = "rooms") -> DataFrame:
    """Exact quartiles, 1.5-IQR whiskers at data points and outlier counts per group."""
    l = _listings(spark, data_dir).where(F.col(column).isNotNull()).select(
        F.col(by).alias("group"), F.col(column).cast("double").alias("v"))
    q = exact_percentiles(l, "v", [0.25, 0.5, 0.75], ["group"])
    qw = q.groupBy("group").agg(F.first("n").alias("n"),
                                *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(nm)
                                  for p, nm in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    qw = qw.withColumn("iqr", F.col("q3") - F.col("q1"))
    values = l.groupBy("group", "v").agg(F.count(F.lit(1)).alias("c"))
    values = join_groups(values, qw.select("group", "q1", "q3", "iqr"), ["group"])
    inside = F.col("v").between(F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr"))
    # A value lies beyond a whisker just when it lies beyond its fence.
    outl = values.groupBy("group").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"), F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("c"))), F.lit(0)).alias("outliers"))
    out = null_safe_join(qw, outl, ["group"])
    return out.select(F.col("group").cast("int").alias("group"), F.col("n").cast("long").alias("n"),
                      "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def listing_percentile_rank(spark: SparkSession, data_dir: str, column: str = "total_area",
                            by: str | None = None) -> DataFrame:
    """Average-tie percentile rank of a column per listing (within ``by`` groups if given)."""
    l = _listings(spark, data_dir).select("listing_id", F.col(column).cast("double").alias("value"),
                                          *([F.col(by).alias("__g")] if by else []))
    r = percentile_rank(l, "value", ["__g"] if by else [])
    return r.select("listing_id", "value", "pct_rank")


def trim_by_rank(spark: SparkSession, data_dir: str, column: str = "last_price", lo: float = 0.01,
                 hi: float = 0.99, keep_null: bool = False) -> DataFrame:
    """Listings whose percentile rank lies strictly between ``lo`` and ``hi``."""
    r = listing_percentile_rank(spark, data_dir, column)
    keep = (F.col("pct_rank") > lo) & (F.col("pct_rank") < hi)
    if keep_null:
        keep = keep | F.col("value").isNull()
    return r.where(keep)


def impute_group_median(spark: SparkSession, data_dir: str, column: str = "kitchen_area",
                        by: str = "rooms") -> DataFrame:
    """Fill missing values with the exact median of the listing's group."""
    l = _listings(spark, data_dir)
    med = exact_percentiles(l, column, [0.5], [by]).select(by, F.col("value").alias("__m"))
    j = join_groups(l, med, [by], how="left")
    return j.select("listing_id", F.col(by).alias("rooms"),
                    F.coalesce(F.col(column), F.col("__m")).alias("kitchen_area"),
                    (F.col(column).isNull() & F.col("__m").isNotNull()).alias("imputed"))


def correlation_of_means(spark: SparkSession, data_dir: str, by: str = "rooms",
                         columns: Sequence[str] = ("total_area", "ceiling_height", "last_price")) -> DataFrame:
    """Pearson correlation between per-group means of listing columns."""
    l = _listings(spark, data_dir)
    means = l.groupBy(by).agg(*[F.avg(c).alias(c) for c in columns])
    return correlation_table(means, list(columns), n_name="groups")


def listing_profile(spark: SparkSession, data_dir: str, table: str = "listings") -> DataFrame:
    return table_profile(load(spark, data_dir, table))


def listing_missing_report(spark: SparkSession, data_dir: str, table: str = "listings") -> DataFrame:
    return missing_report(load(spark, data_dir, table))


def listing_describe_numeric(spark: SparkSession, data_dir: str, table: str = "listings") -> DataFrame:
    return describe_numeric(load(spark, data_dir, table))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PHRASES = ["городской поселок", "поселок городского типа", "коттеджный поселок",
            "поселок при железнодорожной станции", "поселок станции", "поселок", "село", "деревня",
            "садоводческое некоммерческое товарищество", "садовое товарищество"]
_FOLDED = "replace(locality_name, 'ё', 'е')"
CLEAN_NAME_SQL = "CASE " + " ".join(
    f"WHEN contains({_FOLDED}, '{p}') THEN replace({_FOLDED}, '{p} ', '')" for p in _PHRASES) + f" ELSE {_FOLDED} END"

CLEAN_LISTINGS_SQL = f"""
SELECT listing_id, {CLEAN_NAME_SQL} AS clean_name,
       CAST(substr(first_day_exposition, 1, 10) AS DATE) AS date_post,
       dayname(CAST(substr(first_day_exposition, 1, 10) AS DATE)) AS weekday,
       monthname(CAST(substr(first_day_exposition, 1, 10) AS DATE)) AS month,
       CAST(year(CAST(substr(first_day_exposition, 1, 10) AS DATE)) AS INTEGER) AS year,
       CASE WHEN rooms = 0 AND studio THEN 1 ELSE rooms END AS rooms, coalesce(balcony, 0) AS balcony,
       coalesce(is_apartment, false) AS is_apartment,
       CAST(round_even(last_price / nullif(total_area, 0), 0) AS BIGINT) AS price_meter,
       CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_class,
       round_even(living_area * 100.0 / nullif(total_area, 0), 3) AS living_percent,
       round_even(kitchen_area * 100.0 / nullif(total_area, 0), 3) AS kitchen_percent,
       last_price, total_area, ceiling_height
FROM listings
"""

PLACE_NAME_COUNTS_SQL = f"""
SELECT {CLEAN_NAME_SQL} AS clean_name, count(*) AS listings, count(DISTINCT locality_name) AS spellings
FROM listings GROUP BY 1
"""

LOCALITY_YEARS_SQL = "WITH c AS (" + CLEAN_LISTINGS_SQL + """),
p AS (SELECT clean_name, year, count(*) AS listings, avg(last_price) AS mean_price FROM c
      WHERE clean_name IS NOT NULL GROUP BY 1, 2)
SELECT clean_name, year, listings, mean_price, min(year) OVER (PARTITION BY clean_name) AS first_year,
       max(year) OVER (PARTITION BY clean_name) AS last_year FROM p
"""

TOP_LOCALITIES_SQL = "WITH c AS (" + CLEAN_LISTINGS_SQL + """),
p AS (SELECT clean_name, count(*) AS listings, avg(last_price / nullif(total_area, 0)) AS mean_price_meter
      FROM c WHERE clean_name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, mean_price_meter DESC, clean_name) AS INTEGER) AS rank,
       clean_name, listings, mean_price_meter
FROM p ORDER BY listings DESC, mean_price_meter DESC, clean_name LIMIT 10
"""

DATE_PART_PRICES_SQL = "WITH c AS (" + CLEAN_LISTINGS_SQL + """),
l AS (SELECT 'weekday' AS part, weekday AS value, CAST(price_meter AS DOUBLE) AS pm FROM c
      UNION ALL SELECT 'month', month, price_meter FROM c
      UNION ALL SELECT 'year', CAST(year AS VARCHAR), price_meter FROM c)
SELECT part, value, count(*) AS listings, avg(pm) AS mean_price_meter, quantile_cont(pm, 0.5) AS median_price_meter
FROM l GROUP BY 1, 2
"""

FLOOR_CLASS_PRICES_SQL = """
SELECT CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_class,
       count(*) AS listings, avg(last_price) AS mean_price, quantile_cont(last_price, 0.5) AS median_price
FROM listings GROUP BY 1
"""

AREA_BINS_SQL = """
WITH l AS (SELECT total_area AS v, last_price AS y FROM listings WHERE total_area IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM l),
b AS (SELECT l.*, 1 + (SELECT count(*) FROM range(1, 10) t(i) WHERE r.lo + t.i * (r.hi - r.lo) / 10 < l.v) AS bin
      FROM l, r),
c AS (SELECT bin, count(*) AS count, avg(y) AS mean_value FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi FROM range(1, 11) t(i), r)
SELECT g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 AS lo,
       CASE WHEN g.bin = 10 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 10 END AS hi,
       coalesce(c.count, 0) AS count, c.mean_value
FROM g LEFT JOIN c ON g.bin = c.bin
"""

CENTRE_DISTANCE_BINS_SQL = """
SELECT CAST(round_even(city_centers_nearest / 1000.0, 0) AS BIGINT) AS km, count(*) AS listings,
       avg(last_price) AS mean_price, avg(last_price / nullif(total_area, 0)) AS mean_price_meter
FROM listings WHERE city_centers_nearest IS NOT NULL GROUP BY 1
"""

ROOM_PRICE_BOXES_SQL = """
WITH l AS (SELECT rooms AS grp, last_price AS v FROM listings WHERE last_price IS NOT NULL),
q AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY grp),
w AS (SELECT q.grp, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM l JOIN q ON l.grp IS NOT DISTINCT FROM q.grp GROUP BY q.grp)
SELECT CAST(q.grp AS INTEGER) AS "group", q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM l WHERE l.grp IS NOT DISTINCT FROM q.grp
          AND (l.v < w.whisker_low OR l.v > w.whisker_high)) AS outliers
FROM q JOIN w ON q.grp IS NOT DISTINCT FROM w.grp
"""

AREA_PERCENT_RANK_SQL = """
SELECT listing_id, total_area AS value,
       CASE WHEN total_area IS NOT NULL THEN
         (rank() OVER (PARTITION BY total_area IS NULL ORDER BY total_area)
          + (count(*) OVER (PARTITION BY total_area) - 1) / 2.0)
         / count(total_area) OVER () END AS pct_rank
FROM listings
"""

PRICE_RANK_TRIM_SQL = """
WITH r AS (SELECT listing_id, last_price AS value,
                  CASE WHEN last_price IS NOT NULL THEN
                    (rank() OVER (PARTITION BY last_price IS NULL ORDER BY last_price)
                     + (count(*) OVER (PARTITION BY last_price) - 1) / 2.0)
                    / count(last_price) OVER () END AS pct_rank
           FROM listings)
SELECT * FROM r WHERE pct_rank > 0.01 AND pct_rank < 0.99
"""

KITCHEN_IMPUTATION_SQL = """
WITH med AS (SELECT rooms, quantile_cont(kitchen_area, 0.5) AS m FROM listings GROUP BY rooms)
SELECT listing_id, l.rooms, coalesce(kitchen_area, m) AS kitchen_area, kitchen_area IS NULL AND m IS NOT NULL AS imputed
FROM listings l LEFT JOIN med ON l.rooms IS NOT DISTINCT FROM med.rooms
"""

_MEAN_COLS = ["total_area", "ceiling_height", "last_price"]
ROOM_MEANS_CORRELATION_SQL = "WITH g AS (SELECT rooms, avg(total_area) AS total_area, " \
    "avg(ceiling_height) AS ceiling_height, avg(last_price) AS last_price FROM listings GROUP BY rooms)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS groups, "
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
        f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
        f"THEN corr({b}, {a}) END AS r FROM g"
        for a in _MEAN_COLS for b in _MEAN_COLS)

_LISTING_COLUMNS = ["listing_id", "total_images", "last_price", "total_area", "first_day_exposition", "rooms",
                    "ceiling_height", "floors_total", "living_area", "floor", "is_apartment", "studio",
                    "open_plan", "kitchen_area", "balcony", "locality_name", "airports_nearest",
                    "city_centers_nearest", "days_exposition"]
_FLOATS = {"last_price", "total_area", "ceiling_height", "living_area", "kitchen_area", "airports_nearest",
           "city_centers_nearest"}
LISTING_MISSING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _FLOATS else "") + ") AS missing, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in _FLOATS else "")
    + ") / count(*) AS pct FROM listings"
    for c in _LISTING_COLUMNS)

_NUMERIC = ["total_images", "last_price", "total_area", "rooms", "ceiling_height", "floors_total", "living_area",
            "floor", "kitchen_area", "balcony", "airports_nearest", "city_centers_nearest", "days_exposition"]
LISTING_NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM listings"
    for c in _NUMERIC)
