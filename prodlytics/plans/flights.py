"""Flights of an airline: use of aircraft models, arrivals per city, and ticket demand around festivals.

``flights`` has one row per flight with ``aircraft_id``, ``airport_id`` (where it arrives) and ``flight_date``.
Repeated rows of any input change nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.timeparts import monday_of
from prodlytics.operators.hypothesis import t_test
from prodlytics.session import run_dir
from prodlytics.sources.html_tables import extract_tables
from prodlytics.sources.sinks import write_table


def _month(month: str) -> tuple[date, date]:
    """First day of the month ``yyyy-MM`` and of the next one."""
    first = date.fromisoformat(f"{month}-01")
    return first, (first + timedelta(days=31)).replace(day=1)


def _flights_per(flights: DataFrame, key: str, month: str) -> DataFrame:
    """Distinct flights of a month per value of ``key``; the range of dates reaches the scan."""
    first, following = _month(month)
    in_month = flights.where((F.col("flight_date") >= F.lit(first)) & (F.col("flight_date") < F.lit(following)))
    return in_month.dropna().distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def flights_by_model(flights: DataFrame, aircraft: DataFrame, month: str = "1997-09") -> DataFrame:
    """Flights per model, per manufacturer (``model`` is NULL) and in total (both are NULL).

    ``aircraft`` has ``aircraft_id`` and ``model``, whose first word is the manufacturer. Models without flights
    have a row with 0; aircraft without a model are left out with their flights.
    """
    models = aircraft.select("aircraft_id", "model").where("model IS NOT NULL").distinct()
    per_model = (models.join(_flights_per(flights, "aircraft_id", month), "aircraft_id", "left")
                 .groupBy(F.substring_index("model", " ", 1).alias("manufacturer"), "model")
                 .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("flights")))
    per_manufacturer = per_model.groupBy("manufacturer").agg(F.sum("flights").alias("flights"))
    none = F.lit(None).cast("string")
    total = per_model.agg(F.coalesce(F.sum("flights"), F.lit(0)).alias("flights"))
    return (per_model.unionByName(per_manufacturer.withColumn("model", none))
            .unionByName(total.withColumns({"manufacturer": none, "model": none})))


def city_daily_arrivals(flights: DataFrame, airports: DataFrame, month: str = "1997-08", busiest: int = 10) -> DataFrame:
    """Arrivals per city in a month and their mean per calendar day; ``top`` marks the ``busiest`` cities.

    ``airports`` has ``airport_id`` and ``city``. Ties in the number of arrivals are ranked by the city's name.
    """
    first, following = _month(month)
    cities = airports.select("airport_id", "city").where("city IS NOT NULL").distinct()
    arrivals = (_flights_per(flights, "airport_id", month).join(cities, "airport_id")
                .groupBy("city").agg(F.sum("n").alias("arrivals")))
    rank = F.row_number().over(Window.orderBy(F.desc("arrivals"), "city"))  # one row per city
    return arrivals.select("city", "arrivals", (F.col("arrivals") / (following - first).days).alias("mean_per_day"),
                           rank.alias("rank"), (rank <= busiest).alias("top"))


def festival_list(pages: DataFrame, table_id: str = "festivals") -> DataFrame:
    """``festival``, ``city`` and ``date`` of every record of the festival tables in stored web pages.

    A date that isn't written as ``yyyy-MM-dd`` becomes NULL.
    """
    cells = extract_tables(pages, table_id)
    value = {c: F.max(F.when(F.lower("header") == c, F.col("value"))) for c in ("festival", "city", "date")}
    return (cells.groupBy("page_id", "table_index", "row_index").agg(*[v.alias(c) for c, v in value.items()])
            .select("festival", "city", F.col("date").try_cast("date").alias("date")).distinct())


def weekly_tickets(tickets: DataFrame, festivals: DataFrame, city: str) -> DataFrame:
    """Distinct tickets to ``city`` per week (its Monday), with the names of the festivals there in that week.

    ``tickets`` has a row for every flight of a ticket: ``ticket_id``, ``city`` and ``flight_date``. A ticket
    counts once a week. Weeks without a ticket have no row.
    """
    sold = (tickets.where((F.col("city") == city) & F.col("flight_date").isNotNull() & F.col("ticket_id").isNotNull())
            .select(monday_of(F.to_date("flight_date")).alias("week"), "ticket_id").distinct()
            .groupBy("week").agg(F.count(F.lit(1)).alias("tickets")))
    held = (festivals.where((F.col("city") == city) & F.col("date").isNotNull())
            .groupBy(monday_of("date").alias("week"))
            .agg(F.concat_ws("; ", F.array_sort(F.collect_set("festival"))).alias("festivals")))
    return sold.join(held, "week", "left")


def festival_demand(spark: SparkSession, tickets: DataFrame, pages: DataFrame, city: str,
                    output: str | None = None, alpha: float = 0.01) -> DataFrame:
    """Weekly ticket demand for a city, and whether it differs in weeks with a festival.

    Writes below ``output`` the festival list (``festivals``), the weeks (``weeks``) and a two-sided t-test of
    tickets in festival weeks (sample 1) against the other weeks (``test``). Returns the weeks.
    """
    target = output or run_dir(spark, "festival_demand")
    write_table(festival_list(pages), f"{target}/festivals")
    write_table(weekly_tickets(tickets, spark.read.parquet(f"{target}/festivals"), city), f"{target}/weeks")
    weeks = spark.read.parquet(f"{target}/weeks")
    kind = F.when(F.col("festivals").isNotNull(), "festival").otherwise("other")
    write_table(t_test(weeks.withColumn("kind", kind), "tickets", "kind", "festival", "other", alpha), f"{target}/test")
    return weeks


def flights_report(spark: SparkSession, flights: DataFrame, aircraft: DataFrame, airports: DataFrame, tickets: DataFrame,
                   pages: DataFrame, city: str, output: str | None = None) -> DataFrame:
    """Models, cities and festival demand together: one row per ``section``, ``item`` and ``metric``."""
    target = output or run_dir(spark, "flights_report")
    weeks = festival_demand(spark, tickets, pages, city, target)

    def rows(df: DataFrame, section: str, item: str, *metrics: str) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"), *[
            F.col(m).cast("double").alias(m) for m in metrics]).unpivot(["section", "item"], list(metrics), "metric", "value")

    test = spark.read.parquet(f"{target}/test").withColumn("city", F.lit(city))
    return (rows(flights_by_model(flights, aircraft).where("model IS NOT NULL"), "model", "model", "flights")
            .unionAll(rows(city_daily_arrivals(flights, airports), "city", "city", "arrivals", "mean_per_day", "rank"))
            .unionAll(rows(weeks, "week", "week", "tickets"))
            .unionAll(rows(test, "festival weeks against others", "city", "mean_1", "mean_2", "t", "p_value")))
