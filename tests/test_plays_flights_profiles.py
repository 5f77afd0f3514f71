"""Music plays, flights, book reports and stored user profiles on small rows made up for the tests."""

import datetime as dt
import itertools
import tempfile

import pytest

from prodlytics.plans import books, flights, music, profiles
from prodlytics.sources.tables import schema_of

PLAYS = "user_id bigint, track string, artist string, genre string, city string, play_time string, weekday string, extra int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# ---------------------------------------------------------------- music

def test_cleaning_plays(spark):
    log = spark.createDataFrame([
        (1, "t", "a", "hip", "X", "08:00:00", "Monday", 1), (1, "t", "a", "hop", "X", "08:00:00", "Monday", 2),
        (1, None, "a", "Hip", "X", "08:00:00", "Monday", 3), (1, "unknown", "a", "Hip", "X", "08:00:00", "Monday", 4),
        (2, "t", None, None, "X", "08:00:00", "Monday", 5), (2, "t", None, " rock", None, None, None, 6)], PLAYS)
    target = fresh()
    clean = music.store_clean_plays(spark, log, target)
    assert rows(clean) == rows(music.clean_plays(clean)) == [
        (1, "t", "a", "hiphop", "X", "08:00:00", "Monday"), (1, "unknown", "a", "Hip", "X", "08:00:00", "Monday"),
        (2, "t", "unknown", " rock", None, None, None)]
    assert spark.read.parquet(f"{target}/report").first().asDict() == {
        "rows_read": 6, "missing_genre": 1, "repeated": 2, "rows_kept": 3}


def test_top_genres_leave_out_the_bounds_and_mark_common_ones(spark):
    play = lambda user, genre, city, time, day="Monday": (user, "t", "a", genre, city, time, day, 0)
    log = spark.createDataFrame([
        play(1, "b", "X", "07:00:00"), play(1, "b", "X", "07:00:01"), play(2, "a", "X", "10:59:59"), play(3, "c", "X", "11:00:00"),
        play(4, "b", "Y", "09:00:00"), play(5, "c", "Y", "09:00:00", "Friday"), play(6, "c", "Z", "18:00:00", "Friday")], PLAYS)
    found = {(r["window"], r["city"], r["rank"]): (r["genre"], r["plays"], r["in_all"]) for r in music.top_genres(log, 2).collect()}
    assert found == {
        ("monday_morning", "X", 1): ("a", 1, False), ("monday_morning", "X", 2): ("b", 1, True),
        ("monday_morning", "Y", 1): ("b", 1, True), ("friday_evening", "Z", 1): ("c", 1, True),
        ("all", "X", 1): ("b", 2, False), ("all", "X", 2): ("a", 1, False),
        ("all", "Y", 1): ("b", 1, False), ("all", "Y", 2): ("c", 1, False), ("all", "Z", 1): ("c", 1, False)}
    assert rows(music.plays_by_city_day(log)) == [("X", 4, 0, 0), ("Y", 1, 0, 1), ("Z", 0, 0, 1)]
    report = music.plays_report(spark, log)
    assert {r["section"]: r["n"] for r in report.groupBy("section").agg({"plays": "sum"}).withColumnRenamed("sum(plays)", "n").collect()} == {
        "weekday": 7, "hour": 7, "top genres: all": 7, "top genres: monday_morning": 3, "top genres: friday_evening": 1}


# ---------------------------------------------------------------- flights

def flight_rows(spark, *found):
    return spark.createDataFrame([(a, p, d and dt.datetime.fromisoformat(d)) for a, p, d in found],
                                 "aircraft_id bigint, airport_id bigint, flight_date timestamp_ntz")


def test_flights_add_up_to_manufacturers_and_total(spark):
    flown = flight_rows(spark, (1, 1, "1997-09-01"), (1, 1, "1997-09-01"), (1, 2, "1997-09-30T23:59:59"), (2, 1, "1997-09-05"),
                        (1, 1, "1997-10-01"), (1, 1, "1997-08-31"), (4, 1, "1997-09-05"), (9, 1, "1997-09-05"),
                        (1, None, "1997-09-05"), (1, 1, None))
    planes = spark.createDataFrame([(1, "Air 1"), (2, "Air 1"), (2, "Air 1"), (3, "Air 2"), (4, None), (5, "Solo")],
                                   "aircraft_id bigint, model string")
    assert rows(flights.flights_by_model(flown, planes)) == rows(spark.createDataFrame(
        [("Air", "Air 1", 3), ("Air", "Air 2", 0), ("Solo", "Solo", 0), ("Air", None, 3), ("Solo", None, 0), (None, None, 3)],
        "manufacturer string, model string, flights bigint"))
    assert rows(flights.flights_by_model(flown, planes.limit(0))) == [(None, None, 0)]


def test_arrivals_per_city_and_calendar_day(spark):
    flown = flight_rows(spark, (1, 1, "2024-02-29"), (1, 2, "2024-02-01"), (2, 3, "2024-02-01"), (2, 4, "2024-02-01"), (2, 3, "2024-03-01"))
    airports = spark.createDataFrame([(1, "B"), (2, "B"), (3, "A"), (4, None), (5, "C")], "airport_id bigint, city string")
    assert rows(flights.city_daily_arrivals(flown, airports, "2024-02", busiest=1)) == [("A", 1, 1 / 29, 2, False), ("B", 2, 2 / 29, 1, True)]


def test_festival_weeks_against_the_others(spark):
    record = "<tr><td>{}</td><td>{}</td><td>{}</td></tr>".format
    head = "<table id='festivals'><tr><th>Festival</th><th>City</th><th>Date</th></tr>"
    page = head + record("Z &amp; Y", "Rome", "2024-01-07") + record("A", "Rome", "2024-01-01") + record("A", "Oslo", "2024-01-08") + \
        record("Late", "Rome", "soon") + "</table>"
    pages = spark.createDataFrame([(1, page), (2, page), (3, None)], "page_id bigint, html string")
    sold = [(t, "Rome", dt.date(2024, 1, d)) for t, d in [(1, 1), (1, 7), (1, 8), (2, 3), (3, 3), (4, 15), (4, 15), (5, 16)]]
    tickets = spark.createDataFrame([*sold, (9, "Oslo", dt.date(2024, 1, 1)), (9, "Rome", None)], "ticket_id bigint, city string, flight_date date")
    target = fresh()
    weeks = flights.festival_demand(spark, tickets, pages, "Rome", target)
    assert rows(weeks) == [(dt.date(2024, 1, 1), 3, "A; Z & Y"), (dt.date(2024, 1, 15), 2, None), (dt.date(2024, 1, 8), 1, None)]
    assert spark.read.parquet(f"{target}/festivals").count() == 4
    test = spark.read.parquet(f"{target}/test").first()
    assert (test["n_1"], test["n_2"], test["mean_1"], test["mean_2"], test["p_value"]) == (1, 2, 3.0, 1.5, None)


# ---------------------------------------------------------------- books

def test_book_reports(spark):
    shelf = spark.createDataFrame([(1, "P", "x", 30, dt.date(2000, 1, 1)), (2, "P", "y", 25, dt.date(2000, 1, 2)), (3, "Q", "x", 99, None)],
                                  "book_id int, author string, publisher string, pages int, published date")
    ratings = spark.createDataFrame([(1, 1, 5), (1, 2, 2), (2, 1, 1), (3, 1, 4)], "book_id int, user_id int, score int")
    reviews = spark.createDataFrame([(1, 1), (1, 1), (1, 7), (3, 2)], "book_id int, user_id int")
    assert rows(books.count_after(shelf, "2000-01-01")) == [(1,)]
    assert rows(books.rating_summary(shelf, ratings, reviews)) == [(1, 2, 3.5, 2), (2, 1, 1.0, 0), (3, 1, 4.0, 0)]
    assert rows(books.top_publishers(shelf)) == [(1, "x", 2)]
    assert rows(books.top_author(shelf, ratings, 1)) == [("Q", 1, 4.0)]
    assert rows(books.power_user_reviews(ratings, reviews, 0)) == [(2, 1.5)]


# ---------------------------------------------------------------- profiles

@pytest.fixture(scope="module")
def log(spark):
    at = lambda day, hour=0: dt.datetime(2025, 10, day, hour, tzinfo=dt.timezone.utc)
    events = [(1, at(6), "login", None, "pc", at(6)), (1, at(6), " LOGIN ", None, "pc", at(20)), (1, at(6, 9), "purchase", 5.0, None, at(7)),
              (1, at(9), "purchase", None, "mac", at(9)), (1, at(9), "map", None, "iphone", at(21)), (1, at(2), "login", None, "android", at(22)),
              (2, at(8), "map", None, None, at(22)), (3, at(8), "junk", None, "pc", at(8))]
    return spark.createDataFrame(events, schema_of("app_events"))


def test_profiles_do_not_depend_on_batches(spark, log):
    whole = fresh()
    profiles.update_profiles(spark, log, whole, "all")
    expected = rows(spark.read.parquet(f"{whole}/profiles"))
    at = lambda day, hour=0: dt.datetime(2025, 10, day, hour)
    assert expected == [(1, at(2), at(9), 5, 3, 2, 5.0, "iphone"), (2, at(8), at(8), 1, 1, 0, 0.0, None)]
    cuts = [log.where("received_at < '2025-10-08'"), log.where("received_at >= '2025-10-08' AND received_at < '2025-10-21'"),
            log.where("received_at >= '2025-10-20'")]  # the last two share an event
    for order in itertools.islice(itertools.permutations(range(3)), 0, 6, 2):
        path = fresh()
        for i in (*order, order[0]):  # the first batch runs twice
            profiles.update_profiles(spark, cuts[i], path, str(i))
        assert rows(spark.read.parquet(f"{path}/profiles")) == expected


def test_profiles_of_an_empty_log(spark):
    path = fresh()
    spark.createDataFrame([], schema_of("app_events")).write.parquet(f"{path}/app_events.parquet")
    assert profiles.refresh_user_profiles(spark, path).count() == 0
