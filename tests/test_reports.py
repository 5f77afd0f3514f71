"""Reports and edge cases, checked on small rows made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from prodlytics.operators.profiling import describe_discrete
from prodlytics.operators.ranks import row_ranks
from prodlytics.plans import experiments, games, lending, venues
from prodlytics.sources.tables import schema_of


def folder(spark, **tables) -> str:
    """A data folder that holds the given rows, one table per name."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{path}/{name}.parquet")
    return path


def test_describe_discrete_keeps_columns_without_values(spark):
    df = spark.createDataFrame([("x", None), ("x", None)], "a string, b string")
    got = {r["column"]: (r["count"], r["distinct"], r["top"], r["freq"]) for r in describe_discrete(df).collect()}
    assert got == {"a": (2, 1, "x", 2), "b": (0, 0, None, 0)}


def test_row_ranks_match_a_sort(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7).alias("v")).repartition(5)
    got = {r["id"]: r["rank"] for r in row_ranks(spark, df, [F.desc("v"), F.asc("id")]).collect()}
    expected = sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert got == {i: n for n, i in enumerate(expected, 1)}


def test_member_active_only_after_the_window_is_reported(spark):
    day = lambda d: dt.datetime(2025, 11, d, 12)
    event = lambda user, d: (user, day(d), "login", None, "pc", day(d))
    data = folder(spark, app_events=[event(1, 2), event(2, 28)],
                  test_members=[(1, "checkout_v2", "A"), (2, "checkout_v2", "B")],
                  new_users=[(u, dt.date(2025, 11, 1), "EU", "pc", None) for u in (1, 2)])
    out = f"{data}/audit"
    steps = {r["step"]: (r["trials_a"], r["trials_b"]) for r in experiments.checkout_test_audit_job(spark, data, out).collect()}
    assert steps["login"] == (1, 0)
    assert [(r["user_id"], r["reason"]) for r in spark.read.parquet(f"{out}/excluded").collect()] == [(2, "no events")]


def test_default_rates_by_hand(spark):
    row = lambda i, children, income, debt: (i, children, -10.5, 40, "Высшее", "женат", "F", "сотрудник", debt, income, "Покупка  ЖИЛЬЯ!")
    data = folder(spark, borrowers=[row(1, 0, 10.0, 1), row(1, 0, 10.0, 1), row(2, 2, 20.0, 0), row(3, 1, None, 1), row(4, 0, 40.0, 0)],
                  lexicon=[("жилья", "жилье"), ("покупка", "покупка")])
    got = {(r["segment"], r["value"]): (r["borrowers"], r["late_payers"], r["late_share"])
           for r in lending.default_rates(spark, data).collect()}
    assert got["has_children", "true"] == (2, 1, 0.5)
    assert got["purpose_category", "жилье"] == (4, 2, 0.5)
    assert sum(n for (s, _), (n, _, _) in got.items() if s == "income_quarter") == 4


def test_games_report_by_hand(spark):
    row = lambda i, platform, year, genre, na, score: (i, "n", platform, year, genre, na, 0.0, 1.0, 0.0, 50 + i, score, "E")
    data = folder(spark, game_sales=[row(1, "P", 2000, "Action", 1.0, "5"), row(2, "P", 2002, "Sports", 2.0, "7.0"),
                                     row(3, "Q", None, "Action", 3.0, "TBD "), row(4, "P", 2002, "Action", 2.0, "6"),
                                     row(5, "P", 2002, "Sports", 2.0, "8")])
    got = {(r["section"], r["item"], r["metric"]): r["value"] for r in games.games_report(spark, data).collect()}
    assert got["year", "2002", "sales"] == pytest.approx(9.0)
    assert got["platform", "P", "years"] == 3 and ("platform", "Q", "years") not in got
    assert got["regional platform", "north america: P", "share"] == pytest.approx(0.7)
    assert got["genre user scores", "Action - Sports", "mean_1"] == 5.5
    assert got["genre user scores", "Action - Sports", "t"] == pytest.approx(-2 / 0.5 ** 0.5)


def test_venues_report_by_hand(spark):
    row = lambda i, name, chain, street, seats: (i, name, chain, "кафе", f"город Н, {street}, дом 1", seats)
    data = folder(spark, venues=[row(1, "A", True, "улица Мёда", 10), row(2, "a ", True, "Улица  меда", 20),
                                 row(3, "B", True, "проезд Юный", None), row(4, "C", False, "нигде", 5)])
    got = {(r["section"], r["item"], r["metric"]): r["value"] for r in venues.venues_report(spark, data).collect()}
    assert got["chains", "all", "chains"] == 2 and got["type", "кафе", "chain_share"] == 0.75
    assert got["top street", "улица меда", "rank"] == 1 and got["top street", "улица меда", "seats_median"] == 15
    assert got["single-venue streets", "all", "streets"] == 1
