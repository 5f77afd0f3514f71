"""Operators checked against brute-force versions on small rows built here."""

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prodlytics.functions.text import canonical_event_name, clean_place_name, keyword_category
from prodlytics.functions.timeparts import minute_timestamp, round_ms_to_minute, week_of_year_key
from prodlytics.operators.ranks import exact_percentiles, percentile_rank
from prodlytics.operators.shares import attach_row, with_share


def _values_with_ties(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.1 else float(rnd.randint(0, 40))
        rows.append((i, g, v))
    return rows


def test_percentile_rank_matches_pandas(spark):
    rows = _values_with_ties()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["pct_rank"] for r in percentile_rank(df, "v", ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    pdf["g"] = pdf["g"].fillna("<null>")
    expected = pdf.groupby("g")["v"].rank(pct=True, method="average")
    for i, e in zip(pdf["id"], expected):
        if math.isnan(e):
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(e)


@pytest.mark.parametrize("edges", [None, [3.0, 7.5, 19.0, 33.0], [i * 0.13 for i in range(400)], []])
def test_exact_percentiles_match_numpy(spark, edges):
    rows = _values_with_ties(600, seed=11)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = {(r["g"], r["prob"]): (r["n"], r["value"])
           for r in exact_percentiles(df, "v", probs, ["g"], edges=edges).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).dropna(subset=["v"])
    for g, part in pdf.groupby(pdf["g"].fillna("<null>")):
        key = None if g == "<null>" else g
        for p in probs:
            n, value = got[(key, p)]
            assert n == len(part)
            assert value == pytest.approx(np.percentile(part["v"].to_numpy(), 100 * p))


def test_weighted_percentiles_equal_repeated_rows(spark):
    rows = [("x", 0.0, 5), ("x", 1.0, 1), ("x", 3.0, 2), ("y", 2.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r["g"], r["prob"]): r["value"] for r in exact_percentiles(df, "v", [0.5, 0.9], ["g"], weight="w").collect()}
    expanded = [0.0] * 5 + [1.0] + [3.0] * 2
    assert got[("x", 0.5)] == pytest.approx(np.percentile(expanded, 50))
    assert got[("x", 0.9)] == pytest.approx(np.percentile(expanded, 90))
    assert got[("y", 0.5)] == 2.0


def _mann_whitney_brute(a, b):
    both = np.concatenate([a, b])
    ranks = pd.Series(both).rank(method="average").to_numpy()
    n1, n2 = len(a), len(b)
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    _, counts = np.unique(both, return_counts=True)
    n = n1 + n2
    var = n1 * n2 / 12 * ((n + 1) - (counts ** 3 - counts).sum() / (n * (n - 1)))
    z = max(0.0, abs(u1 - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    return u1, min(1.0, math.erfc(z / math.sqrt(2)))


def test_week_key_matches_strftime(spark):
    start = datetime.date(2023, 12, 20)
    days = [start + datetime.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r["k"] for r in df.select(week_of_year_key("d").alias("k")).collect()]
    assert got == [d.strftime("%Y-%W") for d in days]


def test_minute_rounding_half_to_even(spark):
    base = 1_756_684_800_000  # 2025-09-01 00:00:00 UTC, an even epoch minute
    cases = [base + 29_999, base + 30_000, base + 30_001, base + 60_000 + 30_000, base + 59_999]
    df = spark.createDataFrame([(c,) for c in cases], "ms long")
    got = [r["m"] for r in df.select(round_ms_to_minute("ms").alias("m")).collect()]
    assert got == [base, base, base + 60_000, base + 120_000, base + 60_000]
    ts = df.select(minute_timestamp("ms").alias("t")).first()["t"]
    assert ts is not None


def test_name_normalisation(spark):
    # Made-up spellings of event names, including padding, case and synonyms.
    names = [" Main_Screen ", "show_contacts", "search_3", "SEARCH_7", "checkout", None, "tips_click"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["c"] for r in df.select(canonical_event_name("n").alias("c")).collect()]
    assert got == ["main_screen", "contacts_show", "search", "search", None, None, "tips_click"]
    again = spark.createDataFrame([(g,) for g in got], "n string").select(canonical_event_name("n").alias("c"))
    assert [r["c"] for r in again.collect()] == got
    cats = [r["c"] for r in df.select(keyword_category("n").alias("c")).collect()]
    assert cats == [None, "contact", "finding", "finding", None, None, "tips_click"]


def test_place_names(spark):
    # Made-up locality spellings: the first listed phrase wins and needs a following space.
    names = ["посёлок Мурино", "деревня Кудрово", "Санкт-Петербург", "поселок городского типа Токсово",
             "садовое товарищество Рассвет", "село", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["c"] for r in df.select(clean_place_name("n").alias("c")).collect()]
    assert got == ["Мурино", "Кудрово", "Санкт-Петербург", "Токсово", "Рассвет", "село", None]


def test_attach_row_and_shares(spark):
    rows = [(1, "a", 2.0), (2, "a", None), (3, "b", 6.0), (4, None, 0.0), (4, None, 0.0)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    total = df.agg(F.sum("v").alias("t"))
    got = sorted((r["id"], r["t"]) for r in attach_row(df, total).collect())
    assert got == [(1, 8.0), (2, 8.0), (3, 8.0), (4, 8.0), (4, 8.0)]
    empty = total.where(F.lit(False))
    assert attach_row(df, empty).count() == 0
    kept = attach_row(df, empty, "left").collect()
    assert len(kept) == 5 and all(r["t"] is None for r in kept)
    shares = {(r["id"], r["g"]): r["s"] for r in with_share(df.dropDuplicates(), "v", "s", ["g"]).collect()}
    assert shares[(1, "a")] == 1.0 and shares[(2, "a")] is None and shares[(3, "b")] == 1.0
    assert shares[(4, None)] is None


def test_percentiles_with_many_shuffle_partitions(spark):
    rows = _values_with_ties(800, seed=5) + [(900 + i, "a", float(i) / 7) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        got = {(r["g"], r["prob"]): r["value"]
               for r in exact_percentiles(df, "v", [0.05, 0.5, 0.95], ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).dropna(subset=["v"])
    for g, part in pdf.groupby(pdf["g"].fillna("<null>")):
        key = None if g == "<null>" else g
        for p in (0.05, 0.5, 0.95):
            assert got[(key, p)] == pytest.approx(np.percentile(part["v"].to_numpy(), 100 * p))
