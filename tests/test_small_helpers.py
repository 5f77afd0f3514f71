"""Delimited round trip, label codes, percentage text and ICE/RICE scores on built rows."""

import tempfile

from pyspark.sql import functions as F

from prodlytics.functions.text import encode_labels, format_percent
from prodlytics.operators.prioritize import prioritize
from prodlytics.sources.delimited import read_delimited, write_delimited


def test_delimited_round_trip_with_na_tokens(spark, sf0001):
    visits = spark.read.parquet(f"{sf0001}/visits.parquet")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/visits_tsv"
    write_delimited(visits, path, sep="\t")
    back = read_delimited(spark, path, "uid bigint, device string, source_id int, start_ts timestamp, "
                                       "end_ts timestamp", sep="\t")
    assert sorted(back.collect()) == sorted(visits.collect())
    odd = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/odd.csv"
    with open(odd, "w") as f:
        # Made-up export rows with placeholder tokens.
        f.write("name,score,when\nA, 7.5 ,2024-01-02\nB,tbd,NA\nC,,2024-01-03\n")
    rows = read_delimited(spark, odd, "name string, score double, when date").orderBy("name").collect()
    assert [(r["name"], r["score"]) for r in rows] == [("A", 7.5), ("B", None), ("C", None)]
    assert rows[1]["when"] is None and str(rows[2]["when"]) == "2024-01-03"


def test_label_codes_and_percent_text(spark):
    df = spark.createDataFrame([("married",), ("single",), ("widow",), (None,)], "s string")
    codes = {"married": 0, "single": 4}
    got = [r["c"] for r in df.select(encode_labels("s", codes).alias("c")).collect()]
    assert got == [0, 4, None, None]
    txt = spark.createDataFrame([(0.125,), (1.0,)], "r double").select(format_percent("r", 1).alias("t"))
    assert [r["t"] for r in txt.collect()] == ["12.5%", "100.0%"]


def test_ice_rice_ranking(spark):
    # Made-up hypothesis scores on ten-point scales.
    rows = [("h1", 3, 10, 8, 6), ("h2", 10, 3, 8, 3), ("h3", 1, 9, 9, 5), ("h4", 8, 3, 3, 8)]
    df = spark.createDataFrame(rows, "hypothesis string, reach int, impact int, confidence int, effort int")
    out = {r["hypothesis"]: r for r in prioritize(df).collect()}
    assert out["h1"]["ice"] == 10 * 8 / 6 and out["h2"]["rice"] == 10 * 3 * 8 / 3
    assert out["h3"]["ice_rank"] == 1 and out["h1"]["ice_rank"] == 2 and out["h2"]["rice_rank"] == 1
    assert sorted(r["rice_rank"] for r in out.values()) == [1, 2, 3, 4]
    assert df.select(F.count("*")).first()[0] == 4
