"""Jobs that store a model, a tree or summaries for later use, and tables turned around or grouped by spelling."""

import datetime as dt
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from prodlytics.operators.components import connected_components
from prodlytics.operators.reshape import transpose
from prodlytics.plans import gym, lending, ticketing
from prodlytics.sources.tables import load, schema_of
from test_reports import folder


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_transposing_twice_gives_the_input(spark):
    df = spark.createDataFrame([("x.1", 1.0, None), ("y", 2.0, 5.5), (None, 3.0, 0.0)], "k string, a double, `b c` double")
    once = transpose(df, "k", "measure")
    assert once.columns == ["measure", "null", "x.1", "y"]
    assert sorted(map(tuple, once.collect())) == [("a", 3.0, 1.0, 2.0), ("b c", 0.0, None, 5.5)]
    again = transpose(once, "measure", "k")
    assert again.columns == df.columns and {tuple(r) for r in again.collect()} == {("x.1", 1.0, None), ("y", 2.0, 5.5), ("null", 3.0, 0.0)}
    with pytest.raises(ValueError):
        transpose(df, "k", "measure", most=2)


# ---------------------------------------------------------------- daily summaries

def visits_of(days):
    return [(uid, "touch", 1, dt.datetime(2024, 12, 1, 12) + dt.timedelta(days=d), dt.datetime(2024, 12, 1, 13) + dt.timedelta(days=d)) for uid, d in days]


def test_active_users_from_daily_summaries(spark, sf01):
    exact = {(r["grain"], r["period"]): r["users"] for r in ticketing.active_users(spark, sf01).collect()}
    found = {(r["grain"], r["period"]): r["users"] for r in ticketing.daily_visitor_sketches(spark, sf01).collect()}
    assert set(found) == set(exact)
    for grain in ("day", "week", "month"):
        near = [abs(found[k] - n) <= max(0.05 * n, 1) for k, n in exact.items() if k[0] == grain]
        assert sum(near) >= 0.95 * len(near)


def test_storing_a_day_again_leaves_the_others(spark):
    frame = lambda rows: spark.createDataFrame(rows, schema_of("visits"))
    path = fresh() + "/days"
    stored = lambda: {r["day"]: bytes(r["visitors"]) for r in spark.read.parquet(path).collect()}
    users = lambda: {r["period"]: r["users"] for r in ticketing.estimated_active_users(spark.read.parquet(path), ["day", "month"]).collect()}
    ticketing.store_daily_visitors(frame(visits_of([(1, 0), (2, 0), (1, 1), (3, 1)])), path)
    before = stored()
    ticketing.store_daily_visitors(frame(visits_of([(1, 1), (3, 1), (3, 1)])), path)
    assert stored() == before and users() == {"2024-12-01": 2, "2024-12-02": 2, "2024-12": 3}
    ticketing.store_daily_visitors(frame(visits_of([(4, 1), (5, 40)])), path)
    assert users() == {"2024-12-01": 2, "2024-12-02": 1, "2025-01-10": 1, "2024-12": 3, "2025-01": 1}


# ---------------------------------------------------------------- stored churn model and segment tree

def test_loaded_churn_model_scores_like_the_saved_one(spark, sf01):
    members = load(spark, sf01, "gym_members")
    path = fresh() + "/model"
    scores = lambda model, rows: {r["member_id"]: tuple(r)[1:] for r in gym.score_churn(model, rows).collect()}
    saved = scores(gym.fit_churn_model(gym.assign_parts(members).where("part = 'train'").drop("part"), path), members)
    model = PipelineModel.load(path)
    assert scores(model, members) == saved and scores(model, members.where("member_id % 7 = 0")).items() <= saved.items()
    parts = gym.assign_parts(members).where("part = 'test'").select("member_id", "churn").toPandas()
    scored = parts.assign(p=[saved[i][1] for i in parts.member_id]).dropna()
    majority = max(parts.churn.mean(), 1 - parts.churn.mean())
    assert (scored.p == scored.churn).mean() > majority + 0.05 and scored.p[scored.churn == 1].mean() > 0.5
    unknown = {r["member_id"] for r in members.where("avg_additional_charges_total IS NULL").collect()}
    assert unknown and {i for i, s in saved.items() if s == (None, None)} == unknown


def test_each_level_of_the_segment_tree_refines_the_one_before(spark, sf001):
    found = gym.member_segment_tree(spark, sf001, max_k=6, output=(target := fresh())).toPandas()
    levels = found.pivot(index="member_id", columns="k", values="cluster")
    z = {r["member_id"]: np.array(r["z"]) for r in spark.read.parquet(f"{target}/members").collect()}
    points = np.array([z[i] for i in levels.index])
    assert list(levels.columns) == [1, 2, 3, 4, 5, 6] and (levels[1] == 1).all()
    for k in range(1, 6):
        moved = (levels[k] != levels[k + 1]).to_numpy()
        parents = set(levels[k][moved])
        assert set(levels[k + 1]) == set(range(1, k + 2)) and len(parents) == 1 and (levels[k + 1][moved] == k + 1).all()
        split = (levels[k] == parents.pop()).to_numpy()
        centres = [points[moved].mean(0), points[split & ~moved].mean(0)]
        near = np.linalg.norm(points[:, None] - np.array(centres), axis=2)
        own = np.where(moved, near[:, 0], near[:, 1]) <= np.where(moved, near[:, 1], near[:, 0]) + 1e-9
        assert own[split].mean() >= 0.99
    again = gym.place_in_tree(spark.read.parquet(f"{target}/members"), spark.read.parquet(f"{target}/tree"))
    assert {r["member_id"]: r["path"] for r in again.collect()} == {i: list(row) for i, row in zip(levels.index, levels.to_numpy().tolist())}


def test_segment_tree_stops_when_all_members_of_a_cluster_are_equal(spark):
    row = lambda i, age: (i, 1, 1, 1, 1, 1, 1, 1, age, 5.0, 1.0, 1, 1.0, 1.0, 0)
    data = folder(spark, gym_members=[row(i, 20 + i % 3) for i in range(12)])
    found = gym.member_segment_tree(spark, data).groupBy("k").agg({"cluster": "max"}).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1), (2, 2), (3, 3)]


# ---------------------------------------------------------------- spelling variants

def close(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    cut = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[cut + (len(a) == len(b)):] == b[cut + 1:]


def test_spelling_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    words = ["свадьба", "жилье", "авто", "дом", "a"]  # made up, with typing errors
    texts = []
    for _ in range(150):
        t = list(" ".join(rng.sample(words, rng.randrange(1, 3))))
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(t) + 1)
            t[i:i + rng.randrange(2)] = rng.choice(["", "я", "b", "😀"])
        texts.append("".join(t))
    rows = [(i % 120, 0, 1.0, 30, "e", "f", "F", "i", 0, 1.0, t) for i, t in enumerate([*texts, None, "...", "АВТО!", "авто", "авто"])]
    found = {r["text"]: (r["proposal"], r["borrowers"], r["group_texts"])
             for r in lending.purpose_spelling_variants(spark, folder(spark, borrowers=rows)).collect()}
    import regex
    spelled = {(r[0], " ".join(regex.findall(r"[\p{L}\p{N}]+", (r[-1] or "").lower()))) for r in rows}
    borrowers = Counter(t for _, t in spelled if t)
    group = {t: t for t in borrowers}
    for a in borrowers:
        for b in borrowers:
            if close(a, b) and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {t: new if g == old else g for t, g in group.items()}
    expected = {}
    for t, g in group.items():
        members = [x for x in group if group[x] == g]
        if len(members) > 1:
            expected[t] = (min(members, key=lambda x: (-borrowers[x], x)), borrowers[t], len(members))
    assert found == expected and len(set(p for p, _, _ in found.values())) > 2


def test_components_of_a_chain_and_a_pair(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51), (7, 7)], "a int, b int")
    found = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert found == {i: 0 for i in range(21)} | {50: 50, 51: 50}
