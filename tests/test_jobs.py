"""Jobs checked by round trips, reruns, restarts and laws rather than by SQL."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from prodlytics.plans import feed, gym
from prodlytics.sources.rollup_store import replace_range
from prodlytics.streaming import feed_stream as fs


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---------------------------------------------------------------- HTML tables

PAGE = """<html><body><p>intro <table><tr><td>stray</td></tr></table></p>
<table id="fest" class="x"><tr><th>Name</th><th>Date &amp; time</th></tr>
<tr><td> Jazz&nbsp;night </td><td><b>2024-07-01</b></td></tr>
<tr><td>Rock &#8211; open air<td>2024-07-08<td>extra</tr>
</table><div>after</div></body></html>"""  # made up for the test


# ---------------------------------------------------------------- rollup refresh

def test_rollup_refresh_is_idempotent_and_overlaps_merge(spark, sf0001):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    whole = feed.feed_rollup_refresh(spark, sf0001, store=store)
    first = _rows(whole)
    again = _rows(feed.feed_rollup_refresh(spark, sf0001, store=store))
    assert first == again
    # Refreshing two overlapping sub-ranges leaves the same table as one refresh.
    feed.refresh_rollups(spark, sf0001, store, "2025-09-05 00:00:00", "2025-09-12 00:00:00")
    feed.refresh_rollups(spark, sf0001, store, "2025-09-10 00:00:00", "2025-09-20 12:00:00")
    assert _rows(feed.read_rollups(spark, store)) == first
    batch = feed.long_rollups(feed.feed_engagement_rollup(spark, sf0001), feed.feed_visits_rollup(spark, sf0001))
    assert _rows(batch, whole.columns) == first


# ---------------------------------------------------------------- streams

def _arrival_files(src_dir: str, data_dir: str, parts: int) -> list[str]:
    """Split the feed log into files in arrival order, oldest first by modification time."""
    t = pq.read_table(os.path.join(data_dir, "feed_log.parquet")).to_pandas().sort_values("received_ms")
    paths = []
    for i, chunk in enumerate(np.array_split(t, parts)):
        p = os.path.join(src_dir, f"part-{i:03d}.parquet")
        chunk.to_parquet(p, index=False)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def test_ingest_stream_survives_restart(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(base, "staged")
    os.makedirs(staged)
    files = _arrival_files(staged, sf0001, 4)
    src = os.path.join(base, "src")
    os.makedirs(src)
    for p in files[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    target, ckpt = os.path.join(base, "events"), os.path.join(base, "ckpt")
    fs.ingest_feed_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    for p in files[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    fs.ingest_feed_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    once = fs.read_ingested(spark, target)
    fs.ingest_feed_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    assert once.count() == fs.read_ingested(spark, target).count()
    log = spark.read.parquet(os.path.join(sf0001, "feed_log.parquet"))
    assert once.count() == log.select("event_id").distinct().count()
    assert once.groupBy("event_id").count().where("count > 1").count() == 0
    earliest = log.groupBy("event_id").agg(F.min("received_ms").alias("received_ms"))
    assert _rows(once.select("event_id", "received_ms")) == _rows(earliest)


def test_rollup_stream_restart_matches_batch_within_lateness(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(base, "staged")
    os.makedirs(staged)
    files = _arrival_files(staged, sf0001, 5)
    src = os.path.join(base, "src")
    os.makedirs(src)
    store, ckpt = os.path.join(base, "rollups"), os.path.join(base, "ckpt")
    for p in files[:3]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    fs.stream_rollups(spark, src, store, ckpt, max_files_per_trigger=1)
    for p in files[3:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    marks = fs.stream_rollups(spark, src, store, ckpt, max_files_per_trigger=1)
    fs.close_open_minutes(spark, src, store, marks)
    got = {(r["rollup"], r["item_topic"], r["source_topic"], r["age_segment"], r["dt"], r["event"]): r["value"]
           for r in fs.read_stream_rollups(spark, store).collect()}
    full = feed.long_rollups(feed.feed_engagement_rollup(spark, sf0001), feed.feed_visits_rollup(spark, sf0001))
    exact = {(r["rollup"], r["item_topic"], r["source_topic"], r["age_segment"], r["dt"], r["event"]): r["value"]
             for r in full.collect()}
    assert set(got) <= set(exact)
    assert all(0 < v <= exact[k] for k, v in got.items())
    # Rows later than the lateness bound are rare, so nearly every cell is exact.
    same = sum(1 for k, v in exact.items() if got.get(k) == v)
    assert same >= 0.9 * len(exact)


def test_rollup_stream_reads_a_folder_and_reruns_leave_the_same_rows(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(base, "feed_log.parquet")
    os.makedirs(folder)
    _arrival_files(folder, sf0001, 3)
    runs = [sorted(map(str, fs.feed_rollup_stream(spark, base, f"{base}/store", f"{base}/ckpt").collect())) for _ in range(3)]
    assert runs[0] and runs[0] == runs[1] == runs[2]
    keys = [tuple(r)[:-1] for r in fs.read_stream_rollups(spark, f"{base}/store").collect()]
    assert len(keys) == len(set(keys))
    events = fs.feed_log_stream_ingest(spark, base)
    assert events.count() == fs.read_feed_batch(spark, folder).select("event_id").distinct().count()


def test_refresh_drops_days_that_left_the_log(spark):
    # Made-up rollup cells of two days.
    cells = spark.createDataFrame([("a", "2024-01-01 10:00:00"), ("a", "2024-01-02 10:00:00")], "item string, dt string") \
        .withColumn("dt", F.col("dt").cast("timestamp"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cells"
    span = "2024-01-01 00:00:00", "2024-01-02 23:59:00"
    replace_range(spark, cells.limit(0), path, *span)
    assert spark.read.parquet(path).count() == 0
    replace_range(spark, cells, path, *span)
    replace_range(spark, cells.where("dt < '2024-01-02'"), path, *span)
    assert [str(r["dt"]) for r in spark.read.parquet(path).collect()] == ["2024-01-01 10:00:00"]


# ---------------------------------------------------------------- models and segments

def test_split_is_stable_under_repartitioning(spark, sf001):
    a = gym.assign_parts(spark.read.parquet(os.path.join(sf001, "gym_members.parquet")).repartition(7))
    b = gym.assign_parts(spark.read.parquet(os.path.join(sf001, "gym_members.parquet")).coalesce(1))
    assert _rows(a.select("member_id", "part")) == _rows(b.select("member_id", "part"))
    share = a.where("part = 'test'").count() / a.count()
    assert 0.15 < share < 0.25


@pytest.mark.parametrize("model", [gym.logistic_churn, gym.forest_churn])
def test_churn_models_beat_majority_class(spark, sf01, model):
    # The quality bar needs a test part of several hundred members, hence the larger tables.
    preds = model(spark, sf01)
    labels = spark.read.parquet(os.path.join(sf01, "gym_members.parquet")).select("member_id", "churn")
    m = gym.confusion_metrics(preds, labels, "m").first()
    total = m["tp"] + m["fp"] + m["tn"] + m["fn"]
    majority = max(m["tp"] + m["fn"], m["tn"] + m["fp"]) / total
    assert m["accuracy"] >= majority + 0.05
    assert m["recall"] > 0.5
    assert _rows(model(spark, sf01)) == _rows(preds)


def test_confusion_metrics_broadcast_no_members(spark, capsys):
    members = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (5, None), (None, 1)], "member_id long, churn int")
    predictions = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0), (6, 1), (None, 1)], "member_id long, prediction int")
    found = gym.confusion_metrics(predictions, members, "m")
    assert [tuple(r) for r in found.collect()] == [("m", 1, 1, 1, 1, 0.5, 0.5, 0.5)]
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_kmeans_laws(spark, sf001):
    seg = gym.kmeans_segments(spark, sf001).toPandas()
    m = pd.read_parquet(os.path.join(sf001, "gym_members.parquet"))
    feats = [c for c in m.columns if c not in ("member_id", "churn")]
    m = m.dropna(subset=feats)
    z = (m[feats] - m[feats].mean()) / m[feats].std(ddof=0)
    wide = pd.concat([m[["member_id"]], z], axis=1).merge(seg, on="member_id")
    x = wide[feats].to_numpy()
    assert sorted(wide["cluster"].unique()) == list(range(5))
    cent = np.stack([x[wide["cluster"] == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), wide["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    lifetimes = cent[:, feats.index("lifetime")]
    assert np.all(np.diff(lifetimes) >= 0)


def test_divisive_clustering_laws(spark, sf001):
    r = gym.hierarchical_segments(spark, sf001, max_k=5).toPandas().sort_values("k")
    m = spark.read.parquet(os.path.join(sf001, "gym_members.parquet")).dropna()
    n, p = m.count(), len(gym.feature_columns(m))
    assert r["wcss"].iloc[0] == pytest.approx(n * p, rel=1e-6)
    assert np.all(np.diff(r["wcss"].to_numpy()) <= 1e-6)
    assert (r["smallest"] > 0).all()


def test_density_curve_matches_numpy(spark, sf001):
    got = gym.density_curve(spark, sf001, points=50).toPandas()
    m = pd.read_parquet(os.path.join(sf001, "gym_members.parquet"))
    for g, part in m.groupby("churn"):
        v = part["avg_class_frequency_current_month"].dropna().to_numpy()
        h = v.std(ddof=1) * len(v) ** (-0.2)
        grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 50)
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
        mine = got[got["group"] == g].sort_values("idx")
        assert np.allclose(mine["x"].to_numpy(), grid)
        assert np.allclose(mine["density"].to_numpy(), dens)


def test_histogram_matches_numpy(spark, sf001):
    got = gym.histogram_counts(spark, sf001, bins=20).toPandas()
    m = pd.read_parquet(os.path.join(sf001, "gym_members.parquet"))
    col = m["avg_class_frequency_current_month"].dropna()
    edges = np.linspace(col.min(), col.max(), 21)
    for g, part in m.groupby("churn"):
        counts, _ = np.histogram(part["avg_class_frequency_current_month"].dropna(), bins=edges)
        mine = got[got["group"] == g].sort_values("bin")["count"].to_numpy()
        assert list(mine) == list(counts)
