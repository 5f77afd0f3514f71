"""Gym membership: churn profiling, binned rates, distributions, churn models and segments.

Models use MLlib on assembled feature vectors, except for the forest. The train/test split is a hash of the
member id and a seed, so a member always lands in the same part whatever the
partitioning, and adding members never moves existing ones. Features are standardized
with the population deviation of the training rows only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.numeric import safe_div
from prodlytics.operators.forest import forest_shares
from prodlytics.operators.ranks import exact_percentiles, null_safe_join
from prodlytics.operators.shares import attach_row
from prodlytics.session import run_dir
from prodlytics.sources.sinks import materialize, write_table
from prodlytics.sources.tables import load

ID, LABEL = "member_id", "churn"


def _members(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "gym_members")


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ID, LABEL)]


def _long(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (ID, LABEL)) -> DataFrame:
    """Unpivot features to ``(keep..., feature, x)`` rows."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features
    ])).alias("r")).select(*keep, "r.feature", "r.x")


# ---------------------------------------------------------------- profiles and rates

def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every feature per churn class."""
    m = _members(spark, data_dir)
    long = _long(m, feature_columns(m))
    return long.groupBy(LABEL, "feature").agg(
        F.count(F.lit(1)).alias("members"), F.avg("x").alias("mean"))


def rate_by_segment(spark: SparkSession, data_dir: str, segment: str = "contract_period") -> DataFrame:
    """Members, churned members and churn rate per value of a segment column."""
    m = _members(spark, data_dir)
    return (m.groupBy(F.col(segment).cast("string").alias("segment"))
            .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col(LABEL) == 1).alias("churned"))
            .withColumn("rate", safe_div("churned", "members")))


def compare_rates(spark: SparkSession, data_dir: str, flag: str = "partner") -> DataFrame:
    """Churn rate with flag 0 and 1 and the relative gap ``1 - p0 / p1``."""
    m = _members(spark, data_dir).where(F.col(flag).isNotNull())
    churn = F.col(LABEL) == 1
    agg = m.agg(F.count_if(F.col(flag) == 0).alias("n0"), F.count_if(F.col(flag) == 1).alias("n1"),
                F.count_if((F.col(flag) == 0) & churn).alias("c0"),
                F.count_if((F.col(flag) == 1) & churn).alias("c1"))
    p0, p1 = safe_div("c0", "n0"), safe_div("c1", "n1")
    return agg.select(F.lit(flag).alias("flag"), "n0", "n1", p0.alias("p0"), p1.alias("p1"),
                      F.try_subtract(F.lit(1.0), F.try_divide(p0, F.when(p1 != 0, p1))).alias("gap"))


def correlation_table(df: DataFrame, columns: Sequence[str], n_name: str = "n") -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Each partition computes, with NumPy, the pairwise-complete co-moment matrices of its
    rows (counts, sums, sums of squares and cross products, for both columns present);
    Spark sums these partials per column pair, so the work is one scan, one small
    shuffle and a plan whose size does not grow with the square of the column count.
    Values are shifted by the column means first for numerical accuracy.
    """
    cols = list(columns)
    p = len(cols)
    means_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([means_row[f"m{i}"] if means_row[f"m{i}"] is not None else 0.0 for i in range(p)])
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])

    def partial_moments(batches):
        n = np.zeros((p, p))
        sa = np.zeros((p, p))
        saa = np.zeros((p, p))
        sab = np.zeros((p, p))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - shift
            mask = ~np.isnan(x)
            z = np.where(mask, x, 0.0)
            m = mask.astype(float)
            n += m.T @ m
            sa += z.T @ m
            saa += (z * z).T @ m
            sab += z.T @ z
        i, j = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pd.DataFrame({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32),
                            "n": n.ravel(), "sa": sa.ravel(), "sb": sa.T.ravel(),
                            "saa": saa.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel()})

    schema = "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double"
    sums = data.mapInPandas(partial_moments, schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    tiny = 1e-12
    ok = (n >= 2) & (va > tiny * F.col("saa")) & (vb > tiny * F.col("sbb"))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"),
                       n.cast("long").alias(n_name),
                       F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
                       .alias("r"))


def correlation_matrix(spark: SparkSession, data_dir: str, table: str = "gym_members",
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every pair of numeric columns (default all but the id)."""
    df = load(spark, data_dir, table)
    cols = list(columns) if columns is not None else [c for c in df.columns if c != ID]
    return correlation_table(df, cols)


def bin_quantile_rate(spark: SparkSession, data_dir: str, column: str = "age", q: int = 4) -> DataFrame:
    """Churn rate in right-closed quantile bins of a column; tied edges merged."""
    m = _members(spark, data_dir).where(F.col(column).isNotNull()).withColumn("v", F.col(column).cast("double"))
    probs = [i / q for i in range(q + 1)]
    edges = (exact_percentiles(m, "v", probs).agg(F.array_sort(F.collect_set("value")).alias("e")))
    j = attach_row(m, edges)
    nb = F.greatest(F.size("e") - 1, F.lit(1))
    b = F.greatest(F.lit(1), F.size(F.filter("e", lambda e: e < F.col("v"))))
    j = j.withColumn("bin", F.least(b, nb))
    agg = j.groupBy("bin").agg(F.count(F.lit(1)).alias("members"),
                               F.count_if(F.col(LABEL) == 1).alias("churned"), F.first("e").alias("e"))
    return agg.select(F.col("bin").cast("int").alias("bin"),
                      F.element_at("e", F.col("bin")).alias("lo"),
                      F.element_at("e", F.least(F.col("bin") + 1, F.size("e"))).alias("hi"),
                      "members", "churned", safe_div("churned", "members").alias("rate"))


def histogram_counts(spark: SparkSession, data_dir: str, column: str = "avg_class_frequency_current_month",
                     by: str = LABEL, bins: int = 20, density: bool = False) -> DataFrame:
    """Counts (or densities) per group on shared equal-width bins over ``[min, max]``.

    Bins are left-closed, the last also right-closed, as NumPy's histogram assigns them,
    including its correction for values that land on an edge by rounding.
    """
    m = _members(spark, data_dir).where(F.col(column).isNotNull()).select(
        F.col(by).alias("group"), F.col(column).cast("double").alias("v"))
    rng = m.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    j = attach_row(m, rng)
    width = (F.col("hi") - F.col("lo")) / bins

    def edge(i):
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i * width)

    raw = F.floor((F.col("v") - F.col("lo")) / F.when(width > 0, width)).cast("int")
    idx = F.least(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), F.lit(bins - 1))
    j = j.withColumn("i0", idx)
    j = j.withColumn("i1", F.when(F.col("v") < edge(F.col("i0")), F.col("i0") - 1).otherwise(F.col("i0")))
    j = j.withColumn("bin0", F.when((F.col("v") >= edge(F.col("i1") + 1)) & (F.col("i1") != bins - 1),
                                    F.col("i1") + 1).otherwise(F.col("i1")))
    counts = j.groupBy("group", "bin0").agg(F.count(F.lit(1)).alias("count"))
    groups = j.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.first("lo").alias("lo"),
                                    F.first("hi").alias("hi"))
    grid = groups.select("group", "rows", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin0"))
    out = null_safe_join(grid, counts, ["group", "bin0"], how="left")
    out = out.withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    w = (F.col("hi") - F.col("lo")) / bins
    value = (F.col("count") / (F.col("rows") * w)) if density else F.col("count").cast("double")
    return out.select(F.col("group").cast("int").alias("group"), (F.col("bin0") + 1).cast("int").alias("bin"),
                      (F.col("lo") + F.col("bin0") * w).alias("lo"),
                      F.when(F.col("bin0") == bins - 1, F.col("hi")).otherwise(
                          F.col("lo") + (F.col("bin0") + 1) * w).alias("hi"),
                      "count", value.alias("value"))


def density_curve(spark: SparkSession, data_dir: str, column: str = "avg_class_frequency_current_month",
                  by: str = LABEL, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a grid, bandwidth by Scott's rule.

    Each partition evaluates the kernel of its own values on the grid with NumPy and
    emits partial sums per (group, grid point); Spark then sums the partials. The work
    is spread over all partitions and no value-by-point pairs are materialised.
    """
    m = _members(spark, data_dir).where(F.col(column).isNotNull()).select(
        F.col(by).cast("int").alias("group"), F.col(column).cast("double").alias("v"))
    params = m.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                    F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    params = (params.where((F.col("n") >= 2) & (F.col("s") > 0))
              .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
              .withColumn("x0", F.col("vmin") - 3 * F.col("h"))
              .withColumn("step", (F.col("vmax") - F.col("vmin") + 6 * F.col("h")) / (points - 1)))
    rows = m.join(F.broadcast(params.select("group", "h", "x0", "step")), "group")

    def partial_sums(batches):
        for pdf in batches:
            out = []
            for (g, h, x0, step), part in pdf.groupby(["group", "h", "x0", "step"]):
                grid = x0 + step * np.arange(points)
                u = (grid[None, :] - part["v"].to_numpy()[:, None]) / h
                out.append(pd.DataFrame({"group": g, "idx": np.arange(points, dtype=np.int32),
                                         "k": np.exp(-0.5 * u * u).sum(axis=0)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    sums = (rows.mapInPandas(partial_sums, "group int, idx int, k double")
            .groupBy("group", "idx").agg(F.sum("k").alias("k")))
    j = sums.join(params, "group")
    return j.select("group", "idx", (F.col("x0") + F.col("idx") * F.col("step")).alias("x"),
                    (F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def impute_band_median(spark: SparkSession, data_dir: str,
                       column: str = "avg_additional_charges_total") -> DataFrame:
    """Fill missing values with the exact median of the member's age band."""
    m = _members(spark, data_dir)
    band = (F.when((F.col("age") >= 18) & (F.col("age") <= 29), "18-29")
            .when((F.col("age") >= 30) & (F.col("age") <= 49), "30-49").when(F.col("age") >= 50, "50+"))
    m = m.withColumn("age_band", band)
    med = exact_percentiles(m.where(F.col("age_band").isNotNull()), column, [0.5], ["age_band"]) \
        .select("age_band", F.col("value").alias("median"))
    j = m.join(F.broadcast(med), "age_band", "left")
    return j.select(ID, "age_band", F.coalesce(F.col(column), F.col("median")).alias("value"),
                    (F.col(column).isNull() & F.col("median").isNotNull()).alias("imputed"))


# ---------------------------------------------------------------- split, scaling, models

def train_test_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                     seed: int = 0) -> DataFrame:
    """``train``/``test`` per member from a hash of the id and the seed."""
    return assign_parts(_members(spark, data_dir), test_fraction, seed).select(ID, "part")


def assign_parts(df: DataFrame, test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    u = F.pmod(F.xxhash64(F.col(ID), F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    return df.withColumn("part", F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def scaler_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean and population deviation per feature over the given rows: ``(feature, m, s)``."""
    return _long(df, features, keep=()).groupBy("feature").agg(
        F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))


def standardize_features(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                         seed: int = 0) -> DataFrame:
    """Long z-scores per member and feature with training-only mean and deviation."""
    m = assign_parts(_members(spark, data_dir), test_fraction, seed)
    feats = feature_columns(m.drop("part"))
    stats = scaler_stats(m.where(F.col("part") == "train"), feats)
    long = _long(m, feats, keep=(ID,))
    j = long.join(F.broadcast(stats), "feature", "left")
    return j.select(ID, "feature", F.when(F.col("s") > 0, (F.col("x") - F.col("m")) / F.col("s")).alias("z"))


def _scaled(df: DataFrame, feats: Sequence[str], stats: DataFrame) -> DataFrame:
    """Wide standardized features and a ``features`` vector (stats are one row per feature)."""
    wide = stats.agg(*[F.max(F.when(F.col("feature") == f, F.struct("m", "s"))).alias(f"__{f}") for f in feats])
    j = attach_row(df, wide)
    for f in feats:
        j = j.withColumn(f"z_{f}", F.when(F.col(f"__{f}.s") > 0,
                                          (F.col(f).cast("double") - F.col(f"__{f}.m")) / F.col(f"__{f}.s"))
                         .otherwise(F.lit(0.0)))
    j = j.drop(*[f"__{f}" for f in feats])
    return VectorAssembler(inputCols=[f"z_{f}" for f in feats], outputCol="features").transform(j)


def _model_frame(spark, data_dir, test_fraction=0.2, seed=0):
    m = _members(spark, data_dir)
    feats = feature_columns(m)
    m = m.na.drop(subset=feats + [LABEL])
    m = assign_parts(m, test_fraction, seed)
    stats = scaler_stats(m.where(F.col("part") == "train"), feats)
    data = _scaled(m, feats, stats).withColumn("label", F.col(LABEL).cast("double"))
    return data, stats, feats


def _predictions(model, test: DataFrame) -> DataFrame:
    scored = model.transform(test)
    prob = vector_to_array("probability")[1]
    return scored.select(ID, prob.alias("probability"),
                         (prob >= 0.5).cast("int").alias("prediction"))


def logistic_churn(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 0,
                   c: float = 1.0, data: DataFrame | None = None) -> DataFrame:
    """Held-out churn probabilities from L2 logistic regression (inverse strength ``c``).

    The penalty ``|w|^2 / 2`` next to the summed log-loss equals MLlib's mean log-loss
    with ``regParam = 1 / (c * n_train)``. ``data`` may pass a prepared model frame.
    """
    if data is None:
        data, _, _ = _model_frame(spark, data_dir, test_fraction, seed)
    train = data.where(F.col("part") == "train")
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=200, tol=1e-8)
    return _predictions(lr.fit(train), data.where(F.col("part") == "test"))


def forest_churn(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 0,
                 trees: int = 100, data: DataFrame | None = None, max_bins: int = 64) -> DataFrame:
    """Held-out churn probabilities from a seeded random forest of fully grown trees.

    Every tree draws from all training rows. ``max_bins`` is the number of split candidates per feature.
    """
    if data is None:
        data, _, _ = _model_frame(spark, data_dir, test_fraction, seed)
    rows = materialize(spark, data.select(ID, "part", "label", vector_to_array("features").alias("features")), "forest_churn")
    train, test = (rows.where(F.col("part") == part).drop("part") for part in ("train", "test"))
    scored = forest_shares(spark, train, test.drop("label"), trees, max_bins, seed)
    return scored.select(ID, "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def confusion_metrics(predictions: DataFrame, labels: DataFrame, model: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall (class 1 positive)."""
    # Both sides have a row per member. Compressed files can look small enough to broadcast all of them.
    j = predictions.join(labels.select(ID, LABEL).hint("merge"), ID)
    p, y = F.col("prediction") == 1, F.col(LABEL) == 1
    agg = j.agg(F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
                F.count_if(~p & ~y).alias("tn"), F.count_if(~p & y).alias("fn"))
    return agg.select(F.lit(model).alias("model"), "tp", "fp", "tn", "fn",
                      safe_div(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
                      .alias("accuracy"),
                      safe_div("tp", F.col("tp") + F.col("fp")).alias("precision"),
                      safe_div("tp", F.col("tp") + F.col("fn")).alias("recall"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion metrics of the logistic and forest churn predictions."""
    labels = _members(spark, data_dir)
    return (confusion_metrics(logistic_churn(spark, data_dir), labels, "logistic_churn")
            .unionByName(confusion_metrics(forest_churn(spark, data_dir), labels, "forest_churn")))


def churn_model_job(spark: SparkSession, data_dir: str, output: str | None = None,
                    test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Train both models, write test predictions and scaler statistics, return the metrics."""
    target = output or run_dir(spark, "churn_model")
    data, stats, _ = _model_frame(spark, data_dir, test_fraction, seed)
    write_table(stats, f"{target}/scaler_stats")
    # The split and scaled features are written once and both models train from them.
    write_table(data.select(ID, "part", "features", "label"), f"{target}/model_frame")
    frame = spark.read.parquet(f"{target}/model_frame")
    labels = _members(spark, data_dir)
    metrics = []
    for name, fn in (("logistic", logistic_churn), ("forest", forest_churn)):
        write_table(fn(spark, data_dir, test_fraction, seed, data=frame), f"{target}/predictions_{name}")
        preds = spark.read.parquet(f"{target}/predictions_{name}")
        metrics.append(confusion_metrics(preds, labels, name))
    write_table(metrics[0].unionByName(metrics[1]), f"{target}/metrics")
    out = spark.read.parquet(f"{target}/metrics")
    return out.select("model", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("test_rows"),
                      "accuracy", "precision", "recall")


def fit_churn_model(members: DataFrame, path: str, c: float = 1.0) -> PipelineModel:
    """Fit a churn model and save it at ``path`` together with the preparation of its features.

    Members with a missing feature are left out. ``c`` is the inverse strength of the L2 penalty.
    """
    feats = feature_columns(members)
    train = members.na.drop(subset=[*feats, LABEL])
    steps = [VectorAssembler(inputCols=feats, outputCol="raw_features", handleInvalid="keep"),
             StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
             LogisticRegression(labelCol=LABEL, regParam=1.0 / (c * max(train.count(), 1)), standardization=False, maxIter=200)]
    model = Pipeline(stages=steps).fit(train)
    model.write().overwrite().save(path)
    return model


def score_churn(model: PipelineModel, members: DataFrame) -> DataFrame:
    """Churn probability and prediction per member; both are NULL if a feature is missing."""
    known = reduce(Column.__and__, (F.col(c).isNotNull() for c in model.stages[0].getInputCols()))
    probability = F.when(known, vector_to_array("probability")[1])
    return model.transform(members).select(ID, probability.alias("probability"), (probability >= 0.5).cast("int").alias("prediction"))


def churn_scoring_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit and save a model on the training part, then load it and score every member."""
    target = output or run_dir(spark, "churn_scoring")
    members = _members(spark, data_dir)
    fit_churn_model(assign_parts(members).where("part = 'train'").drop("part"), f"{target}/model")
    write_table(score_churn(PipelineModel.load(f"{target}/model"), members), f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


# ---------------------------------------------------------------- segments

def _all_scaled(spark, data_dir):
    m = _members(spark, data_dir)
    feats = feature_columns(m)
    m = m.na.drop(subset=feats)
    return _scaled(m, feats, scaler_stats(m, feats)), feats


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """k-means segments on standardized features, numbered by ascending centroid lifetime."""
    data, feats = _all_scaled(spark, data_dir)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-9, featuresCol="features",
                   predictionCol="raw").fit(data)
    assigned = model.transform(data).select(ID, "raw", "z_lifetime")
    order = assigned.groupBy("raw").agg(F.avg("z_lifetime").alias("c"))
    order = order.withColumn("cluster", (F.row_number().over(Window.orderBy("c", "raw")) - 1).cast("int"))
    return assigned.join(F.broadcast(order.select("raw", "cluster")), "raw").select(ID, "cluster")


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Feature means (raw units), size and churn rate per k-means segment."""
    m = _members(spark, data_dir)
    a = kmeans_segments(spark, data_dir, k, seed)
    j = m.join(a, ID)
    sizes = j.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"),
                                     F.avg((F.col(LABEL) == 1).cast("double")).alias("churn_rate"))
    means = _long(j, feature_columns(m), keep=("cluster",)).groupBy("cluster", "feature").agg(
        F.avg("x").alias("mean"))
    return means.join(sizes, "cluster").select("cluster", "feature", "members", "churn_rate", "mean")


def place_in_tree(members: DataFrame, tree: DataFrame) -> DataFrame:
    """Adds ``path``: the cluster of each row of ``members`` (with an array ``z``) at every level of ``tree``.

    The splits are tried one after the other, so members are placed without clustering again.
    """
    splits = tree.agg(F.array_sort(F.collect_list(F.struct("cluster", "parent", "weights", "bound"))).alias("splits"))
    side = "aggregate(zip_with(z, s.weights, (x, w) -> x * w), 0D, (a, x) -> a + x) > s.bound"
    path = F.expr(f"aggregate(splits, array(1), (p, s) -> array_append(p, "
                  f"IF(element_at(p, -1) = s.parent AND {side}, s.cluster, element_at(p, -1))))")
    return attach_row(members, splits).withColumn("path", path).drop("splits")


def _widest_split(part: DataFrame, features: int) -> tuple[list[float], float]:
    """The feature with the largest spread, cut at its mean."""
    spread = part.agg(*[F.struct(F.var_pop(F.col("z")[i]), F.avg(F.col("z")[i])).alias(f"f{i}") for i in range(features)]).first()
    widest = max(range(features), key=lambda i: spread[i][0])
    return [float(i == widest) for i in range(features)], float(spread[widest][1])


def fit_segment_tree(spark: SparkSession, members: DataFrame, features: int, max_k: int, seed: int) -> DataFrame:
    """Splits of a top-down clustering, one row per new ``cluster``, from rows with an array ``z``.

    Each step splits the cluster with the largest sum of squares by 2-means. The half on the far side of the
    plane between the two centres (``weights``, ``bound``) becomes the new cluster. It ends early when no cluster
    has two different members.
    """
    schema = "cluster int, parent int, weights array<double>, bound double"
    splits: list[tuple] = []
    for k in range(2, max_k + 1):
        placed = place_in_tree(members, spark.createDataFrame(splits, schema)).withColumn("cluster", F.element_at("path", -1))
        spread = [F.var_pop(F.col("z")[i]) * F.count(F.lit(1)) for i in range(features)]
        costs = placed.groupBy("cluster").agg(reduce(Column.__add__, spread).alias("cost")).orderBy(F.desc("cost"), "cluster").first()
        if costs is None or costs["cost"] <= 1e-9:
            break
        part = placed.where(F.col("cluster") == costs["cluster"]).select("z", array_to_vector("z").alias("features")).persist()
        centres = KMeans(k=2, seed=seed, maxIter=300, tol=0.0).fit(part).clusterCenters()
        weights, bound = _widest_split(part, features)
        if len(centres) == 2:
            plane = centres[1] - centres[0]
            far = F.aggregate(F.zip_with("z", F.lit(plane.tolist()), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
            middle = float(plane @ (centres[0] + centres[1]) / 2)
            if part.select((far > middle).alias("far")).distinct().count() == 2:
                weights, bound = plane.tolist(), middle
        part.unpersist()
        splits.append((k, costs["cluster"], weights, bound))
    return spark.createDataFrame(splits, schema)


def segment_paths(spark: SparkSession, data_dir: str, max_k: int, seed: int, output: str | None = None) -> DataFrame:
    """``member_id, z, path`` for all members without missing features; writes the ``tree`` of splits."""
    target = output or run_dir(spark, "segment_tree")
    data, feats = _all_scaled(spark, data_dir)
    write_table(data.select(ID, F.array(*[f"z_{f}" for f in feats]).alias("z")), f"{target}/members")
    members = spark.read.parquet(f"{target}/members")
    write_table(fit_segment_tree(spark, members, len(feats), max_k, seed), f"{target}/tree")
    return place_in_tree(members, spark.read.parquet(f"{target}/tree"))


def member_segment_tree(spark: SparkSession, data_dir: str, max_k: int = 8, seed: int = 0, output: str | None = None) -> DataFrame:
    """The cluster of each member for k = 1 to ``max_k`` clusters; each level splits one cluster of the level before."""
    paths = segment_paths(spark, data_dir, max_k, seed, output)
    return paths.select(ID, F.posexplode("path")).select(ID, (F.col("pos") + 1).alias("k"), F.col("col").alias("cluster"))


def hierarchical_segments(spark: SparkSession, data_dir: str, max_k: int = 8, seed: int = 0) -> DataFrame:
    """Within-cluster sum of squares and smallest cluster of the segment tree, for k = 1 to ``max_k``."""
    paths = segment_paths(spark, data_dir, max_k, seed)
    features = len(feature_columns(_members(spark, data_dir)))
    spread = reduce(Column.__add__, [F.var_pop(F.col("z")[i]) for i in range(features)])
    clusters = paths.select("z", F.posexplode("path")).groupBy("pos", "col").agg(
        F.count(F.lit(1)).alias("n"), (spread * F.count(F.lit(1))).alias("cost"))
    return clusters.groupBy((F.col("pos") + 1).alias("k")).agg(F.sum("cost").alias("wcss"), F.min("n").alias("smallest"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

GYM_FEATURES = ["gender", "near_location", "partner", "promo_friends", "phone", "contract_period",
                "group_visits", "age", "avg_additional_charges_total", "month_to_end_contract", "lifetime",
                "avg_class_frequency_total", "avg_class_frequency_current_month"]

CHURN_CLASS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT churn, '{f}' AS feature, count(*) AS members, avg({f}) AS mean FROM gym_members GROUP BY churn"
    for f in GYM_FEATURES)

CONTRACT_CHURN_RATE_SQL = """
SELECT CAST(contract_period AS VARCHAR) AS segment, count(*) AS members, count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS rate
FROM gym_members GROUP BY 1
"""

PARTNER_CHURN_GAP_SQL = """
WITH r AS (SELECT count(*) FILTER (WHERE partner = 0) AS n0, count(*) FILTER (WHERE partner = 1) AS n1,
                  count(*) FILTER (WHERE partner = 0 AND churn = 1) / nullif(count(*) FILTER (WHERE partner = 0), 0) AS p0,
                  count(*) FILTER (WHERE partner = 1 AND churn = 1) / nullif(count(*) FILTER (WHERE partner = 1), 0) AS p1
           FROM gym_members WHERE partner IS NOT NULL)
SELECT 'partner' AS flag, n0, n1, p0, p1, 1 - p0 / nullif(p1, 0) AS gap FROM r
"""

_CORR_COLS = GYM_FEATURES + ["churn"]
FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({b}, {a}) END AS r FROM gym_members"
    for a in _CORR_COLS for b in _CORR_COLS)

AGE_BAND_IMPUTATION_SQL = """
WITH m AS (SELECT *, CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 49 THEN '30-49'
                          WHEN age >= 50 THEN '50+' END AS age_band FROM gym_members),
med AS (SELECT age_band, quantile_cont(avg_additional_charges_total, 0.5) AS median FROM m
        WHERE age_band IS NOT NULL GROUP BY 1)
SELECT member_id, m.age_band, coalesce(avg_additional_charges_total, median) AS value,
       avg_additional_charges_total IS NULL AND median IS NOT NULL AS imputed
FROM m LEFT JOIN med ON m.age_band = med.age_band
"""
