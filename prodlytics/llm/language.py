"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of hashed byte trigrams of its letters, scaled to length 1.
Each language has several centroids, found by clustering its own texts by cosine. A text
gets the language of the most similar centroid; texts further from it than nearly all
training texts of that language are marked as not accepted.

A text that is null or has no letter gets the language ``und``, similarity 0, and is not
accepted. Ties go to the language that sorts first. Without labelled text every text is
``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.labelled import bounded_samples, held_out
from prodlytics.llm.words import Texts, slices
from prodlytics.sources.tables import table_path

DIMENSIONS = 4096
UNKNOWN = "und"

# Bytes of other characters than ASCII letters become a space; capitals become small.
FOLDED = np.arange(256, dtype=np.uint32)
FOLDED[:128] = 32
FOLDED[65:91] = FOLDED[97:123] = np.arange(97, 123)


def trigram_counts(texts: Texts) -> np.ndarray:
    """Hashed trigram counts, one row per text."""
    n = len(texts)
    b = FOLDED[texts.data]
    key = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D))
    key ^= key >> np.uint32(15)
    key = (key * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    row = np.repeat(np.arange(n), np.diff(texts.offsets))[:max(len(texts.data) - 2, 0)]
    whole = texts.offsets[1:][row] >= np.arange(len(row)) + 3  # no trigram spans two texts
    keys = row[whole] * DIMENSIONS + key[whole]
    return np.bincount(keys, minlength=n * DIMENSIONS).reshape(n, DIMENSIONS).astype(np.float32)


def scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class Centroids(NamedTuple):
    """``languages[i]`` and ``limits[i]`` (least similarity to accept) belong to ``vectors[i]``."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: np.ndarray
    limits: np.ndarray

    def similarities(self, counts: np.ndarray) -> np.ndarray:
        return scaled(counts * self.idf) @ self.vectors.T


def cluster(rows: np.ndarray, k: int, least: float = 0.02, rounds: int = 10) -> np.ndarray:
    """Spherical k-means with at most ``k`` centroids.

    The starts are, one after the other, the row of an evenly spaced few that brings all rows
    closest to a start. Centroids with less than ``least`` of the rows are dropped, so that a
    few odd or mislabelled texts never stand for a language.
    """
    few = rows[np.unique(np.linspace(0, len(rows) - 1, 64).astype(int))]
    near = rows @ few.T
    reached, starts = np.zeros((len(rows), 1), near.dtype), []
    for _ in range(min(k, len(few))):
        starts.append(np.maximum(near, reached).sum(0).argmax())
        reached = np.maximum(reached, near[:, starts[-1:]])
    centroids = few[np.unique(starts)]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(1)
        n = np.bincount(nearest, minlength=len(centroids))
        kept = np.flatnonzero(n >= min(least * len(rows), n.max()))
        centroids = scaled(np.array([rows[nearest == i].mean(0) for i in kept]))
    return centroids


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Weight of each trigram bucket, counted over every row of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)  # the last is the number of texts
        for batch in batches:
            for a, b in slices(batch.column(0)):
                counts = trigram_counts(Texts(batch.column(0).slice(a, b - a)))
                total += np.append((counts > 0).sum(0), b - a)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(DIMENSIONS + 1)
    for row in found.collect():
        total[row["bucket"]] = row["n"]
    return np.log((1 + total[-1]) / (1 + total[:-1])).astype(np.float32) + 1


def fit_centroids(docs: DataFrame, per_language: int = 4, sample_rows: int = 6000) -> Centroids | None:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    Trigram weights count every row; the centroids of each language come from at most
    ``sample_rows`` of its rows, so that rare languages are learned too.
    """
    idf = inverse_document_frequencies(docs)

    def fit(own: pa.Table) -> pa.Table:
        text = own["text"].combine_chunks()
        rows = np.vstack([scaled(trigram_counts(Texts(text.slice(a, b - a))) * idf) for a, b in slices(text)])
        found = cluster(rows, per_language).astype(np.float32)
        least = 0.8 * np.quantile((rows @ found.T).max(1), 0.01)
        return pa.table({"lang": [own["lang"][0].as_py()] * len(found), "vector": pa.array(list(found), pa.list_(pa.float32())),
                         "least": [float(least)] * len(found)})

    sample = bounded_samples(docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull()), sample_rows, "lang")
    found = sample.groupBy("lang").applyInArrow(fit, "lang string, vector array<float>, least double").toArrow().sort_by("lang")
    if not found.num_rows:
        return None
    return Centroids(idf, np.array(found["vector"].to_pylist(), np.float32), np.array(found["lang"].to_pylist(), object),
                     found["least"].to_numpy())


def identify_languages(spark: SparkSession, docs: DataFrame, model: Centroids | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine) and ``accepted`` for every row of ``docs``."""
    shared = spark.sparkContext.broadcast(model)  # a few vectors per language

    def predict(column: pa.Array) -> pa.Array:
        model = shared.value
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        accepted = np.zeros(len(column), bool)
        for a, b in slices(column) if model else ():
            near = model.similarities(trigram_counts(Texts(column.slice(a, b - a))))
            best = near.argmax(1)
            names[a:b], scores[a:b] = model.languages[best], near.max(1).clip(0, 1)
            accepted[a:b] = scores[a:b] >= model.limits[best]
        names[~lettered], scores[~lettered], accepted[~lettered] = UNKNOWN, 0.0, False
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                                          ["lang_pred", "score", "accepted"])

    found = F.arrow_udf(predict, "struct<lang_pred:string,score:double,accepted:boolean>")
    return docs.select("doc_id", found(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model that never saw the held-out third."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_centroids(docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return identify_languages(spark, docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
