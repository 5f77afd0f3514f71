"""Selection of text that resembles a target, by importance resampling.

Two generative models over hashed words and word pairs are fitted: one on target texts, one
on the whole corpus. A text's log importance weight is its log likelihood under the first
minus that under the second, taken as the mean per n-gram times ``SCALE``, so that length does
not decide. Adding Gumbel noise and keeping the largest values draws texts without
replacement in proportion to their weights. The noise is a hash of ``doc_id``, so a rerun
draws the same texts.

Texts without words weigh 0. Rows with equal ``doc_id`` and text are drawn together. Null ids
share their noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.labelled import bounded_sample
from prodlytics.llm.words import PLAIN, U64, Texts, slices, window_hashes
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import table_path

BUCKETS = 1 << 16
SCALE = 100.0
TARGET_ROWS = 20_000
SHARE = 0.8
BINS = 4096


def ngrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice: its rows, and text and bucket of every word and word pair."""
    for a, b in slices(column):
        texts = Texts(column.slice(a, b - a), PLAIN)
        words, text = texts.word_hashes(), texts.text_of_word
        inside = np.flatnonzero(texts.words_left >= 2)
        keys = np.append(words, window_hashes(words, 2)[inside])
        yield a, b, np.append(text, text[inside]), (keys >> U64(48)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, buckets in ngrams(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS)
    for row in found.collect():  # one row per bucket
        total[row["bucket"]] = row["n"]
    return total


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value, narrowing a histogram until its bin holds one value."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        inside = values.filter(F.col(column).between(low, high))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, share: float = SHARE) -> DataFrame:
    """``doc_id``, ``log_weight``, ``draw`` and ``selected`` for every row of ``docs``.

    ``target`` holds example texts; the ``share`` of rows with the largest draws is selected.
    """
    wanted, corpus = bucket_counts(target) + 1, bucket_counts(docs) + 1
    ratio = np.log(wanted / wanted.sum()) - np.log(corpus / corpus.sum())
    ratios = spark.sparkContext.broadcast(ratio)  # of fixed size

    def weigh(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for a, b, text, buckets in ngrams(column):
            total = np.bincount(text, ratios.value[buckets], minlength=b - a)
            out[a:b] = SCALE * total / np.maximum(np.bincount(text, minlength=b - a), 1)
        return pa.array(out)

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = (docs.select("doc_id", F.arrow_udf(weigh, "double")(F.col("text")).alias("log_weight"))
             .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    drawn = materialize(spark, drawn, "resampling_draws")
    k = int(round(drawn.count() * share))
    least = kth_largest(drawn, "draw", k) if k else float("inf")
    return drawn.withColumn("selected", F.col("draw") >= least)


def document_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw documents that resemble those labelled as good.

    The target model learns from at most ``TARGET_ROWS`` labelled documents.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    good = spark.read.parquet(table_path(data_dir, "labels")).filter(F.col("quality") == 1).select("doc_id")
    return resample(spark, docs, docs.join(F.broadcast(bounded_sample(good, TARGET_ROWS)), "doc_id", "left_semi"))
