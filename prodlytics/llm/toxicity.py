"""Toxicity scores from a convolutional text classifier.

Each word is the sum of hashed embeddings of the word and of its beginnings.
Filters that span one, two and three words slide over the whole text; the maximum of each
filter feeds a logistic layer. The network is small and learns from all labelled texts: they
are dealt into parts, every task improves the network on its own parts, and Spark averages the
changes after each round. Decision thresholds are calibrated on two fifths of the labelled
texts, kept out of training; there is one over all texts and one for each language with enough
toxic texts. Scores are shifted so that the overall threshold is ``THRESHOLD``. The score itself depends on the text alone.

Null and empty texts score as a text without words. Without labelled rows of both classes
every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.labelled import held_out
from prodlytics.llm.words import IS_CONTINUATION, U64, Texts, by_slice, slices
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import table_path

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
THRESHOLD = 0.7
PART_ROWS, PART_BYTES = 6000, 1 << 24  # of a part of the training texts
ROUNDS = 3
UNIT = 1 << 20  # changes are added up as whole numbers, so that their order does not matter
PIECES = 16
CELLS = 100  # by which calibration counts a unit of the logit
BEGINNINGS = (4, 6)  # characters


def word_features(texts: Texts) -> np.ndarray:
    """Embedding buckets of each word: itself and its first 4 and 6 characters."""
    s, e = texts.starts, texts.ends
    characters = np.append(np.flatnonzero(~IS_CONTINUATION[texts.data]), np.full(max(BEGINNINGS), len(texts.data)))
    at = np.searchsorted(characters, s)
    parts = [texts.hash_ranges(s, e), *(texts.hash_ranges(s, np.minimum(characters[at + n], e)) for n in BEGINNINGS)]
    return np.stack([(h + U64(i * 0x9E3779B9)) * U64(0x9E3779B97F4A7C15) >> U64(48) for i, h in enumerate(parts)],
                    axis=1).astype(np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network(NamedTuple):
    embeddings: np.ndarray  # bucket, dimension
    filters: list[np.ndarray]  # by width: word in the window, dimension, filter
    output: np.ndarray  # weight of each filter's maximum, then the bias
    shift: float = 0.0

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in (self.embeddings, *self.filters, self.output)])

    def moved(self, change: np.ndarray) -> Network:
        """The network after adding ``change``, in the order of ``flat``."""
        weights = [self.embeddings, *self.filters, self.output]
        parts = np.split(change, np.cumsum([w.size for w in weights])[:-1])
        embeddings, *filters, output = (w + part.reshape(w.shape) for w, part in zip(weights, parts))
        return Network(embeddings, filters, output)

    def pooled(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Maximum of every filter per text, 0 at least."""
        x = self.embeddings[features].sum(1)
        n = len(first) - 1
        most = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
        for w, taps in enumerate(self.filters):
            width = len(taps)
            have = np.flatnonzero(np.diff(first) >= width)
            if not len(have):
                continue
            out = sum(x[i:len(x) - width + 1 + i] @ taps[i] for i in range(width))
            bounds = np.stack([first[have], np.minimum(first[have + 1] - width + 1, len(out))], 1).ravel()
            padded = np.vstack([out, np.full((1, FILTERS), -np.inf, out.dtype)])
            best = np.maximum.reduceat(padded, bounds, axis=0)[::2]
            most[have, w * FILTERS:(w + 1) * FILTERS] = np.maximum(best, 0)
        return most

    def logits(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(features, first) @ self.output[:-1] + self.output[-1] + self.shift


class Part(NamedTuple):
    """Training texts that one task learns from at a time."""

    features: np.ndarray
    first: np.ndarray
    labels: np.ndarray


def packed_parts(spark: SparkSession, training: DataFrame) -> DataFrame:
    """The features, word counts and labels of each partition of ``training``, in the order of the ids."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, n_words, labels = [], [], []
        for batch in batches:
            labels.append(batch.column(1).to_numpy().astype(np.int64))
            for a, b in slices(batch.column(0)):
                texts = Texts(batch.column(0).slice(a, b - a))
                features.append(word_features(texts).astype(np.uint16))
                n_words.append(texts.n_words.astype(np.int64))
        if labels:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(x).tobytes()], pa.binary()) for x in (features, n_words, labels)],
                                             ["features", "n_words", "labels"])

    ordered = training.sortWithinPartitions("doc_id", "text").select("text", "toxic")
    return materialize(spark, ordered.mapInArrow(pack, "features binary, n_words binary, labels binary"), "labelled_words")


def sum_over_parts(parts: DataFrame, f: Callable[[Part], np.ndarray]) -> np.ndarray:
    """The sum of the vectors of whole numbers that ``f`` returns. Their size must not depend on the part."""
    def pieces(total: np.ndarray) -> pa.RecordBatch:
        packed = [p.astype(np.int32).tobytes() for p in np.array_split(total, PIECES)]
        return pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(packed, pa.binary())], ["piece", "sums"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in zip(*batch.columns):
                features, n_words, labels = (np.frombuffer(x.as_buffer(), k) for x, k in zip(row, (np.uint16, np.int64, np.int64)))
                found = f(Part(features.reshape(-1, 1 + len(BEGINNINGS)).astype(np.int32), np.append(0, np.cumsum(n_words)), labels))
                total = found if total is None else total + found
        if total is not None:
            yield pieces(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[piece] = totals.get(piece, 0) + np.frombuffer(sums.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         ["piece", "sums"])

    kind = "piece int, sums binary"
    found = parts.mapInArrow(each, kind).repartition("piece").mapInArrow(add, kind).collect()
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(row["sums"], np.int64) for row in sorted(found, key=lambda row: row["piece"]))])


def texts_with_bucket(part: Part) -> np.ndarray:
    """For each label and bucket the number of texts that have it, then the number of texts for each label."""
    seen = np.zeros((2, BUCKETS), np.int64)
    text = np.repeat(np.arange(len(part.labels)), np.diff(part.first))
    for column in part.features.T:
        pairs = np.unique(text * BUCKETS + column)
        for label in (0, 1):
            seen[label] += np.bincount(pairs[part.labels[pairs // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
    return np.append(seen.ravel(), np.bincount(part.labels, minlength=2))


def start_network(counts: np.ndarray, rng: np.random.Generator) -> Network:
    """Small random weights, with the log odds of each bucket as the first dimension."""
    seen, n = counts[:-2].reshape(2, BUCKETS), counts[-2:]
    odds = np.log((seen[1] + 0.5) / (n[1] + 1)) - np.log((seen[0] + 0.5) / (n[0] + 1))
    odds[(seen[0] + seen[1]) < 3] = 0
    embeddings = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] = odds
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for taps in filters:
        taps[:, 0, :] = np.abs(taps[:, 0, :]) + 0.2
    return Network(embeddings, filters, np.append(np.full(len(WIDTHS) * FILTERS, 0.1), -3.0).astype(np.float32))


def improve_network(start: Network, part: Part, epochs: int, seed: int, batch: int = 64, rate: float = 0.05) -> Network:
    """Adagrad on the logistic loss; only the windows that win a maximum get a gradient."""
    features, first, labels = part
    rng = np.random.default_rng(seed)
    net = Network(start.embeddings.copy(), [taps.copy() for taps in start.filters], start.output.copy())
    parameters = [net.embeddings, *net.filters, net.output]
    squares = [np.full(p.shape, 1e-2, np.float32) for p in parameters]

    def step(i: int, at, gradient: np.ndarray) -> None:
        squares[i][at] += gradient ** 2
        parameters[i][at] -= rate * gradient / np.sqrt(squares[i][at])

    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
            rows = np.concatenate([np.arange(first[t], first[t + 1]) for t in chosen])
            bounds = np.concatenate([[0], np.cumsum(first[chosen + 1] - first[chosen])])
            own = features[rows]
            most = net.pooled(own, bounds)
            error = (sigmoid(most @ net.output[:-1] + net.output[-1]) - labels[chosen]) / len(chosen)
            back = (error[:, None] * net.output[:-1]) * (most > 0)
            x = net.embeddings[own].sum(1)
            slope = np.zeros_like(x)
            for w, taps in enumerate(net.filters):
                width, change = len(taps), np.zeros_like(taps)
                out = sum(x[i:max(len(x) - width + 1 + i, 0)] @ taps[i] for i in range(width))
                for t in np.flatnonzero(back[:, w * FILTERS:(w + 1) * FILTERS].any(1)):
                    a, b = bounds[t], bounds[t + 1] - width + 1
                    at = a + out[a:b].argmax(0)
                    g = back[t, w * FILTERS:(w + 1) * FILTERS]
                    for i in range(width):
                        change[i] += x[at + i].T * g
                        np.add.at(slope, at + i, (taps[i] * g).T)
                step(1 + w, ..., change)
            step(len(parameters) - 1, ..., np.append(error @ most, error.sum()).astype(np.float32))
            hit = np.flatnonzero(slope.any(1))
            buckets, inverse = np.unique(own[hit], return_inverse=True)
            total = np.zeros((len(buckets), SIZE), np.float32)
            np.add.at(total, inverse.ravel(), np.repeat(slope[hit], own.shape[1], axis=0))
            step(0, buckets, total)
    return net


def train_network(parts: DataFrame, seed: int = 5) -> Network | None:
    """Learn from all parts in ``ROUNDS`` rounds. A weight moves by the mean change of the parts that changed it.

    Few texts are gone through up to four times in a round. Without texts of both classes there is no network.
    """
    counts = sum_over_parts(parts, texts_with_bucket)
    if not counts[-2:].all() or not len(counts):
        return None
    net = start_network(counts, np.random.default_rng(seed))
    epochs = min(max(4 * PART_ROWS // int(counts[-2:].sum()), 1), 4)
    for i in range(ROUNDS):
        shared = parts.sparkSession.sparkContext.broadcast(net)  # of fixed size

        def changes(part: Part, shared=shared, i=i) -> np.ndarray:
            old, new = shared.value, improve_network(shared.value, part, epochs, seed + i)
            moved = np.rint((new.flat() - old.flat()) * UNIT).astype(np.int64)
            return np.append(moved, moved != 0)

        moved, n = np.split(sum_over_parts(parts, changes), 2)
        net = net.moved((moved / np.maximum(n, 1) / UNIT).astype(np.float32))
        shared.unpersist()
    return net


def best_cut(logits: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The cut with the best F1, in the middle of the gap above the next lower score.

    ``toxic`` of ``n`` texts have each logit; a logit may occur several times.
    """
    values, place = np.unique(-logits, return_inverse=True)
    hits = np.cumsum(np.bincount(place, toxic))
    i = int((2 * hits / (np.cumsum(np.bincount(place, n)) + hits[-1])).argmax())
    return -float(values[i] + values[min(i + 1, len(values) - 1)]) / 2


class Classifier(NamedTuple):
    network: Network
    thresholds: dict[str, float]  # by language


def fit_classifier(training: DataFrame, calibration: DataFrame, least: int = 30) -> Classifier | None:
    """Learn from all rows of ``training`` (``doc_id``, ``text``, ``lang``, ``toxic``), a partition at a time.

    ``calibration`` has the same columns. A language gets its own threshold if at least
    ``least`` toxic rows have it. Without rows of both classes the training rows serve for the
    overall threshold.
    """
    spark = training.sparkSession
    net = train_network(packed_parts(spark, training))
    if net is None:
        return None

    def scores(rows: DataFrame) -> tuple[np.ndarray, ...]:
        """Number of toxic and of all rows by language and logit."""
        cell = F.round(F.log(F.col("score") / (1 - F.col("score"))) * CELLS).alias("cell")
        found = (score_toxicity(spark, rows, Classifier(net, {})).groupBy("doc.lang", cell)
                 .agg(F.sum("doc.toxic").alias("toxic"), F.count("*").alias("n")).toArrow())
        return np.array(found["lang"].to_pylist(), object), found["cell"].to_numpy() / CELLS, found["toxic"].to_numpy(), found["n"].to_numpy()

    languages, logits, toxic, n = scores(calibration)
    if not 0 < toxic.sum() < n.sum():
        languages, logits, toxic, n = scores(training.withColumn("lang", F.lit(None).cast("string")))
    shift = float(np.log(THRESHOLD / (1 - THRESHOLD))) - best_cut(logits, toxic, n)
    own = {}
    for name in set(languages) - {None}:
        of = languages == name
        if toxic[of].sum() >= least:
            own[name] = float(sigmoid(np.array(best_cut(logits[of], toxic[of], n[of]) + shift)))
    return Classifier(net._replace(shift=shift), own)


def score_toxicity(spark: SparkSession, docs: DataFrame, model: Classifier | None) -> DataFrame:
    """All columns of ``docs`` in a struct ``doc``, with ``score`` and the ``threshold`` of its language."""
    shared = spark.sparkContext.broadcast(model and model.network)  # a network of fixed size

    def score(column: pa.Array) -> pa.Array:
        net = shared.value
        if net is None:
            return pa.array(np.zeros(len(column)))
        return by_slice(column, lambda t: pa.array(sigmoid(net.logits(word_features(t), t.first).astype(float))), pa.float64())

    threshold = F.lit(THRESHOLD)
    for name, value in sorted((model.thresholds if model else {}).items()):
        threshold = F.when(F.col("lang") == name, F.lit(value)).otherwise(threshold)
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
                       F.arrow_udf(score, "double")(F.col("text")).alias("score"), threshold.alias("threshold"))


def labelled_texts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All labelled documents outside the held-out third: three fifths to train on, the others to calibrate with.

    Both are dealt by ``doc_id`` into partitions of about ``PART_ROWS`` rows and ``PART_BYTES`` of text.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(F.col("toxic").isNotNull())
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    calibrates = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 > 2

    def labelled(chosen: Column) -> DataFrame:
        some = docs.filter(~held_out() & chosen)
        n, size = some.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
        n_parts = 1 + max(n // PART_ROWS, (size or 0) // PART_BYTES)
        # Both sides are dealt alike, so that the join does not move the texts again.
        known = labels.filter(~held_out() & chosen).repartition(n_parts, "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        return some.repartition(n_parts, "doc_id").join(known, "doc_id")

    return labelled(~calibrates), labelled(calibrates)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a network that never saw the held-out third."""
    model = fit_classifier(*labelled_texts(spark, data_dir))
    scored = score_toxicity(spark, spark.read.parquet(table_path(data_dir, "documents")), model)
    return scored.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                         (F.col("score") >= F.col("threshold")).alias("toxic_for_language"))
