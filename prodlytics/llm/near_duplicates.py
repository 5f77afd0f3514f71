"""Near-duplicate documents by weighted MinHash (DartMinHash).

A text is a weighted set: its runs of five words with their counts. Darts are thrown at random
points of every element's region, weight by time; the earliest dart that lands on a text gives
each coordinate of its signature. Two texts agree in a coordinate with the probability of their
weighted Jaccard similarity, and only few darts have to be looked at.

Coordinates are joined in bands. Texts that share a band are compared exactly, in two steps. In
each bucket the text with the most company leads and is compared with all others, which costs
one comparison per copy and not one per pair. Texts that stay outside the leader's component are
then compared with their whole bucket, block by block. So no link between components is lost,
and a large bucket is spread over many tasks.

Equal texts are in one class, whatever they are; null counts as empty. Texts with one to four
words count as a single element and equal only texts with the same words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.bloom import by_segment, seen_filter
from prodlytics.llm.words import BASE, U64, Texts, mix, slices, window_hashes
from prodlytics.operators.components import connected_components
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # a pair at the threshold shares no band with probability 0.00005
COORDINATES = BANDS * ROWS
FILTER_MEGABYTES = 4
BLOCK_BYTES = 1 << 20


def elements(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every unit of weight: the n-th copy of a shingle is the same in all texts."""
    hashes, left, text = texts.word_hashes(), texts.words_left, texts.text_of_word
    whole = np.flatnonzero(left >= SHINGLE)
    keys = window_hashes(hashes, SHINGLE)[whole]
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < SHINGLE))
    joined = np.zeros(len(short), U64)
    for i in range(SHINGLE - 1):
        at = texts.first[short] + i
        inside = at < texts.first[short + 1]
        joined = mix(joined * U64(BASE) + np.where(inside, hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else 0, U64(0)))
    text, keys = np.append(text[whole], short), np.append(keys, joined)
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.append(True, (np.diff(text) != 0) | (np.diff(keys) != 0))[:len(keys)]
    copy = np.arange(len(keys)) - np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return text, mix(keys + copy.astype(U64) * U64(BASE))


def signatures(text: np.ndarray, units: np.ndarray, n: int) -> np.ndarray:
    """The earliest dart of each coordinate, one row per text; rows of texts without units stay 0.

    Darts hit each unit of weight at random times, one per unit of time on average. Looking at
    the time in which a text gets enough darts fills nearly all coordinates; texts with a gap
    are looked at for twice as long.
    """
    out = np.zeros((n, COORDINATES), U64)
    weight = np.bincount(text, minlength=n)
    until = COORDINATES * (math.log(COORDINATES) + 2) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        chosen = open_texts[text]
        at, unit = text[chosen], units[chosen]
        time, darts = np.zeros(len(at)), []
        while len(at):
            unit = mix(unit + U64(BASE))
            time = time - np.log(((unit >> U64(11)).astype(float) + 0.5) / (1 << 53))
            hit = time <= until[at]
            at, unit, time = at[hit], unit[hit], time[hit]
            darts.append((at, unit, time))
        at, unit, time = (np.concatenate(x) for x in zip(*darts))
        order = np.argsort(-time)
        place = (mix(unit) % U64(COORDINATES)).astype(np.int64)
        out[open_texts] = 0
        out[at[order], place[order]] = unit[order]  # the earliest dart is written last
        open_texts &= (out == 0).any(1)
        until[open_texts] *= 2
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band and text."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=U64), (len(signature), 1))
    for i in range(ROWS):
        keys = mix(keys * U64(BASE) + signature[:, i::ROWS])
    return keys


def text_keys(column: pa.Array) -> list[bytes]:
    return [md5(t.as_buffer() if t.is_valid else b"").digest() for t in column]


def text_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(0)):
            column = batch.column(0).slice(a, b - a)
            text, units = elements(Texts(column))
            found = np.flatnonzero(np.bincount(text, minlength=b - a))
            keys = band_keys(signatures(text, units, b - a)[found]).view(np.int64)
            nodes = pa.array(text_keys(column), pa.binary()).take(pa.array(np.repeat(found, BANDS)))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(keys.ravel())], ["node", "band"])


def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of packed, sorted units."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both / max(len(a) + len(b) - both, 1))
    return pa.array(out, pa.float64())


def packed_units(spark: SparkSession, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, units`` for the texts in ``nodes``, found by a filter instead of a shuffle of all texts."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield by_segment(np.frombuffer(b"".join(batch.column(0).to_pylist()), U64)[::2])

    wanted = spark.sparkContext.broadcast(
        seen_filter(nodes.mapInArrow(hashes, "segment bigint, hashes binary"), False, FILTER_MEGABYTES))  # of fixed size

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = text_keys(batch.column(0))
            hit = np.flatnonzero(wanted.value.test(np.frombuffer(b"".join(keys), U64)[::2]))
            column = batch.column(0).take(pa.array(hit))
            for a, b in slices(column):
                text, units = elements(Texts(column.slice(a, b - a)))
                parts = np.split(units, np.searchsorted(text, np.arange(1, b - a)))
                yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in hit[a:b]], pa.binary()),
                                                  pa.array([np.unique(p.astype(np.uint32)).tobytes() for p in parts], pa.binary())], ["node", "units"])

    return docs.select("text").mapInArrow(pack, "node binary, units binary").dropDuplicates(["node"]).join(nodes, "node", "left_semi")


def similar_across(left: pa.Array, right: pa.Array, similarity: float) -> list[dict]:
    """Links that connect all similar texts of two blocks, at most one for each text."""
    sides = []
    for block in (left, right):
        packed = [u.as_buffer() for u in block.field("units")]
        sizes = np.array([len(u) // 4 for u in packed])
        sides.append((np.frombuffer(b"".join(packed), np.uint32), np.repeat(np.arange(len(block)), sizes), sizes,
                      np.frombuffer(b"".join(block.field("component").to_pylist()), "S16")))
    shared = np.intersect1d(sides[0][0], sides[1][0])
    both = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), 1024):
        part, held = shared[at:at + 1024], []
        for units, text, sizes, _ in sides:
            place = np.minimum(np.searchsorted(part, units), len(part) - 1)
            hit = part[place] == units
            held.append(np.zeros((len(sizes), len(part)), np.float32))
            held[-1][text[hit], place[hit]] = 1
        both += held[0] @ held[1].T
    either = sides[0][2][:, None] + sides[1][2] - both.astype(float)
    similar = (both >= similarity * either) & (sides[0][3][:, None] != sides[1][3])
    links, new_left, new_right = [], np.ones(len(left), bool), np.ones(len(right), bool)
    for first in np.flatnonzero(similar.any(1)).tolist():
        reached = [first] if new_left[first] else []
        new_left[first] = False
        while reached:
            i = reached.pop()
            for j in np.flatnonzero(similar[i] & new_right).tolist():
                new_right[j] = False
                more = np.flatnonzero(similar[:, j] & new_left).tolist()
                new_left[more] = False
                links += [(k, j) for k in [i, *more]]
                reached += more
    names = [block.field("node").to_pylist() for block in (left, right)]
    return [{"a": names[0][i], "b": names[1][j]} for i, j in links]


def links_of_blocks(members: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Links of the texts ``outside`` their leader's component to any text of the same bucket.

    Buckets are cut into blocks of about ``BLOCK_BYTES``; two blocks are compared at a time, so
    neither a whole bucket nor its pairs are ever in one place.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for left, right in zip(*batch.columns) for x in similar_across(left.values, right.values, similarity)]
            yield pa.RecordBatch.from_pylist(links, pa.schema({"a": pa.binary(), "b": pa.binary()}))

    searched = members.join(members.filter("outside").select("band").distinct(), "band", "left_semi").join(units, "node")
    blocks = searched.select("band", "outside", F.struct("node", "component", "units").alias("text"), F.octet_length("units").alias("bytes"))
    amount = members.join(units.select("node", F.octet_length("units").alias("bytes")), "node").groupBy("band").agg(
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("n_blocks"))
    blocks = (blocks.join(amount, "band").groupBy("band", "outside", F.pmod(F.xxhash64("text.node"), F.greatest("n_blocks", F.lit(1))).alias("block"))
              .agg(F.collect_list("text").alias("texts")))
    left = blocks.filter("outside").select("band", F.col("texts").alias("left"))
    right = blocks.select("band", F.col("texts").alias("right"))
    return left.join(right, "band").select("left", "right").mapInArrow(compare, "a binary, b binary")


def similar_texts(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node, component`` for every text (by MD5) that is similar to another text."""
    bands = materialize(spark, docs.select("text").mapInArrow(text_bands, "node binary, band bigint").distinct(), "text_bands")
    # A pair of similar texts shares several bands: buckets of the same texts count once.
    members_key = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"key{i}") for i in range(2)]
    shared = (bands.groupBy("band").agg(F.count("*").alias("company"), *members_key).filter("company > 1")
              .groupBy("company", "key0", "key1").agg(F.min("band").alias("band")).select("band", "company"))
    members = materialize(spark, bands.join(shared, "band"), "band_members")
    popular = members.groupBy("node").agg(F.sum("company").alias("company"))
    members = materialize(spark, members.drop("company").join(popular, "node"), "band_members")
    units = materialize(spark, packed_units(spark, docs, popular.select("node")), "text_units")

    leaders = materialize(spark, members.groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("leader")), "leaders")
    pairs = (members.join(leaders, "band").filter("node <> leader")
             .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    likeness = F.arrow_udf(overlap, "double")(F.col("left"), F.col("right"))
    compared = (pairs.join(units.select(F.col("node").alias("a"), F.col("units").alias("left")), "a")
                .join(units.select(F.col("node").alias("b"), F.col("units").alias("right")), "b"))
    links = materialize(spark, compared.filter(likeness >= similarity).select("a", "b"), "similar_pairs")
    components = materialize(spark, popular.select("node").join(connected_components(spark, links), "node", "left")
                             .select("node", F.coalesce("component", "node").alias("component")), "components")

    of_leader = leaders.join(components, F.col("leader") == F.col("node")).select("band", F.col("component").alias("of"))
    placed = materialize(spark, members.join(components, "node").join(of_leader, "band")
                         .select("band", "node", "component", (F.col("component") != F.col("of")).alias("outside")), "band_members")
    rest = links_of_blocks(placed, units, similarity)
    return connected_components(spark, materialize(spark, links.unionAll(rest), "similar_pairs"))


def text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def classified(spark: SparkSession, docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``node`` (digest of the text) and ``class`` (least node) of every row of ``docs``."""
    components = similar_texts(spark, docs, similarity)
    rows = docs.select("doc_id", text_key().alias("node"))
    return materialize(spark, rows.join(components, "node", "left")
                       .select("doc_id", "node", F.coalesce("component", "node").alias("class")), "duplicate_classes")


def duplicate_classes(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the least ``doc_id`` of its class, for every row of ``docs``."""
    classes = classified(spark, docs, similarity)
    least = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return classes.join(least, "class").select("doc_id", "class_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each class: the one with the least ``doc_id``."""
    first = classified(spark, docs, similarity).groupBy("class").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.struct("doc_id", text_key().alias("node")).alias("first"))
    return keyed.join(first, keyed["first"].eqNullSafe(first["first"]), "left_semi").dropDuplicates(["first"]).select("doc.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return duplicate_classes(spark, spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
