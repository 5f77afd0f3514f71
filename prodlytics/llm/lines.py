"""Removal of lines that repeat across documents.

Only lines that may repeat are moved between machines. A first pass sends 8-byte line
hashes to two Bloom filters, one for hashes seen once and one for hashes seen again. A second
pass looks every line up in the filter of repeated hashes; the suspects are grouped by a
128-bit digest, which settles how many documents hold a line and which one keeps it.

A line is compared without white space at its ends and with A-Z in small letters. Null and
empty texts are one empty line. Every row counts as a document; rows that share the largest
``doc_id`` all keep a line. A null ``doc_id`` counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.bloom import by_segment, seen_filter
from prodlytics.llm.words import SPACES, U64
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import table_path

FILTER_MEGABYTES = 8


def line_digest(line: bytes, least: int) -> bytes | None:
    """Digest of a line's comparison key; None if the key has fewer than ``least`` characters."""
    key = line.strip(SPACES).lower()  # bytes.lower changes A-Z only
    if len(key) < least or not key.isascii() and len(key.decode("utf-8", "replace")) < least:
        return None
    return blake2b(key, digest_size=16).digest()


def text_digests(text: pa.Scalar, least: int) -> set[bytes]:
    lines = (text.as_buffer().to_pybytes() if text.is_valid else b"").split(b"\n")
    return {d for line in lines if (d := line_digest(line, least))}


def head(digests: list[bytes]) -> np.ndarray:
    """The first 8 bytes of each digest as a number."""
    return np.frombuffer(b"".join(digests), U64)[::2]


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters held by ``min_docs`` documents or more.

    The document with the largest ``doc_id`` keeps them. Returns ``doc``, a struct of the
    columns of ``docs``, and ``kept``, a struct of the remaining ``text``, ``n_lines`` (before
    dropping) and ``n_dropped``.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield by_segment(head([d for text in batch.column(0) for d in text_digests(text, min_chars)]))

    blocks = docs.select("text").mapInArrow(hashes, "segment bigint, hashes binary")
    repeated = spark.sparkContext.broadcast(seen_filter(blocks, True, FILTER_MEGABYTES))  # of fixed size

    def find_suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, d) for i, text in enumerate(batch.column(1)) for d in text_digests(text, min_chars)]
            hit = np.flatnonzero(repeated.value.test(head([d for _, d in found])))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([found[i][0] for i in hit], pa.int64())),
                                              pa.array([found[i][1] for i in hit], pa.binary())], ["doc_id", "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    suspects = materialize(spark, docs.select("doc_id", "text").mapInArrow(find_suspects, f"doc_id {kind}, line binary"),
                           "suspected_lines")
    confirmed = suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= min_docs)
    dropped = (suspects.join(confirmed, "line").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))

    def remove(texts: pa.Array, lines: pa.Array) -> pa.Array:
        kept, total, gone = [], [], []
        for text, drop in zip(texts, lines):
            all_lines = (text.as_buffer().to_pybytes() if text.is_valid else b"").split(b"\n")
            left = all_lines
            if drop.is_valid:
                drop = set(drop.as_py())
                left = [line for line in all_lines if line_digest(line, min_chars) not in drop]
            kept.append(b"\n".join(left).decode("utf-8", "replace"))
            total.append(len(all_lines))
            gone.append(len(all_lines) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                                          ["text", "n_lines", "n_dropped"])

    remaining = F.arrow_udf(remove, "struct<text:string,n_lines:bigint,n_dropped:bigint>")
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    return (packed.join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
            .select("doc", remaining(F.col("doc.text"), F.col("lines")).alias("kept")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(spark, docs).select(
        "doc.doc_id", "kept.n_lines", "kept.n_dropped",
        F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
