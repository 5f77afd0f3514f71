"""Removal of passages that repeat an earlier one word for word.

The first occurrence of every run of ``WINDOW`` words stays, in the order of ``doc_id`` and
position; words of later occurrences go. Fixed-block anchors find the candidates. Any window
of 20 words holds a whole block of 10 words of its document, so:

1. The non-overlapping blocks of all texts are indexed in a Bloom filter.
2. Every rolling run of 10 words that the index may hold goes to a second filter, which
   keeps those that occur more than once: the anchors.
3. Around each anchor, the windows that contain it are compared exactly. Overlapping repeated
   windows add up to maximal repeated passages.

Only hashes move between machines for this. Each slice of text sends the first occurrence of
a window only, so a passage in a third of all documents costs one row per slice.

Words keep their case and punctuation. Null texts have no words. Texts at the same place of rows
that share a ``doc_id`` don't count as earlier than each other. A null ``doc_id`` comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.bloom import SEGMENTS, by_segment, seen_filter
from prodlytics.llm.words import U64, Texts, slices, window_hashes
from prodlytics.sources.tables import table_path

WINDOW = 20
BLOCK = WINDOW // 2
FILTER_MEGABYTES = (16, 256)  # least and most
TEXT_PER_MEGABYTE = 60_000_000  # bytes of text, about ten million words, that fill a megabyte of filter well
NO_ID = np.iinfo(np.int64).min
PLACES = "segment bigint, docs binary, starts binary, hashes binary"


def blocks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``BLOCK`` words, and which of them lie within one text."""
    hashes = window_hashes(texts.word_hashes(), BLOCK)
    return hashes, texts.words_left[:len(hashes)] >= BLOCK


def block_index(docs: DataFrame) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                texts = Texts(batch.column(0).slice(a, b - a))
                hashes, whole = blocks(texts)
                place = np.arange(len(hashes)) - np.repeat(texts.first[:-1], texts.n_words)[:len(hashes)]
                yield by_segment(np.unique(hashes[whole & (place % BLOCK == 0)]))

    return docs.select("text").mapInArrow(index, "segment bigint, hashes binary")


def block_hits(docs: DataFrame, index) -> DataFrame:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                hashes, whole = blocks(Texts(batch.column(0).slice(a, b - a)))
                hashes = np.sort(hashes[whole])
                hashes = hashes[index.value.test(hashes)]
                third = np.zeros(len(hashes), bool)  # two of a kind tell that it repeats
                third[2:] = hashes[2:] == hashes[:-2]
                yield by_segment(hashes[~third])

    return docs.select("text").mapInArrow(probe, "segment bigint, hashes binary")


def first_places(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the earliest place of each hash, and of all later places."""
    order = np.lexsort((starts, docs, hashes))
    h, d, s = hashes[order], docs[order], starts[order]
    new = np.append(True, h[1:] != h[:-1])[:len(h)]
    leader = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    later = (d != d[leader]) | (s != s[leader])
    return order[new], order[later]


def places(segment: np.ndarray, docs: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    """One row per segment; without hashes the places are known to repeat earlier ones."""
    order = np.lexsort((starts, docs, segment))
    found, cuts = np.unique(segment[order], return_index=True)
    pack = lambda x: pa.array([p.tobytes() for p in np.split(x[order], cuts[1:])] if len(found) else [], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int64)), pack(docs), pack(starts),
         pa.nulls(len(found), pa.binary()) if hashes is None else pack(hashes)], ["segment", "docs", "starts", "hashes"])


def candidate_windows(docs: DataFrame, anchors) -> DataFrame:
    """Places of the windows around anchors: the first of each slice with its hash, later ones without."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column(0).cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)
            for a, b in slices(batch.column(1)):
                texts = Texts(batch.column(1).slice(a, b - a))
                hashes, whole = blocks(texts)
                anchored = np.zeros(len(hashes) + 1, np.int64)
                np.cumsum(whole & anchors.value.test(hashes), out=anchored[1:])
                windows = window_hashes(texts.word_hashes(), WINDOW)
                near = anchored[WINDOW - BLOCK + 1:][:len(windows)] > anchored[:len(windows)]
                at = np.flatnonzero(near & (texts.words_left[:len(windows)] >= WINDOW))
                text = texts.text_of_word[at]
                doc, start, windows = ids[a:b][text], (at - texts.first[text]).astype(np.int32), windows[at]
                first, later = first_places(windows, doc, start)
                yield places(windows[first] >> U64(56), doc[first], start[first], windows[first])
                yield places(doc[later] % SEGMENTS, doc[later], start[later], None)

    return docs.select("doc_id", "text").mapInArrow(search, PLACES)


def repeated_windows(candidates: DataFrame, at_once: int = 1_000_000) -> DataFrame:
    """Packed places of the windows whose words occur earlier, in segments of ``doc_id``.

    Each task holds the earliest place of the hashes in its segments, and ``at_once`` more.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.zeros(0, k) for k in (U64, np.int64, np.int32)]
        waiting: list[tuple[np.ndarray, ...]] = []
        n = 0

        def merge() -> pa.RecordBatch:
            nonlocal known, waiting, n
            known = [np.concatenate([k, *(w[i] for w in waiting)]) for i, k in enumerate(known)]
            first, later = first_places(*known)
            docs, starts = known[1][later], known[2][later]
            known, waiting, n = [k[first] for k in known], [], 0
            return places(docs % SEGMENTS, docs, starts, None)

        for batch in batches:
            yield batch.filter(pc.is_null(batch.column(3)))  # known to repeat
            for docs, starts, hashes in zip(*batch.filter(pc.is_valid(batch.column(3))).columns[1:]):
                waiting.append(tuple(np.frombuffer(x.as_buffer(), k) for x, k in ((hashes, U64), (docs, np.int64), (starts, np.int32))))
                n += len(waiting[-1][0])
                if n >= max(at_once, len(known[0]) // 2):
                    yield merge()
        if waiting:
            yield merge()

    return candidates.repartition("segment").mapInArrow(settle, PLACES)


def by_document(repeats: DataFrame, at_once: int = 4_000_000) -> DataFrame:
    """``id`` and packed ``starts``; a document has one row for each ``at_once`` places of its task."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        n = 0

        def flush() -> pa.RecordBatch:
            nonlocal waiting, n
            docs, starts = (np.concatenate(x) for x in zip(*waiting))
            order = np.argsort(docs, kind="stable")
            found, cuts = np.unique(docs[order], return_index=True)
            packed = [p.tobytes() for p in np.split(starts[order], cuts[1:])] if len(found) else []
            waiting, n = [], 0
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(packed, pa.binary())], ["id", "starts"])

        for batch in batches:
            for docs, starts in zip(*batch.columns[1:3]):
                waiting.append((np.frombuffer(docs.as_buffer(), np.int64), np.frombuffer(starts.as_buffer(), np.int32)))
                n += len(waiting[-1][0])
                if n >= at_once:
                    yield flush()
        if waiting:
            yield flush()

    return repeats.repartition("segment").mapInArrow(gather, "id bigint, starts binary")


def keep_first(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Each text without the words of its repeated windows."""
    kept, total, removed = [], [], []
    for text, found in zip(texts, repeats):
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        total.append(len(words))
        if found.is_valid:
            gone = np.zeros(len(words) + 1, np.int64)
            starts = np.concatenate([np.frombuffer(s.as_buffer(), np.int32) for s in found.values])
            starts = starts[starts + WINDOW <= len(words)]  # rows that share an id may differ in length
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + WINDOW, -1)
            gone = np.cumsum(gone[:-1]) > 0
            words = [w for w, g in zip(words, gone.tolist()) if not g]
        kept.append(b" ".join(words).decode("utf-8", "replace"))
        removed.append(total[-1] - len(words))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                      ["text", "n_words", "n_removed"])


def filter_size(text_bytes: int) -> int:
    """Megabytes, a power of two, of a filter for that much text."""
    least, most = FILTER_MEGABYTES
    return min(max(1 << (text_bytes // TEXT_PER_MEGABYTE).bit_length(), least), most)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, filter_megabytes: int | None = None) -> DataFrame:
    """``doc``, a struct of the columns of ``docs``, and ``kept``: ``text``, ``n_words``, ``n_removed``.

    ``doc_id`` must be an integer. The filters grow with the text unless ``filter_megabytes``
    is given; when they fill up, more windows are compared and the result stays the same.
    """
    if filter_megabytes is None:
        filter_megabytes = filter_size(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    index = spark.sparkContext.broadcast(seen_filter(block_index(docs), False, filter_megabytes))  # of fixed size
    anchors = spark.sparkContext.broadcast(seen_filter(block_hits(docs, index), True, filter_megabytes))
    index.unpersist()
    repeats = (by_document(repeated_windows(candidate_windows(docs, anchors)))
               .groupBy(F.when(F.col("id") != NO_ID, F.col("id")).alias("id")).agg(F.collect_list("starts").alias("repeats")))
    remaining = F.arrow_udf(keep_first, "struct<text:string,n_words:bigint,n_removed:bigint>")
    return (docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
            .join(repeats, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc", remaining(F.col("doc.text"), F.col("repeats")).alias("kept")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_passages(spark, docs).select(
        "doc.doc_id", "kept.n_words", "kept.n_removed",
        F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
