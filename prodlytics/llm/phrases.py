"""Phrases of two to four words that occur together more often than their parts suggest.

Phrases are counted with weighted acyclic automata. A state stands for the beginning of a
phrase, its arcs for the next word, and each accepted phrase has its count as weight. Every task
builds automata from its sorted phrases, where a phrase only adds the states that it does not
share with the one before. They are cut by prefix range, and the automata of one range are
united by summing weights. The counts of the parts of a phrase are looked up by joins.

A phrase is never more frequent than a part of it. So words are counted first, then pairs of
frequent words, then runs of frequent pairs, which leaves little to shuffle for long phrases.
Which words and pairs are frequent is asked from Bloom filters; what they let through by mistake
is too rare and goes with the final counts. So all counts are exact.

A-Z are lower-cased, and the characters ``.,;:!?`` and line breaks end a phrase. Languages are
counted apart; a null language is ``und``. Null, empty and separator-only texts have no words, and
repeated rows count each time. Within the automata a word is a 64-bit hash that includes its
language.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.llm.bloom import BloomFilter, by_segment, seen_filter
from prodlytics.llm.words import BASE, U64, Texts, mix, slices
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import table_path

BREAKS = b".,;:!?\n\x0b\x0c\r"
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[list(BREAKS)] = 10

LONGEST = 4
LEAST = 30  # occurrences
COVERED = 80  # percent of a phrase's occurrences within a longer one that make it superfluous
KEPT = 2000  # of each language
BUFFERED = 1 << 20  # phrases that a task sorts at a time
WORDS_PER_RANGE = 1 << 19
MOST_FILTER_MEGABYTES = 64


@lru_cache(maxsize=1024)
def language_salt(lang: str) -> int:
    return int.from_bytes(md5(lang.encode()).digest()[:8], "little")


class Phrased(Texts):
    """Texts with a symbol for each word and where phrases end."""

    def __init__(self, column: pa.Array, langs: pa.Array):
        super().__init__(column, FOLDED)
        salts = np.array([language_salt(x) for x in langs.to_pylist()], U64)
        self.symbols = np.maximum(mix(self.word_hashes() ^ np.repeat(salts, self.n_words)), U64(1))
        breaks = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(self.data == 10, out=breaks[1:])
        # Whether the next word continues the phrase.
        self.goes_on = (breaks[self.starts[1:]] == breaks[self.ends[:-1]]) & (self.words_left[:-1] > 1)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * U64(BASE) + right)


def changes(rows: np.ndarray) -> np.ndarray:
    """For each column of sorted rows, where the row differs from the one before up to this column."""
    differs = np.ones(rows.shape, bool)
    differs[1:] = rows[1:] != rows[:-1]
    return np.logical_or.accumulate(differs, axis=1)


def summed(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct rows and the sums of their weights."""
    order = np.lexsort(rows.T[::-1])
    rows, weights = rows[order], weights[order]
    first = np.flatnonzero(changes(rows)[:, -1]) if len(rows) else np.zeros(0, np.int64)
    return rows[first], np.add.reduceat(weights, first) if len(first) else weights


def pack_automaton(rows: np.ndarray, weights: np.ndarray) -> bytes:
    """Level by level, the word on each arc and how many arcs follow it; then the weights."""
    new = changes(rows)
    parts = [np.array(new.sum(0), np.int64), weights.astype(np.int64)]
    for i in range(rows.shape[1]):
        states = np.flatnonzero(new[:, i])
        parts.append(rows[states, i])
        if i + 1 < rows.shape[1]:
            parts.append(np.add.reduceat(new[:, i + 1].astype(np.int64), states))
    return zlib.compress(b"".join(p.tobytes() for p in parts), 1)


def unpack_automaton(packed: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted rows and weights that an automaton was built from."""
    data = np.frombuffer(zlib.decompress(packed), np.int64)
    sizes = data[:width]
    weights, at, rows = data[width:width + sizes[-1]], width + sizes[-1], np.zeros((1, 0), U64)
    following = sizes[:1]
    for i, n in enumerate(sizes):
        rows = np.column_stack([np.repeat(rows, following, axis=0), data[at:at + n].view(U64)])
        at += n
        if i + 1 < width:
            following = data[at:at + n]
            at += n
    return rows, weights


def count_words(docs: DataFrame, least: int) -> DataFrame:
    """``lang, word, symbol, n`` of the frequent words; the row with a null ``word`` counts all of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, langs = batch.columns
            for a, b in slices(text):
                part = langs.slice(a, b - a)
                t = Phrased(text.slice(a, b - a), part)
                symbols, first, n = np.unique(t.symbols, return_index=True, return_counts=True)
                data = t.data.tobytes()
                words = [data[s:e] for s, e in zip(t.starts[first].tolist(), t.ends[first].tolist())]
                total = pa.table({"lang": part, "n": t.n_words}).group_by("lang").aggregate([("n", "sum")])
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([part.take(pa.array(t.text_of_word[first])), total["lang"].combine_chunks()]),
                    pa.array(words + [None] * len(total), pa.binary()).cast(pa.string()),
                    pa.array(np.append(symbols.view(np.int64), np.zeros(len(total), np.int64))),
                    pa.concat_arrays([pa.array(n, pa.int64()), total["n_sum"].combine_chunks().cast(pa.int64())])],
                    ["lang", "word", "symbol", "n"])

    counted = docs.mapInArrow(count, "lang string, word string, symbol bigint, n bigint")
    return counted.groupBy("lang", "word", "symbol").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | F.col("word").isNull())


def frequent_filter(phrases: DataFrame) -> BloomFilter:
    """A filter of the words or pairs in ``words``, sized for their number."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0)
            rows = words.flatten().to_numpy().view(U64).reshape(len(words), -1)
            yield by_segment(rows[:, 0] if rows.shape[1] == 1 else pair_keys(*rows.T))

    megabytes = phrases.count() * 2 / (1 << 20)  # 16 bits each
    size = min(1 << max(math.ceil(math.log2(max(megabytes, 1))), 0), MOST_FILTER_MEGABYTES)
    return seen_filter(phrases.select("words").mapInArrow(hashes, "segment bigint, hashes binary"), False, size)


def frequent_pairs(t: Phrased, frequent: BloomFilter) -> np.ndarray:
    """Rows of two symbols: neighbours that are both frequent words."""
    known = frequent.test(t.symbols)
    at = np.flatnonzero(t.goes_on & known[:-1] & known[1:])
    return np.column_stack([t.symbols[at], t.symbols[at + 1]])


def frequent_runs(t: Phrased, frequent: BloomFilter) -> np.ndarray:
    """Rows of three or four symbols (else 0 at the end) whose neighbours are all frequent pairs."""
    s = np.append(t.symbols, np.zeros(LONGEST, U64))
    known = np.zeros(len(s), bool)
    maybe = np.flatnonzero(t.goes_on)
    known[maybe] = frequent.test(pair_keys(s[maybe], s[maybe + 1]))
    at = np.flatnonzero(known[:-1] & known[1:])
    return np.column_stack([s[at], s[at + 1], s[at + 2], np.where(known[at + 2], s[at + 3], U64(0))])


def count_phrases(spark: SparkSession, docs: DataFrame, find: Callable[[Phrased, BloomFilter], np.ndarray], frequent: BloomFilter,
                  width: int, shortest: int, least: int, ranges: int) -> DataFrame:
    """``words, n``: phrases of ``shortest`` to ``width`` symbols with at least ``least`` occurrences.

    ``find`` gives the phrases of some texts as rows of ``width`` symbols.
    """
    shared = spark.sparkContext.broadcast(frequent)  # of MOST_FILTER_MEGABYTES at most

    def automata(rows: list[np.ndarray]) -> pa.RecordBatch:
        rows, weights = summed(np.vstack(rows), np.ones(sum(map(len, rows)), np.int64))
        # A range holds the phrases of some first words and, as one word can be very common, of some second ones.
        place = (mix(rows[:, 0] + (rows[:, 1] >> U64(58))) >> U64(20)) % U64(ranges)
        order = np.argsort(place, kind="stable")
        found, starts = np.unique(place[order], return_index=True)
        packed = [pack_automaton(rows[part], weights[part]) for part in np.split(order, starts[1:])] if len(rows) else []
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(packed, pa.binary())], ["range", "automaton"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            text, langs = batch.columns
            for a, b in slices(text):
                rows.append(find(Phrased(text.slice(a, b - a), langs.slice(a, b - a)), shared.value))
                held += len(rows[-1])
                if held >= BUFFERED:
                    yield automata(rows)
                    rows, held = [], 0
        if held:
            yield automata(rows)

    def unite(table: pa.Table) -> pa.Table:
        parts = [unpack_automaton(x, width) for x in table["automaton"].to_pylist()]
        rows, weights = summed(np.vstack([r for r, _ in parts]), np.concatenate([w for _, w in parts]))
        new, symbols, lengths, counts = changes(rows), [], [], []
        for length in range(shortest, width + 1):
            first = np.flatnonzero(new[:, length - 1])
            n = np.add.reduceat(weights, first)
            kept = (n >= least) & (rows[first, length - 1] != 0)
            symbols.append(rows[first[kept], :length].ravel())
            lengths.append(np.full(kept.sum(), length))
            counts.append(n[kept])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
        words = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(symbols).view(np.int64)))
        return pa.table({"words": words, "n": np.concatenate(counts)})

    return (docs.mapInArrow(build, "range bigint, automaton binary").groupBy("range")
            .applyInArrow(unite, "words array<bigint>, n bigint"))


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """``words, a, l, r, score`` of every phrase of two or more words, at its lowest-scoring cut.

    The score is twice the share of a phrase among the occurrences of its two parts, in millionths
    and rounded down.
    """
    cuts = phrases.filter("size(words) > 1").select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    parts = cuts.select("*", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, size(words))").alias("right"))
    known = (parts.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
             .join(phrases.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)")
    return (known.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("words", "a", "cut.l", "cut.r", "cut.score"))


def covered_phrases(phrases: DataFrame) -> DataFrame:
    """``words, longer``: phrases within longer ones, with the count of the most frequent of these."""
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> "
                   "transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")
    return (phrases.filter("size(words) > 2").select(F.explode(inner).alias("words"), "n")
            .groupBy("words").agg(F.max("n").alias("longer")))


def collocations(spark: SparkSession, docs: DataFrame, least: int = LEAST, kept: int = KEPT) -> DataFrame:
    """The first ``kept`` phrases of each language by score, from ``text`` and ``lang`` of ``docs``."""
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    vocabulary = materialize(spark, count_words(docs, least), "frequent_words")
    totals = vocabulary.filter("word IS NULL").select("lang", F.col("n").alias("total"))
    vocabulary = vocabulary.filter("word IS NOT NULL")
    ranges = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // WORDS_PER_RANGE

    words = vocabulary.select(F.array("symbol").alias("words"), "n")
    pairs = materialize(spark, count_phrases(spark, docs, frequent_pairs, frequent_filter(words), 2, 2, least, ranges), "frequent_pairs")
    runs = materialize(spark, count_phrases(spark, docs, frequent_runs, frequent_filter(pairs), LONGEST, 3, least, ranges), "frequent_runs")
    phrases = words.unionByName(pairs).unionByName(runs)

    scored = scored_phrases(phrases).join(covered_phrases(phrases), "words", "left")
    scored = scored.filter(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a"))).drop("longer")
    spelled = (scored.select("*", F.posexplode("words").alias("position", "symbol")).join(vocabulary.select("symbol", "word", "lang"), "symbol")
               .groupBy("words", "a", "l", "r", "score", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("position", "word"))).alias("spelling")))  # LONGEST at most
    phrase = F.array_join("spelling.word", " ")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = spelled.withColumn("phrase", phrase).withColumn("rank", rank).filter(F.col("rank") <= kept)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark, spark.read.parquet(table_path(data_dir, "documents")))
