"""Quality rules applied as a short-circuit cascade.

Every rule rejects texts whose measure lies outside a range. A sample of the corpus shows
what each rule costs and how much it rejects; the rules then run by rejections per second,
and each one only sees the texts that all rules before it let pass. The order changes the
time taken, never the verdict.

Null and empty texts have no words; measures of an empty text are 0. Rows are judged one by
one, so repeated rows get the same verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.words import IS_CONTINUATION, IS_SPACE, U64, Texts, by_slice, byte_set, mix, slices, window_hashes
from prodlytics.sources.tables import table_path

IS_SYMBOL = byte_set(b"#*$%&|<>")
IS_CAPITAL = byte_set(bytes(range(65, 91)))
IS_SMALL = byte_set(bytes(range(97, 123)))
IS_DIGIT = byte_set(b"0123456789")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def word_chars(texts: Texts) -> np.ndarray:
    return texts.count_bytes(~(IS_SPACE | IS_CONTINUATION)[texts.data])


def n_symbols(texts: Texts) -> np.ndarray:
    return texts.count_bytes(IS_SYMBOL[texts.data])


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values in the same text."""
    return mix(hashes + text.astype(U64) * U64(0xD6E8FEB86659FD93))


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    cuts = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.offsets[:-1], cuts + 1)
    starts = starts[starts < len(texts.data)]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(np.append(cuts, len(texts.data))[np.searchsorted(cuts, starts)], texts.offsets[text + 1])
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    text = text[worded]
    _, first = np.unique(_within(texts.hash_ranges(starts[worded], ends[worded]), text), return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def n_repeat_words(texts: Texts, width: int = 3) -> np.ndarray:
    """Words inside a window of ``width`` words that occurs more than once in the text."""
    text = texts.text_of_word
    starts = np.flatnonzero(texts.words_left >= width)
    if not len(starts):
        return np.zeros(len(texts), np.int64)
    keys = _within(window_hashes(texts.word_hashes(), width)[starts], text[starts])
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(text), bool)
    for i in range(width):
        covered[starts[repeated] + i] = True
    return np.bincount(text[covered], minlength=len(texts))


class Rule(NamedTuple):
    """Reject texts whose ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: Callable[[Texts], np.ndarray]
    low: float = -np.inf
    high: float = np.inf

    def passes(self, texts: Texts) -> np.ndarray:
        value = self.measure(texts)
        return (value >= self.low) & (value <= self.high)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


RULES = (
    Rule("symbols per word", lambda t: _share(n_symbols(t), t.n_words), high=0.1),
    Rule("capitals among Latin letters",
         lambda t: _share(t.count_bytes(IS_CAPITAL[t.data]), t.count_bytes((IS_CAPITAL | IS_SMALL)[t.data])), high=0.4),
    Rule("digits among word characters", lambda t: _share(t.count_bytes(IS_DIGIT[t.data]), word_chars(t)), high=0.3),
    Rule("mean word length", lambda t: _share(word_chars(t), t.n_words), low=2, high=20),
    Rule("repeated lines", lambda t: _share(n_dup_lines(t), t.count_bytes(t.data == 10) + 1), high=0.5),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, fraction: float = 0.01) -> list[Rule]:
    """The rules by rejections per second on a sample of ``docs``; as given if it is empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                texts = Texts(batch.column(0).slice(a, b - a))
                texts.word_hashes()  # shared by the rules, so no rule pays for it
                rows = []
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int((~rule.passes(texts)).sum())
                    rows.append((i, rejected, time.perf_counter() - began))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["rule", "rejected", "seconds"])

    found = (docs.select("text").sample(fraction, seed=7)
             .mapInArrow(measure, "rule bigint, rejected bigint, seconds double")
             .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect())
    gain = {r["rule"]: r["gain"] or 0.0 for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i))]


def passes_all(rules: Sequence[Rule]) -> Callable[[Column], Column]:
    """A column function: whether a text passes every rule, tried in the given order. Null: false."""
    def judge(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column), bool)
        for a, b in slices(column):
            part = column.slice(a, b - a)
            left = np.flatnonzero(part.is_valid().to_numpy(zero_copy_only=False))
            texts = Texts(part.take(pa.array(left)))
            for rule in rules:
                passed = rule.passes(texts)
                if not passed.all():
                    left = left[passed]
                    texts = Texts(part.take(pa.array(left)))
                if not len(left):
                    break
            out[a + left] = True
        return pa.array(out)

    def verdict(column: pa.Array) -> pa.Array:
        return judge(column)

    return F.arrow_udf(verdict, "boolean")


def text_measures(column: pa.Array) -> pa.Array:
    kind = pa.struct([(name, pa.int64()) for name in MEASURES])

    def measure(texts: Texts) -> pa.Array:
        values = (texts.n_words, word_chars(texts), n_symbols(texts), n_dup_lines(texts), n_repeat_words(texts))
        return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in values], list(MEASURES))

    return by_slice(column, measure, kind)


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50,
                    max_repeated_percent: int = 50) -> DataFrame:
    """Measures and verdict per row of ``docs``.

    Texts that are too short or consist mostly of repeated phrases fail at once; the others
    are kept if they pass the cascade.
    """
    measures = F.arrow_udf(text_measures, "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">")
    failed = ((F.col("m.n_words") < min_words)
              | (100 * F.col("m.n_repeat_words") > max_repeated_percent * F.col("m.n_words")))
    verdict = passes_all(order_rules(docs, rules))
    return (docs.select("doc_id", "text", measures(F.col("text")).alias("m"))
            .select("doc_id", "m.*", failed.alias("base_failed"),
                    verdict(F.when(~failed, F.coalesce("text", F.lit("")))).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document."""
    return judge_documents(spark.read.parquet(table_path(data_dir, "documents")))
