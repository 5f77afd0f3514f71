"""Detection of benchmark passages in documents by greedy string tiling.

Words are compared in small letters and without punctuation. Windows of ``TILE`` words that a
document shares with a benchmark item are the seeds. Neighbouring seeds form matches; the
longest match is marked as a tile, the others are cut back to unmarked words, and so on until
no match of ``TILE`` words is left. The share of the item's words under tiles decides, so a
passage is found even if its parts were moved around.

The benchmark is searched in blocks of bounded size, each in one pass over the text and
without a shuffle. Null and empty texts match nothing, nor do items with fewer than ``TILE``
words. Repeated items are reported each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.words import PLAIN, Texts, slices, window_hashes
from prodlytics.sources.tables import table_path

TILE = 5
COVERAGE = 0.6
BLOCK_BYTES = 64 << 20
LEAKS = "array<struct<item_id:bigint,coverage:double,tiles:int>>"


def tile(item_at: np.ndarray, text_at: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Tiles (item position, text position, length) from the positions of shared windows."""
    order = np.lexsort((item_at, text_at - item_at))
    i, d = item_at[order], (text_at - item_at)[order]
    cut = np.flatnonzero(np.append(True, (np.diff(d) != 0) | (np.diff(i) != 1)))
    start, shift = i[cut], d[cut]
    end = start + np.diff(np.append(cut, len(i))) + width - 1
    out = []
    while len(start):
        best = np.lexsort((start + shift, start, start - end))[0]
        a, b, s = int(start[best]), int(end[best]), int(shift[best])
        out.append((a, a + s, b - a))
        # Marked words, as positions in the item: of the item itself, and of the text along each match.
        for low, high in ((np.full(len(start), a), np.full(len(start), b)), (a + s - shift, b + s - shift)):
            right = (start < high) & (high < end) & (low > start)  # the mark lies inside: two parts stay
            start, end, shift, low, high = (np.append(x, x[right]) for x in (start, end, shift, low, high))
            if n := int(right.sum()):
                start[-n:] = high[-n:]
                low[-n:] = high[-n:] = end[-n:]
            start, end = (np.where((low <= start) & (high > start), np.minimum(high, end), start),
                          np.where((low > start) & (low < end), low, end))
        left = end - start >= width
        start, end, shift = start[left], end[left], shift[left]
    return out


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to its ``high``, and the index of the range that each is from."""
    sizes = high - low
    which = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes), which


class Benchmark:
    """The windows of a block of benchmark items.

    Windows that many items share, such as those of a common instruction, don't make an item a candidate
    as long as all of them together cover too little of it: a text that holds enough of the item must hold
    another of its windows too. Candidates are then compared by all windows, so no leak is lost.
    """

    def __init__(self, item_ids: list, texts: pa.Array):
        words = Texts(texts, PLAIN)
        hashes = window_hashes(words.word_hashes(), TILE)
        at = np.flatnonzero(words.words_left >= TILE)
        self.item_ids, self.sizes = item_ids, words.n_words
        items = words.text_of_word[at]
        self.begin = np.searchsorted(items, np.arange(len(words) + 1))
        self.seeds, self.seed_of = np.unique(hashes[at], return_inverse=True)
        held = np.unique(np.stack([self.seed_of, items]), axis=1)  # each seed of each item once
        n_items = np.bincount(held[0], minlength=len(self.seeds))
        common = np.full(len(words), np.iinfo(np.int64).max)  # seeds in more items than this are left out
        for most in 2 ** np.arange(int(n_items.max(initial=1)).bit_length())[::-1]:
            covered = np.zeros(len(words.starts), bool)
            for k in range(TILE):
                covered[at[n_items[self.seed_of] > most] + k] = True
            low = np.bincount(words.text_of_word[covered], minlength=len(words)) < COVERAGE * self.sizes
            common[low] = most
        telling = held[:, n_items[held[0]] <= common[held[1]]]
        self.candidates = telling[1]
        self.first = np.searchsorted(telling[0], np.arange(len(self.seeds) + 1))

    def leaks(self, texts: Texts) -> list[list[dict]]:
        out = [[] for _ in range(len(texts))]
        hashes = window_hashes(texts.word_hashes(), TILE)
        if not len(hashes) or not len(self.seeds):
            return out
        near = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        hits = np.flatnonzero((self.seeds[near] == hashes) & (texts.words_left[:len(hashes)] >= TILE))
        found, cuts = np.unique(texts.text_of_word[hits], return_index=True)
        for text, places in zip(found.tolist(), np.split(hits, cuts[1:])):
            places = places[np.argsort(near[places], kind="stable")]
            seeds = near[places]
            once = np.unique(seeds)
            candidates = np.unique(self.candidates[ranges(self.first[once], self.first[once + 1])[0]])
            for item in candidates.tolist():
                own = self.seed_of[self.begin[item]:self.begin[item + 1]]
                low, high = np.searchsorted(seeds, own), np.searchsorted(seeds, own, "right")
                if np.count_nonzero(high > low) * TILE < COVERAGE * self.sizes[item]:
                    continue  # each window covers at most TILE words
                at, item_at = ranges(low, high)
                tiles = tile(item_at, places[at], TILE)
                coverage = sum(length for _, _, length in tiles) / int(self.sizes[item])
                if coverage >= COVERAGE:
                    out[text].append({"item_id": self.item_ids[item], "coverage": coverage, "tiles": len(tiles)})
        return out


def block_finder(spark: SparkSession, block: pa.Table) -> Callable[[Column], Column]:
    known = spark.sparkContext.broadcast((block["item_id"].to_pylist(), block["text"].combine_chunks()))
    kind = pa.list_(pa.struct({"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.int32()}))

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = Benchmark(*known.value)  # once per task
        for column in columns:
            yield pa.array([x for a, b in slices(column) for x in items.leaks(Texts(column.slice(a, b - a), PLAIN))], kind)

    return F.arrow_udf(find, LEAKS)


def leak_finder(spark: SparkSession, benchmark: DataFrame) -> Callable[[Column], Column]:
    """A column function: the items of ``benchmark`` (``item_id, text``) whose words a text covers."""
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = total // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    finders = [block_finder(spark, items.filter(part == i).orderBy("item_id").toArrow()) for i in range(n_blocks)]
    return lambda text: F.concat(*(f(text) for f in finders))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item it holds, with the covered share of the item's words."""
    find = leak_finder(spark, spark.read.parquet(table_path(data_dir, "benchmark")))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", F.explode(find(F.col("text"))).alias("leak")).select("doc_id", "leak.*")
