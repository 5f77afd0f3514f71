"""How corpus filters interact: what each one removes, in every order of applying them.

Five filters judge each whole text:

- A: fewer than 200 words;
- B: fewer than half of the words are distinct;
- C: more than 2 % of the characters are capitals A-Z;
- D: the text holds one of ``#$%&*|``;
- E: a document with a smaller ``doc_id`` has the same text.

A to D are judged from the text alone. E is an existential self-join: a left-semi join of the
documents whose text hash occurs more than once with the first document of each such text, on
hash, exact text and smaller id. The failures are put together by document, and only the counts
of each combination of failures go on; all orders are worked out from these.

Null texts count as empty. Rows without ``doc_id`` never fail E and never make another row
fail it. Rows that repeat a ``doc_id`` each count, but never fail E because of one another. Of
several labels of a document the highest counts. An empty table has no parts and so no rows.
"""

from __future__ import annotations

import json
from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import table_path

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
WORD_SEPARATORS = " \t\n\x0b\x0c\r"
GOOD, TOXIC = 1, 2


def text_failures(text: Column) -> Column:
    """The bits of the filters A to D that a text fails."""
    trimmed = F.btrim(text, F.lit(WORD_SEPARATORS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    n_capitals = F.octet_length(text) - F.octet_length(F.translate(text, ascii_uppercase, ""))
    fails = {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * n_capitals > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return sum((F.when(failed, BIT[name]).otherwise(0) for name, failed in fails.items()), F.lit(0))


def repeats_of_earlier(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, part, hash`` of the documents whose text a smaller ``doc_id`` has too.

    The hashes that repeat are counted first, so only texts that may be copies are compared. Both
    small tables are written before they are joined, which lets Spark split a text with very many copies.
    """
    hashes = docs.filter("doc_id IS NOT NULL").groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    copies = docs.join(materialize(spark, hashes.select("hash"), "repeated_hashes"), "hash", "left_semi")
    copies = materialize(spark, copies.select("doc_id", "part", "hash", "text"), "possible_copies")
    first = materialize(spark, copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")), "first_copies")
    same = (copies["hash"] == first["hash"]) & (copies["text"] == first["text"]) & (first["first_id"] < copies["doc_id"])
    return copies.join(first, same, "left_semi").select("doc_id", "part", "hash")


def failure_combinations(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, label, n``: documents by the filters that they fail and by their labels, as bits."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    own = texts.select("doc_id", "part", "hash", text_failures(F.col("text")).alias("bits"), F.lit(1).alias("rows"))
    repeated = repeats_of_earlier(spark, texts).distinct().select("*", F.lit(BIT["E"]).alias("bits"), F.lit(0).alias("rows"))
    failed = own.unionByName(repeated).groupBy("doc_id", "part", "hash").agg(F.bit_or("bits").alias("failed"), F.sum("rows").alias("n"))
    label = F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))
    known = labels.groupBy("doc_id").agg(label.alias("label"))
    return (failed.join(known, "doc_id", "left").groupBy("part", "failed", F.coalesce("label", F.lit(0)).alias("label"))
            .agg(F.sum("n").alias("n")))


def filter_orders() -> Column:
    """An array of ``filter_order, step, own, earlier``: the bits of each step's filter and of those before it."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": BIT[name], "earlier": sum(BIT[x] for x in order[:i])}
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")


def order_effects(combinations: DataFrame) -> DataFrame:
    """What every step of every order does within each part, from the counts of :func:`failure_combinations`."""
    by_part = combinations.groupBy("part").agg(F.collect_list(F.struct("failed", "label", "n")).alias("groups"))  # 128 at most
    rows = by_part.select("part", "groups", F.inline(filter_orders()))

    def total(chosen, weight=lambda g: F.lit(1)) -> Column:
        return F.aggregate("groups", F.lit(0).cast("long"), lambda s, g: s + F.when(chosen(g), g["n"] * weight(g)).otherwise(0))

    own, earlier = F.col("own"), F.col("earlier")
    fails = lambda g: g["failed"].bitwiseAND(own) != 0
    reaches = lambda g: g["failed"].bitwiseAND(earlier) == 0
    # In how many of the 120 orders a filter comes before the others that a document fails.
    times_first = lambda g: (F.lit(120) / F.bit_count(g["failed"])).cast("long")
    return rows.select(
        "part", "filter_order", "step",
        total(lambda g: g["failed"].bitwiseAND(own.bitwiseOR(earlier)) == 0).alias("kept"),
        total(lambda g: fails(g) & reaches(g)).alias("removed"),
        total(lambda g: fails(g) & ~reaches(g)).alias("redundant"),
        total(lambda g: g["failed"] == own).alias("unique_fails"),
        total(lambda g: fails(g) & reaches(g) & (g["label"].bitwiseAND(F.lit(GOOD)) != 0)).alias("good_lost"),
        total(lambda g: fails(g) & reaches(g) & (g["label"].bitwiseAND(F.lit(TOXIC)) != 0)).alias("toxic_lost"),
        total(fails, times_first).alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of the five filters on the documents of each source, in all 120 orders."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return order_effects(materialize(spark, failure_combinations(spark, docs, labels), "failure_combinations"))
