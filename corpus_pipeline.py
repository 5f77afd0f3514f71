"""From raw documents to tokens: the stages that clean a training corpus.

Each stage takes the session, the documents that its predecessor kept and the folder of the
tables, and returns documents with the same columns; the last one returns tokens. Stages are
written to shared storage and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.bpe import encode_documents
from prodlytics.llm.leaks import leak_finder
from prodlytics.llm.lines import drop_repeated_lines
from prodlytics.llm.near_duplicates import drop_near_duplicates
from prodlytics.llm.toxicity import fit_classifier, labelled_texts, score_toxicity
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic by the threshold of their language."""
    scored = score_toxicity(spark, docs, fit_classifier(*labelled_texts(spark, sf_dir)))
    return scored.filter("score < threshold").select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that several documents share; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(spark, docs).select(F.col("doc").withField("text", F.col("kept.text")).alias("doc"))
    if "n_chars" in docs.columns:
        kept = kept.select(F.col("doc").withField("n_chars", F.char_length("doc.text").cast(docs.schema["n_chars"].dataType)).alias("doc"))
    return kept.select("doc.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = leak_finder(spark, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.filter(F.size(leaks(F.col("text"))) == 0)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document and the text that they decode to."""
    tokens = encode_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
