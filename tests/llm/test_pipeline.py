"""Every stage of the corpus pipeline on small documents made up for the test, and all of them together."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, node int"  # with names that stages use themselves
LINE = "Subscribe to our weekly newsletter today"
PASSAGE = " ".join(f"question{i}" for i in range(40))
LONG = " ".join(f"plain{i}" for i in range(150))


def row(i, text):
    return i, text, "en", "web", None if text is None else len(text), "k", 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled texts of which every fourth is toxic, and a few documents for the other stages."""
    path = str(tmp_path_factory.mktemp("tables"))
    words = ["river", "garden", "window", "music", "bread", "paper"]
    labelled = [row(i, f"{'awful insult' if i % 4 == 0 else 'kind greeting'} " + " ".join(f"{w}{i * 7 % (11 + k)}x{i}" for k, w in enumerate(words)))
                for i in range(1200)]
    others = [row(5000, f"first text\n{LINE}"), row(5001, f"second text\n {LINE.upper()} "), row(5002, f"third text\n{LINE}"),
              row(5003, LONG), row(5004, LONG.replace("plain70 ", "other ")), row(5005, LONG), row(5006, f"see here {PASSAGE} indeed"),
              row(5007, None), row(5008, ""), row(5009, "x" * 50_000)]
    spark.createDataFrame(labelled + others, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(1200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, folder, condition="doc_id >= 5000"):
    return spark.read.parquet(f"{folder}/documents.parquet").where(condition)


def kept_by(stage, spark, docs, folder):
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert found.columns == docs.columns or stage == "tokens"
    return {r["doc_id"]: r for r in found.collect()}


def test_toxic_documents_go(spark, folder):
    docs = documents(spark, folder, "true")
    assert set(kept_by("toxicity", spark, docs, folder)) == {r["doc_id"] for r in docs.collect()} - set(range(0, 1200, 4))


def test_repeated_lines_stay_in_the_last_document_only(spark, folder):
    kept = kept_by("line dedup", spark, documents(spark, folder), folder)
    assert [kept[i]["text"] for i in (5000, 5001, 5002)] == ["first text", "second text", f"third text\n{LINE}"]
    assert kept[5000]["n_chars"] == 10 and kept[5003]["text"] == LONG and len(kept) == 10


def test_one_of_each_group_of_copies_stays(spark, folder):
    kept = kept_by("near-duplicates", spark, documents(spark, folder), folder)
    assert set(kept) == {5000, 5001, 5002, 5003, 5006, 5007, 5009}  # null and empty texts are copies


def test_documents_with_benchmark_passages_go(spark, folder):
    assert set(range(5000, 5010)) - set(kept_by("benchmark leaks", spark, documents(spark, folder), folder)) == {5006}


def test_tokens_equal_the_tokenizers_library(spark, folder):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in documents(spark, folder).collect()}
    found = kept_by("tokens", spark, documents(spark, folder), folder)
    assert {i: np.frombuffer(r["ids"], "<u4").tolist() for i, r in found.items()} == {i: known.encode(t).ids for i, t in texts.items()}
    assert {i: r["decoded"] for i, r in found.items()} == texts and found[5008]["n_tokens"] == 0


def test_stages_take_an_empty_table(spark, folder):
    nothing = documents(spark, folder, "false")
    assert all(kept_by(name, spark, nothing, folder) == {} for name, _ in corpus_pipeline.STAGES)


def test_all_stages_together(spark, folder):
    found = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {i for i in range(1200) if i % 4} | {5000, 5001, 5002, 5003, 5007, 5009}
    assert found[5001] == "second text" and found[5003] == LONG
