"""Corpus operators on small made-up texts, against plain Python versions of the same rules."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodlytics.llm import bloom, bpe, language, leaks, licenses, lines, near_duplicates, passages, quality, resample, toxicity
from prodlytics.llm.words import PLAIN, Texts
from prodlytics.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, n_words int, line string"  # with names that operators use themselves
VOCABULARY = ["alpha", "Beta", "gamma,", "delta", "epsilon", "zeta.", "eta", "théta", "iota", "kappa"]


def some_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))


def corpus() -> list[tuple[int | None, str | None]]:
    """Random texts with shared passages, exact and near copies, empty, null and long texts."""
    rng = random.Random(4)
    shared = [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(3)]
    texts = [some_text(rng, rng.randrange(1, 80)) + "\n" + rng.choice(shared + [""]) + "\n" + some_text(rng, 9) for _ in range(60)]
    copy = " ".join(f"v{i}" for i in range(200))
    texts += [copy, copy, copy.replace("v100 ", "changed "), "", None, " \n ", "one", "one two", texts[0], " ".join(shared * 40)]
    return [(3 * i + 1, t) for i, t in enumerate(texts)] + [(None, texts[5])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in corpus()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id):
    return -1 if doc_id is None else doc_id


def test_repeated_lines(spark, docs, no_docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(list)
    for i, text in corpus():
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(order(i))
    expected = {}
    for i, text in corpus():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == order(i)]
        expected[i] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    found = {r["doc"]["doc_id"]: tuple(r["kept"]) for r in lines.drop_repeated_lines(spark, docs).collect()}
    assert found == expected and any(n for _, _, n in expected.values())
    assert lines.drop_repeated_lines(spark, no_docs).count() == 0


def test_repeated_passages(spark, docs, no_docs):
    seen, expected = {}, {}
    for i, text in sorted(corpus(), key=lambda d: order(d[0])):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            if seen.setdefault(tuple(words[at:at + 20]), (i, at)) != (i, at):
                gone.update(range(at, at + 20))
        expected[i] = (" ".join(w for n, w in enumerate(words) if n not in gone), len(words), len(gone))
    found = {r["doc"]["doc_id"]: tuple(r["kept"]) for r in passages.drop_repeated_passages(spark, docs).collect()}
    assert found == expected and any(n for _, _, n in expected.values())
    assert passages.drop_repeated_passages(spark, no_docs).count() == 0


def test_near_duplicates(spark, docs, no_docs):
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(spark, docs).collect()}
    ids = {t: i for i, t in corpus()[::-1]}
    copy = " ".join(f"v{i}" for i in range(200))
    assert classes[ids[copy]] == classes[ids[copy.replace("v100 ", "changed ")]] == ids[copy]
    assert classes[ids[""]] == classes[ids[None]] and classes[ids["one"]] != classes[ids["one two"]]
    assert near_duplicates.drop_near_duplicates(spark, docs).count() == len({c for c in classes.values()})
    assert near_duplicates.duplicate_classes(spark, no_docs).count() == 0


def test_near_duplicate_classes_match_exhaustive_search(spark):
    """Copies with a few to many changed words: many pairs lie just above or below the threshold."""
    rng = random.Random(11)
    texts = []
    for i in range(90):
        words = [f"b{i % 2}_{k}" for k in range(150)]
        for k in rng.sample(range(150), rng.randrange(1, 6)):
            words[k] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    runs = [set(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    found = near_duplicates.duplicate_classes(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == dict(enumerate(expected))
    assert 2 < len(set(expected)) < len(texts)


def test_links_between_blocks_connect_all_similar_texts():
    rng = np.random.default_rng(5)
    texts = [np.unique(np.append(np.arange(40), rng.integers(100, 10**6, rng.integers(0, 14)))).astype(np.uint32) for _ in range(30)]
    block = pa.array([{"node": bytes([i]) * 16, "component": bytes([i]) * 16, "units": t.tobytes()} for i, t in enumerate(texts)],
                     pa.struct({"node": pa.binary(), "component": pa.binary(), "units": pa.binary()}))

    def classes(links):
        group = list(range(len(texts)))
        for i, j in links:
            group = [group[i] if c == group[j] else c for c in group]
        return {frozenset(k for k, c in enumerate(group) if c == g) for g in group}

    links = [(x["a"][0], x["b"][0]) for x in near_duplicates.similar_across(block, block, 0.8)]
    every = [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i])
             if len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))]
    assert set(links) <= {(i, j) for pair in every for i, j in (pair, pair[::-1])}
    assert classes(links) == classes(every) and len(links) < 2 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a int, b int")
    found = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def greedy_tiles(a, b, least):
    used_a, used_b, out = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in used_a and j + n not in used_b:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return sorted(out)
        out.append((i, j, n))
        used_a.update(range(i, i + n))
        used_b.update(range(j, j + n))


def test_tiles_match_exhaustive_search():
    rng = random.Random(8)
    for _ in range(400):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(1, n))] for n in (12, 18))
        hits = [(i, j) for i in range(len(a) - 1) for j in range(len(b) - 1) if a[i:i + 2] == b[j:j + 2]]
        assert (sorted(leaks.tile(*np.array(hits).T, 2)) if hits else []) == greedy_tiles(a, b, 2)


def test_reordered_benchmark_passage_is_found(spark, docs):
    words = [f"q{i}" for i in range(30)]
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "too short")], "item_id long, text string")
    moved = spark.createDataFrame([(1, "x " + " ".join(words[15:]) + " y, " + " ".join(words[:15]).upper()), (2, None)], "doc_id long, text string")
    find = leaks.leak_finder(spark, items)
    assert [[tuple(x) for x in r[0]] for r in moved.orderBy("doc_id").select(find(moved["text"])).collect()] == [[(7, 1.0, 2)], []]
    assert all(r[0] == [] for r in docs.select(find(docs["text"])).collect())


def test_leaks_match_a_comparison_of_all_texts_and_items():
    rng = random.Random(12)
    text = lambda most: " ".join(rng.choice("abc") for _ in range(rng.randrange(most)))
    phrase = "pick one of these five answers"  # shared by many items
    for _ in range(40):
        items = [rng.choice([text(16), f"{phrase} {text(14)}", phrase]) for _ in range(12)]
        texts = [rng.choice([text(40), f"{text(9)} {phrase} {text(20)}", None, ""]) for _ in range(12)]
        found = leaks.Benchmark(list(range(12)), pa.array(items, pa.string())).leaks(Texts(pa.array(texts, pa.string()), PLAIN))
        for t, leaked in zip(texts, found):
            expected = {}
            for i, item in enumerate(items):
                tiles = greedy_tiles(item.split(), (t or "").split(), leaks.TILE)
                if tiles and sum(n for *_, n in tiles) >= leaks.COVERAGE * len(item.split()):
                    expected[i] = len(tiles)
            assert {x["item_id"]: x["tiles"] for x in leaked} == expected


def test_common_phrase_makes_no_candidates():
    items = pa.array([f"pick one of these five answers {' '.join(f'w{i}x{k}' for k in range(9))}" for i in range(50)])
    benchmark = leaks.Benchmark(list(range(50)), items)
    assert len(benchmark.candidates) == 50 * 9  # the two windows within the phrase don't count
    assert benchmark.leaks(Texts(pa.array(["x pick one of these five answers y"]), PLAIN)) == [[]]


def test_quality_measures(spark, docs, no_docs):
    for (_, text), found in zip(corpus(), quality.text_measures(pa.array([t for _, t in corpus()], pa.string())).to_pylist()):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        worded = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert list(found.values()) == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(worded) - len(set(worded)), len(repeated)]
    junk = spark.createDataFrame([(1, " ".join(f"w{i}###" for i in range(90))), (2, " ".join("word" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(90)))], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality.judge_documents(junk).collect()} == {1: False, 2: True}
    assert quality.judge_documents(docs).count() == len(corpus()) and quality.judge_documents(no_docs).count() == 0


def test_license_notices(spark, docs, no_docs):
    filler = "some other words " * 30
    rows = [(i, f"{filler}{notice.upper()} {filler}") for i, notice in enumerate(licenses.NOTICES.values())] + [(99, filler), (100, None)]
    found = licenses.find_templates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["template"]) for r in found.collect()} >= set(enumerate(licenses.NOTICES))
    assert {r["doc_id"] for r in found.collect()} == set(range(len(licenses.NOTICES)))
    assert licenses.find_templates(spark, docs).count() == licenses.find_templates(spark, no_docs).count() == 0


def test_usual_license_wordings_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    notices = [  # made up for the test, after usual wordings
        ("Copyright 2020 Some Company. All rights reserved.", {"All rights reserved"}),
        ("Licensed under the MIT License.", {"MIT"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", {"LGPL-3.0"}),
        (gnu.format("General Public License", 3), {"GPL-3.0"}),
        (gnu.format("Lesser General Public License", 2.1), {"LGPL-2.1"}),
        ("Use the GNU General Public License, version 2, or the GNU Lesser General Public License, version 3.", {"GPL-2.0", "LGPL-3.0"}),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", {"CC-BY-NC-4.0"}),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
        ("You may obtain a license for version 3 of this program.", set()),
    ]
    rows = [(i, f"{'some other words ' * 20}{text} {'more words ' * 20}") for i, (text, _) in enumerate(notices)]
    found = defaultdict(set)
    for r in licenses.find_templates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].add(r["template"])
    assert [found[i] for i in range(len(notices))] == [names for _, names in notices]


def test_bpe_equals_the_tokenizers_library(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, rng = Tokenizer.from_file(path), random.Random(2)
    odd = ["".join(rng.choice("ab eè\n\t'12.,# 日　 stlr") for _ in range(40)) for _ in range(200)]
    rows = [*enumerate(t for _, t in corpus()), *enumerate(["a <|endoftext|>  b", "x" * 3000, *odd], 1000)]
    found = bpe.encode_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    texts = dict(rows)
    for r in found:
        ids = known.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == known.decode(ids, skip_special_tokens=False)
    assert bpe.token_digests(spark, no_docs).count() == 0


def test_models_on_held_out_documents(spark, sf01):
    """Accuracy on the third of the documents that the models never see."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    langs = language.document_languages(spark, sf01).filter("held_out").join(docs, "doc_id")
    right = langs.groupBy("lang").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")).alias("share")).collect()
    assert len(right) == 4 and min(r["share"] for r in right) > 0.98
    scores = toxicity.document_toxicity(spark, sf01).filter("held_out").join(labels, "doc_id").toPandas()
    assert (scores.predicted == scores.toxic).mean() > 0.95 and scores.score.between(0, 1).all()
    assert scores.predicted[scores.toxic == 1].mean() > 0.85 and scores.predicted[scores.toxic == 0].mean() < 0.05


def test_filter_tasks_run_together(spark):
    """The jobs that build a filter don't grow with the number of tasks."""
    hashes = [{"segment": i, "hashes": np.array([(i << 56) + j for j in (1, 1, 2)], np.uint64).tobytes()} for i in range(64)]
    blocks = spark.createDataFrame(hashes, "segment long, hashes binary")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    spark.sparkContext.setJobGroup("one filter", "")
    try:
        found = bloom.seen_filter(blocks, True, 1)
    finally:
        spark.conf.set(setting, before)
        spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one filter")) <= 2
    assert all((i << 56) + 1 in found and (i << 56) + 2 not in found for i in range(64))


def test_passage_filters_grow_with_the_text():
    sizes = [passages.filter_size(n * 10**9) for n in (0, 1, 6, 12)]
    assert sizes == [16, 32, 128, 256]


def test_single_odd_texts_get_no_centroid():
    rng = np.random.default_rng(1)
    usual = np.repeat(np.eye(6)[:2], 100, axis=0) + rng.uniform(0, 0.1, (200, 6))
    found = language.cluster(language.scaled(np.vstack([usual, np.eye(6)[5:]])), 4)
    assert found[:, 5].max() < 0.5 and (found[:, :2].max(0) > 0.9).all()


def test_rare_languages_are_learned(spark):
    rows = [(i, f"the usual words number {i}", "en") for i in range(2000)] + [(5000, "žluťoučký kůň úpěl", "cs"), (5001, "ďábelské ódy kůň", "cs")]
    model = language.fit_centroids(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=100)
    assert set(model.languages) == {"cs", "en"}


def test_every_language_with_toxic_texts_gets_a_threshold(spark, tmp_path):
    # Texts and labels are made up for the test.
    rows = [(i, f"{'awful' if i % 4 == 0 else 'kind'} words number {i}", "de" if i % 10 < 2 else "en", int(i % 4 == 0)) for i in range(3000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    made.select("doc_id", "text", "lang").write.parquet(f"{tmp_path}/documents.parquet")
    made.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    training, calibration = toxicity.labelled_texts(spark, str(tmp_path))
    learned = made.filter("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 <> 1").count()
    assert training.count() + calibration.count() == learned and training.join(calibration, "doc_id").count() == 0
    assert set(toxicity.fit_classifier(training, calibration).thresholds) == {"de", "en"}


def test_toxicity_learns_from_every_labelled_text(spark):
    """Counts cover all parts, and the network does not depend on the order of the rows."""
    # Texts and labels are made up for the test.
    rows = [(i, f"{'awful' if i % 4 == 0 else 'kind'} words number {i}", int(i % 4 == 0)) for i in range(900)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    nets = []
    for dealt in (made.repartition(2), made.repartition(7)):
        parts = toxicity.packed_parts(spark, dealt.repartition(10, "doc_id"))
        assert toxicity.sum_over_parts(parts, toxicity.texts_with_bucket)[-2:].tolist() == [675, 225]
        nets.append(toxicity.train_network(parts).flat())
    assert (nets[0] == nets[1]).all()


def test_models_without_labels(spark, docs):
    assert {r["lang_pred"] for r in language.identify_languages(spark, docs, None).collect()} == {"und"}
    unlabelled = docs.selectExpr("doc_id", "text", "'en' AS lang")
    assert {r["score"] for r in toxicity.score_toxicity(spark, unlabelled, None).collect()} == {0.0}


def test_resampling_selects_the_exact_share(spark, docs):
    found = resample.resample(spark, docs.filter("doc_id IS NOT NULL"), docs.filter("doc_id < 30"), 0.5).toPandas()
    k = round(len(found) * 0.5)
    assert found.selected.sum() == k and found[found.selected].draw.min() >= found[~found.selected].draw.max()
