"""Neighbours found by the graphs against an exhaustive search."""

import numpy as np

from prodlytics.llm.neighbours import build_graph, build_index, embedding_neighbours, nearest_vectors, search_graph, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, ids int"  # with names that the operator uses itself


def exhaustive(rows, queries, k):
    """``{query: [(score, id), ...]}`` over all rows with a usable vector of the same size."""
    usable = {}
    for i, v in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v):
            usable[i] = np.array(v, np.float32).astype(float)
    return {q: sorted(((-float(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])))[:k]
            for q in queries if q in usable}


def found_neighbours(spark, rows, k, condition="vec_id % 20 = 0"):
    frame = spark.createDataFrame([(*r, 0, "n", 1) for r in rows], SCHEMA)
    vectors = usable_vectors(frame)
    index, shards = build_index(spark, vectors, k)
    out = {}
    for r in nearest_vectors(spark, index, shards, vectors.filter(condition), k).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def recall(found, expected):
    return np.mean([len({i for _, i in found[q]} & {i for _, i in near}) / len(near) for q, near in expected.items()])


def test_recall_in_graphs_of_several_sizes():
    rng = np.random.default_rng(7)
    for n, size, lengths in ((1, 8, 1), (33, 8, 1), (4000, 48, 1), (3000, 24, rng.uniform(0.2, 3, (3000, 1)))):
        x, queries = rng.normal(size=(n, size)) * lengths, rng.normal(size=(100, size))
        found = search_graph(build_graph(x), queries, 20)
        true = np.argsort(-queries @ x.T, axis=1)[:, :20]
        assert np.mean([len(set(a) & set(b)) / len(b) for a, b in zip(found.tolist(), true.tolist())]) > 0.9


def test_neighbours_with_odd_rows_and_many_copies(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(400)]
    rows += [(1000 + i, [4.0, 3.0, 0.0, 0.0, 0.0, -2.0]) for i in range(300)]  # copies
    rows += [(2000 + i, v) for i, v in enumerate([None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6])]
    rows += [(3000, [1.0, 2.0]), (3020, [2.0, 1.0]), (3040, [1.0, 1.0, 1.0]), (None, [1.0] * 6), rows[20], rows[20]]
    found, expected = found_neighbours(spark, rows, 20), exhaustive(rows, [i for i in range(0, 3041, 20) if i not in (2000,)], 20)
    assert expected.pop(3040) == [] and set(found) == set(expected)
    assert [len(found[q]) for q in sorted(found)] == [len(expected[q]) for q in sorted(found)]
    assert recall(found, expected) > 0.97
    assert [i for _, i in found[1100]] == [i for _, i in expected[1100]] == list(range(1000, 1020))
    for q, near in found.items():
        known = dict((i, s) for s, i in exhaustive(rows, [q], 10**6)[q])
        assert all(abs(known[i] - s) < 1e-12 for s, i in near) and near == sorted(near)


def test_no_vectors(spark):
    assert found_neighbours(spark, [], 20) == {}
    assert found_neighbours(spark, [(0, [1.0]), (20, None)], 20) == {}


def test_recall_on_embeddings(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = {}
    for r in embedding_neighbours(spark, sf01).collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    expected = exhaustive(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert set(found) == set(expected) and recall(found, expected) > 0.98
