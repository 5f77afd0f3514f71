"""Approximate nearest neighbours by largest inner product.

The vectors are dealt into shards, and each shard has a hierarchical navigable small-world
graph. Every node has a random level; nodes are numbered from the highest level down, so the graph
of a level is one array of neighbours for its first nodes. New nodes are inserted by searching the
graph built so far. The index is a table with one row for each node: its vector and its
neighbours on every level as a flat array. To search, a query descends through the levels of
each shard, and the results of all shards are merged.

One more coordinate gives all vectors of a shard the same length. The largest inner product is
then the smallest distance, whatever the lengths of the original vectors are. Scores are inner
products of the original vectors in double precision.

Equal vectors share a node, which keeps the smallest ids that a result can need; so a vector with
very many copies costs no more than a single one. Vectors are only compared with vectors of the
same number of components. Null, empty and zero vectors, vectors with null or non-finite
components and rows without id take no part. Repeated rows count once. An empty table has no results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.llm.words import U64, mix, release_memory
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import table_path

NEAREST = 20
SHARDS = 16  # at least; so many search tasks have work also in small tables
SHARD_ROWS = 1 << 15  # at most on average; larger graphs need a wider beam for the same recall
LINKS = 32  # neighbours of a node
BEAM = 160  # nodes kept while searching
BUILD_BEAM = 96
BATCH = 256  # queries or new nodes that walk the graph together
EXPANDED = 4  # nodes whose neighbours are looked at in one step


class Graph(NamedTuple):
    """``levels[i]`` holds the neighbours (-1: none) of the nodes that reach level i."""

    vectors: np.ndarray
    levels: list[np.ndarray]


def node_levels(n: int) -> np.ndarray:
    """Repeatable random levels, highest first; each level has a sixteenth of the nodes of the one below."""
    draw = (mix(np.arange(1, n + 1, dtype=U64)) >> U64(11)).astype(float) / (1 << 53)
    return np.sort(np.minimum(-np.log(np.maximum(draw, 1e-18)) / np.log(16), 9).astype(int))[::-1]


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best nodes (-1: none) that a best-first search reaches from ``entries``, and their scores."""
    n, at = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(links)), bool)
    nodes, scores = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
    nodes[:, :1] = entries
    scores[:, 0] = np.einsum("ij,ij->i", vectors[entries[:, 0]], queries)
    seen[at, entries] = True
    open_nodes = nodes >= 0
    while open_nodes.any():
        best = np.argpartition(np.where(open_nodes, -scores, np.inf), EXPANDED - 1, axis=1)[:, :EXPANDED]
        chosen = np.where(open_nodes[at, best], nodes[at, best], -1)
        open_nodes[at, best] = False
        query, which = np.nonzero(chosen >= 0)
        reached = links[chosen[query, which]]
        keys = (query[:, None] * len(links) + reached)[reached >= 0]
        keys = np.unique(keys[~seen.ravel()[keys]])
        seen.ravel()[keys] = True
        query, node = np.divmod(keys, len(links))
        score = np.einsum("ij,ij->i", vectors[node], queries[query])
        better = score > scores.min(1)[query]
        query, node, score = query[better], node[better], score[better]
        if not len(query):
            continue
        place = np.arange(len(query)) - np.searchsorted(query, query)
        new, new_scores = np.full((n, place.max() + 1), -1), np.full((n, place.max() + 1), -np.inf, np.float32)
        new[query, place], new_scores[query, place] = node, score
        scores = np.hstack([scores, new_scores])
        kept = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        nodes, scores = np.hstack([nodes, new])[at, kept], scores[at, kept]
        open_nodes = np.hstack([open_nodes, new >= 0])[at, kept]
    order = np.argsort(-scores, axis=1, kind="stable")
    return nodes[at, order], scores[at, order]


def descend(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """For each query, a node near it to start from on the level below ``upper`` (highest first)."""
    entries = np.zeros((len(queries), 1), np.int64)
    for links in upper:
        entries = walk(vectors, links, queries, entries, EXPANDED)[0][:, :1]
    return entries


def spread_links(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Neighbours for each node out of its ``candidates`` (best first, -1: none).

    A candidate that is nearer to a chosen neighbour than to the node is put off, so that links lead
    in all directions; what is put off fills the places that stay free.
    """
    width = candidates.shape[1]
    near = vectors[np.maximum(candidates, 0)]
    between = near @ near.transpose(0, 2, 1)
    chosen, usable = np.zeros(candidates.shape, bool), candidates >= 0
    for i in range(width):
        blocked = (chosen & (between[:, i] > scores[:, i:i + 1])).any(1)
        chosen[:, i] = usable[:, i] & ~blocked
    order = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)) * width + np.arange(width), axis=1)[:, :LINKS]
    out = np.full((len(nodes), LINKS), -1)
    out[:, :order.shape[1]] = np.take_along_axis(candidates, order, 1)
    return out


def link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Add the links from the neighbours of ``new`` nodes to them, and choose anew among all links of a node."""
    source, place = np.nonzero(links[new] >= 0)
    target, source = links[new][source, place], new[source]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    changed, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    for a in range(0, len(changed), BATCH):
        nodes = changed[a:a + BATCH]
        part = slice(first[a], first[a + BATCH] if a + BATCH < len(changed) else len(target))
        added = np.full((len(nodes), place[part].max() + 1), -1)
        added[np.searchsorted(nodes, target[part]), place[part]] = source[part]
        candidates = np.hstack([links[nodes], added])
        scores = np.einsum("ijk,ik->ij", vectors[np.maximum(candidates, 0)], vectors[nodes])
        scores[candidates < 0] = -np.inf
        best = np.argsort(-scores, axis=1)[:, :2 * LINKS]
        links[nodes] = spread_links(vectors, nodes, np.take_along_axis(candidates, best, 1), np.take_along_axis(scores, best, 1))


def same_length(vectors: np.ndarray) -> np.ndarray:
    """One more coordinate, which makes all vectors as long as the longest."""
    x = vectors.astype(np.float64)
    squares = (x ** 2).sum(1)
    x = np.column_stack([x, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])
    return (x / max(np.sqrt(squares.max(initial=0)), 1e-300)).astype(np.float32)


def build_graph(vectors: np.ndarray) -> Graph:
    """Insert all vectors, batch by batch. No batch is larger than the graph before it or mixes levels."""
    x, levels = same_length(vectors), node_levels(len(vectors))
    links, upper = np.full((len(x), LINKS), -1), []
    done = 0
    for level in range(levels.max(initial=0), -1, -1):
        end = int(np.searchsorted(-levels, -level, "right"))
        while done < end:
            new = np.arange(done, min(end, done + max(min(done, BATCH), LINKS)))
            own = x[new] @ x[new].T
            np.fill_diagonal(own, -np.inf)
            nodes, scores = np.where(np.isfinite(own), new, -1), own
            if done:
                found = walk(x, links[:done], x[new], descend(x, upper, x[new]), BUILD_BEAM)
                nodes, scores = np.hstack([found[0], nodes]), np.hstack([found[1], scores])
            best = np.argsort(-scores, axis=1, kind="stable")[:, :BUILD_BEAM]
            links[new] = spread_links(x, new, np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1))
            done = int(new[-1]) + 1
            link_back(x, links[:done], new)
        upper.append(links[:done].copy())  # the nodes of lower levels come after these
    return Graph(x, upper[::-1])


def search_graph(graph: Graph, queries: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest nodes found for each query (-1: none)."""
    x = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30)
    upper = graph.levels[:0:-1]
    return walk(graph.vectors, graph.levels[0], x, descend(graph.vectors, upper, x), max(BEAM, k))[0][:, :k]


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """The rows of a list column whose lists are equally long."""
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each shard, from batches that are sorted by shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column(0).to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(shards)) + 1, [len(shards)]])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if held and a < b and held[0].column(0)[0].as_py() != shards[a]:
                yield held[0].column(0)[0].as_py(), pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield held[0].column(0)[0].as_py(), pa.Table.from_batches(held)


def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``shard, node, ids, vector, links``: the links of all levels of a node, one after the other."""
    for shard, rows in by_shard(batches):
        vectors = matrix(rows["vector"].combine_chunks(), "f8")
        levels = build_graph(vectors).levels
        links = [np.concatenate([level[i] for level in levels if i < len(level)]).astype(np.int32) for i in range(len(vectors))]
        table = pa.table({"shard": np.full(len(vectors), shard), "node": np.arange(len(vectors)), "ids": rows["ids"],
                          "vector": rows["vector"], "links": pa.array(links, pa.list_(pa.int32()))})
        yield from table.to_batches(max_chunksize=4096)
        release_memory()


def read_graph(rows: pa.Table) -> Graph:
    """The graph of a shard from its index rows in the order of their nodes."""
    links = rows["links"].combine_chunks()
    n_levels = np.diff(links.offsets.to_numpy()) // LINKS
    flat = links.flatten().to_numpy().reshape(-1, LINKS).astype(np.int64)
    first = np.cumsum(n_levels) - n_levels
    levels = [flat[first[:np.count_nonzero(n_levels > i)] + i] for i in range(n_levels.max())]
    return Graph(same_length(matrix(rows["vector"].combine_chunks(), "f8")), levels)


def search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows ``query_id, found`` from index rows and the queries of each shard, which come after them."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # no batch holds both nodes and queries
            bounds = np.flatnonzero(np.diff(np.column_stack([batch["shard"], batch["query_id"].is_valid()]), axis=0).any(1)) + 1
            for a, b in zip([0, *bounds.tolist()], [*bounds.tolist(), len(batch)]):
                yield batch.slice(a, b - a)

    shard, rows, graph = None, [], None
    for batch in split(batches):
        if not len(batch):
            continue
        if batch["shard"][0].as_py() != shard:
            shard, rows, graph = batch["shard"][0].as_py(), [], None
        if not batch["query_id"][0].is_valid:
            rows.append(batch)
            continue
        if not rows:  # a shard without vectors of this size
            continue
        if graph is None:
            index = pa.Table.from_batches(rows)
            graph, ids, original = read_graph(index), index["ids"].combine_chunks(), matrix(index["vector"].combine_chunks(), "f8")
        for a in range(0, len(batch), BATCH):
            part = batch.slice(a, BATCH)
            queries, same = np.unique(matrix(part["vector"], "f8"), axis=0, return_inverse=True)
            nodes = search_graph(graph, queries, k + 1)  # one more, as a query never finds itself
            found = []
            for query, near in zip(queries, nodes):
                near = near[near >= 0]
                pairs = [(-s, i) for s, own in zip((original[near] @ query).tolist(), ids.take(pa.array(near)).to_pylist()) for i in own]
                found.append([{"score": -s, "vec_id": i} for s, i in sorted(pairs)[:k + 1]])
            yield pa.RecordBatch.from_arrays(
                [part["query_id"], pa.array([found[i] for i in same.ravel()], pa.list_(pa.struct({"score": pa.float64(), "vec_id": pa.int64()})))],
                ["query_id", "found"])
    release_memory()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that take part."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists(numbers, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")))


def build_index(spark: SparkSession, vectors: DataFrame, k: int) -> tuple[DataFrame, int]:
    """The index table of ``vec_id, vector``, and the number of shards for vectors of equal size."""
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = (vectors.withColumn("copy", copy).filter(F.col("copy") <= k + 1).groupBy("vector")
             .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))  # k + 1 at most
    nodes = materialize(spark, nodes, "distinct_vectors")
    shards = max(SHARDS, -(-nodes.count() // SHARD_ROWS))
    dealt = (nodes.select((F.size("vector") * shards + F.pmod(F.xxhash64("vector"), F.lit(shards))).cast("long").alias("shard"), "ids", "vector")
             .repartition(shards, "shard").sortWithinPartitions("shard", F.col("ids")[0]))
    kind = nodes.schema["vector"].dataType.simpleString()
    index = dealt.mapInArrow(index_shards, f"shard bigint, node bigint, ids array<bigint>, vector {kind}, links array<int>")
    return materialize(spark, index, "neighbour_index"), shards


def nearest_vectors(spark: SparkSession, index: DataFrame, shards: int, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each row (``vec_id, vector``) of ``queries``."""
    nodes = index.select("shard", F.lit(None).cast("long").alias("query_id"), "node", "ids", "vector", "links")
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    first = (F.size("vector") * shards).cast("long")
    everywhere = F.explode(F.sequence(first, first + (shards - 1)))
    sizes = index.select(F.size("vector").alias("size")).distinct()
    asked = asked.join(sizes, F.size("vector") == sizes["size"], "left_semi")
    asked = asked.select(everywhere.alias("shard"), F.col("vec_id").alias("query_id"), F.lit(None).cast("long").alias("node"),
                         F.lit(None).cast("array<bigint>").alias("ids"), "vector", F.lit(None).cast("array<int>").alias("links"))
    dealt = nodes.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", F.col("query_id").asc_nulls_first(), "node")
    found = dealt.mapInArrow(lambda batches: search_shards(batches, k), "query_id bigint, found array<struct<score: double, vec_id: bigint>>")
    best = F.slice(F.filter(F.array_sort(F.flatten(F.collect_list("found")), nearer), lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    merged = found.groupBy("query_id").agg(best.alias("found"))  # k + 1 from each shard at most
    return merged.select("query_id", F.posexplode("found")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")


def nearer(a, b):
    """Order by score, highest first, then by id."""
    return (F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
            .when(a["vec_id"] < b["vec_id"], -1).when(a["vec_id"] > b["vec_id"], 1).otherwise(0))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    index, shards = build_index(spark, vectors, NEAREST)
    return nearest_vectors(spark, index, shards, vectors.filter("vec_id % 20 = 0"))
