"""Approximate nearest vectors by cosine: one small-world graph per shard, searched by all queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm import small_worlds
from rankwise.llm.common import stored
from rankwise.llm.toplists import TopLists, answered, by_length, finite, merged
from rankwise.session import ship_package

#: Vectors of one graph. A task holds one graph at a time: 2 MB for 64 components, 50 MB for 1,536.
SHARD_ROWS = 8192


def usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` without rows that have no id or no direction; rows equal in both columns count once."""
    directed = finite(vector) & F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col(vector_id).isNotNull() & directed).select(F.col(vector_id).cast("long").alias("id"), F.col(vector).alias("vector")).distinct()


def graph_index(vectors: DataFrame, k: int = 5, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A stored index for searches of up to ``k`` neighbours, one row per graph.

    Equal vectors share a node, which keeps the ``k + 1`` smallest of their ids: no list of ``k``
    neighbours can hold another. Nodes are dealt into graphs by their hash, so a group of
    similar vectors is spread over all. ``ids`` and ``vectors`` have an entry for each node, ``layers``
    the flat neighbour arrays, top layer first, with ``LINKS`` entries a node. Vectors of
    different lengths never share a graph.
    """
    ship_package(vectors.sparkSession)
    same = Window.partitionBy("key", "vector").orderBy("id")
    nodes = stored(usable(vectors, vector_id, vector).withColumn("key", F.xxhash64("vector"))
                   .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
                   .groupBy("key", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = -(-nodes.count() // SHARD_ROWS) or 1
    kind = vectors.schema[vector].dataType.elementType.simpleString()
    columns = f"ids array<array<bigint>>, vectors array<array<{kind}>>, layers array<array<int>>"

    def linked(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")  # in random order, so that any prefix is a fair sample
        graph = small_worlds.build(directions(matrix(shard["vector"])).astype(np.float32))
        return pa.table({"ids": [shard["ids"].to_pylist()], "vectors": pa.ListArray.from_arrays([0, len(shard)], shard["vector"].combine_chunks()),
                         "layers": [[links.ravel() for links in graph]]})

    return stored(nodes.groupBy(F.size("vector"), F.pmod("key", F.lit(shards))).applyInArrow(linked, columns), "vector-graphs")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, width: int = 128, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` nearest other vectors that a search of every graph finds.

    ``is_query`` is a condition on ``id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id. Vectors that are null, empty or zero, or hold a null or a number
    that isn't finite, take no part, nor do rows without an id. Rows equal in id and vector count
    once; other rows that share an id are candidates of their own, and each asks if the id does.
    Only vectors of one length are compared.

    ``width`` candidates are kept in each graph: more find more of the true neighbours and take longer.
    Queries are sent to the tasks in blocks of bounded size; each task searches its graphs
    one after the other and returns one short list per query.
    """
    index = graph_index(vectors, k, vector_id, vector)
    queries = stored(usable(vectors, vector_id, vector).where(is_query).withColumn("row", F.monotonically_increasing_id()), "vector-queries")

    def found(asked: pa.Table) -> DataFrame:
        lengths = by_length(asked, "vector")
        own = asked["id"].to_numpy()
        names = asked.select(["row", "id"]).rename_columns(["row", "query_id"])

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lists = TopLists(len(own), k, np.float64)
            for batch in batches:
                for i in range(batch.num_rows):
                    here = matrix(batch.column("vectors")[i].values)
                    if here.shape[1] in lengths:
                        which, there = lengths[here.shape[1]]
                        layers = [x.values.to_numpy().reshape(-1, small_worlds.LINKS) for x in batch.column("layers")[i]]
                        _visit(lists, which, there, own, here, batch.column("ids")[i].values, layers, max(width, k + 1))
            yield from lists.rows(names)

        lists = index.mapInArrow(visit, "row long, query_id long, id long, score double")
        return merged(lists, ["row", "query_id"], k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")

    return answered(queries, "row", "vector", found)


def _visit(lists: TopLists, which: np.ndarray, asked: np.ndarray, own: np.ndarray, here: np.ndarray, ids: pa.ListArray,
           layers: list[np.ndarray], width: int) -> None:
    """Search one graph for the queries ``which`` with the vectors ``asked`` and offer what is found to their lists."""
    units, goals = directions(here), directions(asked)
    small = units.astype(np.float32)
    owner, names = pc.list_parent_indices(ids).to_numpy(), pc.list_flatten(ids).to_numpy()
    first, copies = np.searchsorted(owner, np.arange(len(here))), np.bincount(owner, minlength=len(here))
    for i in range(0, len(which), small_worlds.STEP):
        part = slice(i, i + small_worlds.STEP)
        node, _ = small_worlds.search(layers, small, goals[part].astype(np.float32), width)
        query, place = np.nonzero(node >= 0)
        node = node[query, place]
        query += i
        score = np.einsum("nd,nd->n", goals[query], units[node])
        own_node = (asked[query] == here[node]).all(axis=1)
        # Each node stands for the rows with its vector.
        times = copies[node]
        at = np.repeat(first[node] - np.cumsum(times) + times, times) + np.arange(times.sum())
        query, score, own_node = (np.repeat(x, times) for x in (query, score, own_node))
        other = ~(own_node & (names[at] == own[which[query]]))
        lists.merge(which[query[other]], score[other], names[at[other]])


def matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in double precision; scaled by a power of two first, so that no square overflows."""
    vectors = vectors.astype(float)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
