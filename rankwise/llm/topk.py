"""Exact nearest vectors by tiled matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import stored
from rankwise.llm.toplists import TopLists
from rankwise.session import ship_package

#: Queries in one matrix product, and an eighth of the vectors on its other side.
TILE_ROWS = 1024
#: Vectors on either side of one task's products. Only beyond this number is a vector sent to several tasks.
TASK_ROWS = 1 << 16
#: Top lists merged at once.
FAN_IN = 64


def quantised(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``id`` and ``codes``: floor(256 x) for each component x.

    Vectors that are null or empty, or hold a null or a number that isn't finite, are
    left out, as are rows without an id. Rows that are equal in both columns count once.
    """
    valid = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (vectors.where(F.col(vector_id).isNotNull() & (F.size(vector) > 0) & valid)
            .select(F.col(vector_id).cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("codes"))
            .distinct())


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner product of codes, ties to the smaller id.

    ``is_query`` is a condition on ``id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; queries without a partner of their own length have no rows. Different vectors under
    one id are rows of their own: each is a candidate for the others, and each asks if the id does.

    Queries and vectors are dealt into groups and shards of up to about ``TASK_ROWS``. A task takes one of
    each, multiplies them tile by tile and keeps ``k`` rows per query; these lists are merged
    ``FAN_IN`` at a time. Codes travel as 16-bit integers where all of them fit.
    """
    ship_package(vectors.sparkSession)
    codes = stored(quantised(vectors, vector_id, vector)
                   .select("*", F.size("codes").alias("length"), F.monotonically_increasing_id().alias("row")), "vector-codes")
    rows, largest = codes.agg(F.count("*"), F.max(F.greatest(F.array_max("codes"), -F.array_min("codes")))).first()
    if rows and largest < 2 ** 15:
        codes = codes.withColumn("codes", F.col("codes").cast("array<smallint>"))
    queries = codes.where(is_query)
    tiles = max(1, -(-queries.count() // TASK_ROWS))
    # A small table is still spread over all cores.
    shards = max(1, -(-rows // TASK_ROWS), min(-(-rows // TILE_ROWS), vectors.sparkSession.sparkContext.defaultParallelism))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        return df.select(*[F.col(c).alias(c) for c in df.columns], F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def best(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return _LISTS.empty_table()
        return _task_top_k(asked, there, k)

    pair = ["length", "tile", "shard"]
    lists = (dealt(queries, "tile", tiles, "shard", shards).groupBy(*pair)
             .cogroup(dealt(codes, "shard", shards, "tile", tiles).groupBy(*pair))
             .applyInArrow(best, "query_row long, query_id long, list int, vec_id long, score long"))
    best_first = F.struct((-F.col("score")).alias("minus"), "vec_id")
    while True:
        lists = (lists.groupBy("query_row", "query_id", F.floor(F.col("list") / FAN_IN).cast("int").alias("list"))
                 .agg(F.slice(F.sort_array(F.collect_list(best_first)), 1, k).alias("top"))
                 .select("query_row", "query_id", "list", F.posexplode("top").alias("rank", "top"))
                 .select("query_row", "query_id", "list", (F.col("rank") + 1).alias("rank"), "top.vec_id",
                         (-F.col("top.minus")).alias("score")))
        shards = -(-shards // FAN_IN)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")


_LISTS = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("list", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["codes"].combine_chunks()).to_numpy().reshape(table.num_rows, -1)


def _task_top_k(asked: pa.Table, there: pa.Table, k: int) -> pa.Table:
    a, b = _matrix(asked), _matrix(there)
    largest = max(float(np.abs(m.astype(float)).max()) for m in (a, b))
    # Doubles hold integers up to 2^53 exactly and multiply much faster.
    kind = float if largest ** 2 * a.shape[1] < 2 ** 53 else np.int64
    rows, own, ids = asked["row"].to_numpy(), there["row"].to_numpy(), there["id"].to_numpy()
    top = TopLists(len(a), k)
    for i in range(0, len(a), TILE_ROWS):
        queries = np.arange(i, min(i + TILE_ROWS, len(a)))
        for j in range(0, len(b), 8 * TILE_ROWS):
            tile = slice(j, j + 8 * TILE_ROWS)
            score = (a[queries].astype(kind) @ b[tile].astype(kind).T).astype(np.int64)
            score[rows[queries, None] == own[tile]] = top.none
            top.add(queries, score, ids[tile])
    row, place = np.nonzero(top.score > top.none)
    shard = np.full(len(row), there["shard"][0].as_py(), np.int32)
    return pa.table([rows[row], asked["id"].to_numpy()[row], shard, top.id[row, place], top.score[row, place]], schema=_LISTS)
