"""Query blocks that fit into every task, and short lists of each query's best candidates, merged by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import scratch_path

#: List elements of queries that are sent to the tasks at once.
BLOCK_VALUES = 1 << 22
#: Tasks whose lists are merged at once at the first step.
FAN_IN = 256


def finite(vector: str) -> Column:
    """Whether a vector has components and each of them is a finite number."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def answered(queries: DataFrame, key: str, values: str, answer: Callable[[pa.Table], DataFrame]) -> DataFrame:
    """The rows that ``answer`` returns for ``queries``, block by block, from shared storage.

    Blocks are cut by the hash of ``key``, until none holds more than twice ``BLOCK_VALUES`` elements
    of the list column ``values`` or each holds a single row. ``queries`` must be a stored table.
    """
    rows, total = queries.agg(F.count("*"), F.coalesce(F.sum(F.size(values)), F.lit(0))).first()
    blocks = -(-total // BLOCK_VALUES) or 1

    def block() -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks))

    while 1 < blocks < rows and queries.groupBy(block().alias("b")).agg(F.sum(F.size(values)).alias("n")).agg(F.max("n")).first()[0] > 2 * BLOCK_VALUES:
        blocks *= 2
    path = scratch_path(queries.sparkSession, "answers")
    for i in range(blocks):
        found = answer(queries.where(block() == i).toArrow())
        found.write.mode("append").parquet(path)
    return queries.sparkSession.read.schema(found.schema).parquet(path)


def by_length(vectors: pa.Table | pa.RecordBatch, column: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of the lists in ``column`` the rows that have it, and their lists as a matrix."""
    lists = vectors.column(column)
    length = pc.list_value_length(lists).to_numpy(zero_copy_only=False) if isinstance(lists, pa.Array) else pc.list_value_length(lists).to_numpy()
    groups = {int(n): np.flatnonzero(length == n) for n in np.unique(length)}
    return {n: (rows, pc.list_flatten(lists.take(pa.array(rows))).to_numpy().reshape(len(rows), n)) for n, rows in groups.items()}


class TopLists:
    """The ``k`` best candidates of each query so far: higher scores first, ties to the smaller id."""

    def __init__(self, queries: int, k: int, kind: type = np.int64):
        #: Marks free places and candidates that don't count.
        self.none = -np.inf if kind is np.float64 else np.iinfo(np.int64).min + 1
        self.score = np.full((queries, k), self.none, kind)
        self.id = np.zeros((queries, k), np.int64)

    def add(self, queries: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer candidates: ``score`` has a row for each of ``queries`` and a column for each of ``ids``."""
        k = self.score.shape[1]
        least = self.score[queries, -1:]
        if score.shape[1] > k:
            least = np.maximum(least, np.partition(score, -k, axis=1)[:, -k, None])
        row, column = np.nonzero((score >= least) & (score > self.none))
        if len(row):
            self.merge(queries[row], score[row, column], ids[column])

    def merge(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer single candidates, each to one query."""
        k = self.score.shape[1]
        changed = np.unique(query)
        query = np.concatenate([np.repeat(changed, k), query])
        score = np.concatenate([self.score[changed].ravel(), score])
        ids = np.concatenate([self.id[changed].ravel(), ids])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < k
        self.score[query[keep], rank[keep]] = score[keep]
        self.id[query[keep], rank[keep]] = ids[keep]

    def rows(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        """The lists with the columns of ``queries``, which has a row for each query, ``id`` and ``score``."""
        query, place = np.nonzero(self.score > self.none)
        found = queries.take(pa.array(query)).append_column("id", pa.array(self.id[query, place]))
        yield from found.append_column("score", pa.array(self.score[query, place])).to_batches()


def merged(lists: DataFrame, query: Sequence[str], k: int) -> DataFrame:
    """The ``k`` best rows of each ``query`` over all tasks' lists, with their ``rank`` from 1.

    Two steps, so that no group holds a list from every task of a large run.
    """
    def best(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    return best(best(lists.withColumn("part", F.spark_partition_id() % FAN_IN), *query, "part"), *query).drop("part")
