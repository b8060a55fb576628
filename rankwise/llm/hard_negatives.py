"""Hard negatives for contrastive training: differently labelled vectors that score nearly as high as a positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import stored
from rankwise.llm.toplists import TopLists, answered, by_length, finite, merged
from rankwise.session import ship_package

#: Entries of the subset-sum tables that a task holds at once, and candidates scored with them at once.
TABLE_VALUES = 1 << 19
ROWS = 2048


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   vector_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within a band below the positive's score.

    Scores are inner products of the codes floor(256 x), as 64-bit integers. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; the ``negatives`` rows of other labels
    with the highest scores follow for each, among those from ``least`` to ``most`` percent of
    the positive's. Ties go to the smaller id. ``is_anchor`` is a condition on ``id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id or a label, and vectors that are null or empty or hold
    a null or a number that isn't finite, take no part. Rows equal in id, label and vector count once; other rows that
    share an id are rows of their own. Only vectors of one length are compared.

    Anchors are sent to the tasks in blocks of bounded size. Each task streams its candidates past them twice, first
    for positives, then for negatives, and keeps short lists only.
    """
    ship_package(vectors.sparkSession)
    codes = stored(vectors.where(F.col(vector_id).isNotNull() & F.col(label).isNotNull() & finite(vector))
                   .select(F.col(vector_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                           F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("codes")).distinct()
                   .select("*", F.monotonically_increasing_id().alias("row")), "labelled-codes")

    def mined(anchors: pa.Table) -> DataFrame:
        asked = by_length(anchors, "codes")
        own, labels = anchors["row"].to_numpy(), np.array(anchors["label"].to_pylist(), object)
        places = pa.table({"anchor": pa.array(range(len(own)), pa.int32())})

        def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lists = TopLists(len(own), positives)
            for batch in batches:
                ids, rows, there = batch.column("id").to_numpy(), batch.column("row").to_numpy(), np.array(batch.column("label").to_pylist(), object)
                for a, c, score in scores(asked, batch):
                    fits = (labels[a, None] == there[c]) & (own[a, None] != rows[c])
                    lists.add(a, np.where(fits, score, lists.none), ids[c])
            yield from lists.rows(places)

        # At most ``positives`` rows for each anchor of the block.
        near = merged(codes.mapInArrow(same_label, "anchor int, id long, score long"), ["anchor"], positives).toArrow().sort_by("anchor")
        anchor, high = near["anchor"].to_numpy(), near["score"].to_numpy()
        floor, ceiling = -(-least * high // 100), most * high // 100
        pairs = pa.table({"anchor_id": anchors["id"].take(near["anchor"]), "anchor_row": anchors["row"].take(near["anchor"]),
                          "positive_id": near["id"], "positive_rank": near["rank"], "positive_score": near["score"]})

        def other_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lists = TopLists(len(pairs), negatives)
            for batch in batches:
                ids, there = batch.column("id").to_numpy(), np.array(batch.column("label").to_pylist(), object)
                for a, c, score in scores(asked, batch):
                    score = np.where(labels[a, None] != there[c], score, lists.none)
                    for rank in range(positives):
                        pair = np.searchsorted(anchor, a) + rank
                        real = pair < np.searchsorted(anchor, a, side="right")
                        pair, mine = pair[real], score[real]
                        fits = (mine >= floor[pair, None]) & (mine <= ceiling[pair, None])
                        lists.add(pair, np.where(fits, mine, lists.none), ids[c])
            yield from lists.rows(pairs)

        found = codes.mapInArrow(other_label, "anchor_id long, anchor_row long, positive_id long, positive_rank int, positive_score long, id long, score long")
        return merged(found, pairs.column_names, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

    return answered(codes.where(is_anchor), "row", "codes", mined)


def scores(anchors: dict[int, tuple[np.ndarray, np.ndarray]], batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Exact inner products in tiles: positions of anchors, positions of candidates in ``batch``, and a row of scores per anchor."""
    for length, (at, there) in by_length(batch, "codes").items():
        which, mine = anchors.get(length, ((), ()))
        parts = [(at[i:i + ROWS], bit_planes(there[i:i + ROWS])) for i in range(0, len(at), ROWS)]
        step = max(1, TABLE_VALUES // (256 * -(-length // 8)))
        for i in range(0, len(which), step):
            sums = subset_sums(mine[i:i + step])
            for rows, planes in parts:
                yield which[i:i + step], rows, looked_up(sums, planes).T


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """Bytes by bit, group of eight components and row: a byte holds one bit of each component; the last plane is the sign."""
    top = int(np.maximum(codes, ~codes).max(initial=0)).bit_length()
    bits = np.stack([codes >> b & 1 for b in range(top + 1)]).astype(np.uint8)
    return np.ascontiguousarray(np.packbits(bits, axis=2, bitorder="little").transpose(0, 2, 1))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """By group of eight components and byte: for each anchor the sum of those components whose bit is set."""
    count, length = anchors.shape
    groups = np.pad(anchors, ((0, 0), (0, -length % 8))).reshape(count, -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, count), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def looked_up(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products, candidates by anchors: one lookup for each byte, one doubling for each bit plane."""
    # Any partial sum is below the sum of all magnitudes, shifted by the planes.
    small = int(np.abs(sums).max(axis=1).sum(axis=0).max(initial=0)) << len(planes) < 2 ** 31
    sums = sums.astype(np.int32) if small else sums
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for i, plane in enumerate(planes[::-1]):
        total <<= 1
        for table, byte in zip(sums, plane):
            if i:
                total += table[byte]
            else:
                total -= table[byte]
    return total.astype(np.int64)
