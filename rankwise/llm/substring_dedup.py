"""Removal of passages that stand earlier in the corpus, word for word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.common import split_words
from rankwise.session import ship_package

#: Text bytes of the documents that are handled as one group.
GROUP_BYTES = 4 << 20
#: Groups in one task, whatever the number of groups.
TASK_GROUPS = 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of one group of documents, ordered by id and text, end to end."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = docs["doc_id"].to_numpy()
        self.words, self.counts = split_words(docs["text"].combine_chunks())
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Two independent 64-bit hashes of each word, as two rows."""
        coded = self.words.dictionary_encode()
        values = b"".join([xxhash.xxh3_128_digest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()])
        return np.ascontiguousarray(np.frombuffer(values, np.uint64).reshape(-1, 2).T)[:, coded.indices.to_numpy()]

    def windows(self, length: int) -> np.ndarray:
        """Whether a window of this length starts at each word and ends in the same document."""
        inside = np.zeros(len(self.doc), bool)
        if len(self.doc) >= length:
            inside[:len(self.doc) - length + 1] = self.doc[:len(self.doc) - length + 1] == self.doc[length - 1:]
        return inside


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on (meaningless where fewer are left)."""
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    found = np.zeros(len(words), np.uint64)
    for i in range(length):
        found = found * FACTOR + padded[i:i + len(words)]
    return found


def running(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of the ``length`` values from each position on; the last value is repeated."""
    found, have = values, 1
    while have < length:
        step = min(have, length - have)
        found = pick(found, np.concatenate([found[step:], found[-1:].repeat(step)])[:len(found)])
        have += step
    return found


def anchors(half: np.ndarray, window: int) -> np.ndarray:
    """For each word, the smallest of the ``half``-length hashes inside the window that starts there."""
    return running(half, window - window // 2 + 1, np.minimum)


def first_of_each(keys: np.ndarray) -> np.ndarray:
    """Whether each column of ``keys`` has not stood further left."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[:, order], axis=1) != 0).any(axis=0)
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    return first


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the same one.
    Windows are judged on the input, so the first copy of a passage stays whole. Returns one
    row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by single spaces. A null text has no words. Rows that share an id count as parts
    of one document in the order of their texts; rows without an id come first, in an order that
    their texts decide.

    Lengths double: sequences of half the length are counted first, and only windows
    around a repeated one are looked at in full. Of each window's half-length sequences only
    the one with the smallest hash is counted, which is the same one wherever the window
    stands, so no repetition is missed. Documents are handled in groups of bounded
    size, and each group reports a sequence or window once, so a passage that every
    document holds costs one row per group. Windows are compared by 128-bit hashes.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = 1 + size // GROUP_BYTES
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    grouped = docs.select(doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                          F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64(doc_id)), F.lit(n_groups)).alias("part"))
    if n_groups > TASK_GROUPS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        grouped = grouped.repartition(-(-n_groups // TASK_GROUPS), "part")

    def halves(docs: pa.Table) -> pa.Table:
        group = Words(docs)
        half = sequence_hashes(group.hashes()[0], window // 2)
        smallest, starts = anchors(half, window), group.windows(window)
        # A sequence is anchor of several windows in a row; it stands twice if these are interrupted or it recurs in them.
        top = np.where(starts, smallest, 0)
        reach = window - window // 2 + 1
        chosen = running(top[::-1], reach, np.maximum)[::-1] == half if len(half) else np.zeros(0, bool)
        found, n = np.unique(half[chosen & group.windows(window // 2)], return_counts=True)
        return pa.table({"half": found.view(np.int64), "part": pa.repeat(docs["part"][0], len(found)), "n": np.minimum(n, 2).astype(np.int32)})

    counted = grouped.groupBy("part").applyInArrow(halves, "half long, part long, n int")
    copies = F.sum("n").over(Window.partitionBy("half"))
    repeated = counted.withColumn("copies", copies).where("copies > 1").select(F.col("half"), F.col("part").alias("part"))

    def candidates(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        if not docs.num_rows or not repeated.num_rows:
            return _STARTS.empty_table()
        group = Words(docs)
        words = group.hashes()
        smallest = anchors(sequence_hashes(words[0], window // 2), window)
        at = np.flatnonzero(group.windows(window) & np.isin(smallest, repeated["half"].to_numpy().view(np.uint64)))
        found = np.stack([sequence_hashes(w, window)[at] for w in words])
        new = first_of_each(found)
        first, again = at[new], at[~new]
        # Later copies inside the group are settled; they leave as runs of neighbouring starts.
        runs = np.split(again, np.flatnonzero(np.diff(again) != 1) + 1) if len(again) else []
        begin = np.array([r[0] for r in runs], np.int64)
        every = np.concatenate([first, begin])
        hashes = np.concatenate([found[:, new].view(np.int64), np.stack([begin, begin])], axis=1)
        return pa.table([*hashes, np.repeat([False, True], [len(first), len(begin)]), group.ids[group.doc[every]],
                         pa.repeat(docs["part"][0], len(every)), every.astype(np.int32),
                         np.concatenate([np.ones(len(first), np.int32), np.array([len(r) for r in runs], np.int32)])], schema=_STARTS)

    starts = (grouped.groupBy("part").cogroup(repeated.groupBy("part"))
              .applyInArrow(candidates, "hash long, hash_2 long, settled boolean, doc_id long, part long, at int, n int"))
    order = F.row_number().over(Window.partitionBy("hash", "hash_2", "settled", F.when(F.col("settled"), F.col("part"))).orderBy("doc_id", "part", "at"))
    later = starts.withColumn("order", order).where("settled or order > 1").select("part", "at", "n")

    def kept(docs: pa.Table, later: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _KEPT.empty_table()
        group = Words(docs)
        change = np.zeros(len(group.doc) + 1, np.int64)
        at, n = later["at"].to_numpy(), later["n"].to_numpy()
        np.add.at(change, at, 1)
        np.subtract.at(change, at + n - 1 + window, 1)
        stay = np.cumsum(change)[:-1] == 0
        left = np.bincount(group.doc[stay], minlength=len(group.counts))
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(left)]).astype(np.int32), group.words.filter(pa.array(stay)))
        return pa.table([group.ids, group.counts, group.counts - left, pc.binary_join(lists, " ")], schema=_KEPT)

    return (grouped.groupBy("part").cogroup(later.groupBy("part"))
            .applyInArrow(kept, "doc_id long, n_words long, n_removed long, text string")
            .withColumn("doc_id", F.when(F.col("doc_id") != -2 ** 63, F.col("doc_id"))))


_STARTS = pa.schema([("hash", pa.int64()), ("hash_2", pa.int64()), ("settled", pa.bool_()), ("doc_id", pa.int64()), ("part", pa.int64()),
                     ("at", pa.int32()), ("n", pa.int32())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
