"""Finds benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import blocks, split_words, stored
from rankwise.session import ship_package

#: Size of the word filter sent to tasks, whatever the size of the benchmark.
SLOTS = 1 << 20

#: Byte by byte: digits, letters (A-Z as a-z) and all non-ASCII bytes stay, the rest separates words.
FOLD = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32


def folded(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space for each character that is in no word."""
    texts = texts.fill_null("").cast(pa.string())
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    own = FOLD[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]]
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(own)])


def _word_filter(words: DataFrame) -> np.ndarray:
    """Which of the ``SLOTS`` hash slots hold a ``word``; at most that many rows reach the driver."""
    slots = words.select(F.pmod(F.xxhash64("word"), F.lit(SLOTS)).alias("slot")).distinct().toPandas()["slot"]
    flags = np.zeros(SLOTS, bool)
    flags[slots.to_numpy(np.int64)] = True
    return np.packbits(flags)


def _coded(texts: pa.Array, bits: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, which of them pass the filter, all words as codes, and words per text."""
    words, counts = split_words(folded(texts))
    coded = words.dictionary_encode()
    flags = np.unpackbits(bits).astype(bool)
    slots = [xxhash.xxh64_intdigest(w, 42) % SLOTS for w in coded.dictionary.cast(pa.binary()).to_pylist()]
    return coded.dictionary, flags[np.array(slots, np.int64)], coded.indices.to_numpy(), counts


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find every run of ``window`` benchmark words that a document repeats word for word.

    A shorter item is one window as a whole; an item without words has none.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window) and ``items`` (sorted distinct ``item_id`` of
    the windows found). Null texts have no words; an item without an id marks
    words but isn't listed; repeated items count once.

    A prefix-filtered set join: a window occurs only where its rarest word does, so
    that word alone is looked up. Rarity is counted over all documents. The
    word's place in the window then gives the only possible start, where the whole
    window is compared. Documents pass a filter of fixed size, so nothing
    grows with the benchmark but the joined tables.
    """
    ship_package(docs.sparkSession)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, counts = split_words(folded(batch.column("text")))
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), words)
            yield pa.record_batch({"item_id": batch.column("item_id"), "words": lists})

    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        listed, "item_id long, words array<string>").where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = stored(items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window"))
                     .distinct(), "benchmark-windows")

    known = _word_filter(windows.select(F.explode("window").alias("word")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, wanted, codes, _ = _coded(batch.column("text"), known)
            n = np.bincount(codes, minlength=len(words))
            yield pa.record_batch({"word": words.filter(pa.array(wanted)), "n": pa.array(n[wanted], pa.int64())})

    counts = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    placed = windows.select("window", F.posexplode("window").alias("offset", "word")).distinct().join(counts, "word", "left")
    rarest = placed.groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word", "offset")).alias("rarest"))
    prefixes = stored(windows.join(rarest, "window").select("item_id", "window", "rarest.word", "rarest.offset"), "benchmark-prefixes")

    rare = _word_filter(prefixes)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, wanted, codes, counts = _coded(batch.column("text"), rare)
            ends = np.cumsum(counts)
            found: list[list[dict]] = [[] for _ in counts]
            at = np.flatnonzero(wanted[codes])
            for p, doc in zip(at.tolist(), np.searchsorted(ends, at, side="right").tolist()):
                begin = int(ends[doc] - counts[doc])
                low = max(begin, p - window + 1)
                around = words.take(pa.array(codes[low:min(int(ends[doc]), p + window)])).to_pylist()
                found[doc].append({"word": around[p - low], "pos": p - begin, "first": low - begin, "around": around})
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                                   "found": pa.array(found, _FOUND)})

    scanned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(candidates, "doc_id long, n_words long, found array<struct<word:string,pos:int,first:int,around:array<string>>>")
                     .withColumn("row", F.monotonically_increasing_id()), "benchmark-candidates")
    start = F.col("pos") - F.col("offset")
    same = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    hits = stored(scanned.select("row", F.inline("found")).join(prefixes, "word")
                  .where((start >= F.col("first")) & same)
                  .select("row", start.alias("start"), F.size("window").alias("length"), "item_id"), "benchmark-hits")
    marked = (hits.select("row", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("pos"))
              .distinct().groupBy("row").agg(F.count("*").alias("n_hit")))
    named = hits.select("row", "item_id").distinct().groupBy("row").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    return (scanned.select("row", "doc_id", "n_words").join(marked, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<bigint>")).alias("items")))


_FOUND = pa.list_(pa.struct([("word", pa.string()), ("pos", pa.int32()), ("first", pa.int32()), ("around", pa.list_(pa.string()))]))
