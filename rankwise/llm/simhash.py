"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import blocks, stored, text_bytes
from rankwise.llm.components import components
from rankwise.session import ship_package

#: Fingerprints compared in one group; larger groups are split into pairs of parts.
GROUP_ROWS = 100_000
#: Fingerprints in one tile; groups with fewer are compared together.
RUN_ROWS = 512
#: What a group has in common: the value of one band of bits, and two of the parts that it is split into.
GROUP = ["band", "value", "low", "high"]


def fingerprint(text: bytes, shingle: int) -> bytes:
    """64-bit SimHash, most significant byte first, over repeated word shingles."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    grams = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(g), 42) for g in grams])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by ``radius`` or fewer differing bits.

    Returns one row per row of ``docs``: ``doc_id`` (long), ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` that can be reached over
    links. Texts that are null, empty or blank have fingerprint zero and are linked
    like any other. Rows without an id join their group but never name it; a group
    without any id has a null ``component_id``.

    Equal fingerprints are merged first. Linked ones agree in at least one of
    ``radius`` + 1 bands of bits, so only those that share a band's value meet. They are
    compared exactly, tile by tile, by exclusive-or and bit counts; tiles whose population
    counts differ by more than ``radius`` are skipped. Each group reports a spanning forest, not its pairs.
    """
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            prints = np.frombuffer(b"".join(fingerprint(t, shingle) for t in text_bytes(batch)), ">i8").astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(prints)})

    prints = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(hashed, "doc_id long, print long"), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    roots = components(links(classes, radius))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    named = members.join(classes, members.node == classes["print"]).select("node", "root", "first")
    lowest = stored(named.groupBy("root").agg(F.min("first").alias("lowest")), "component-ids")
    linked = named.join(lowest, "root").select(F.col("node").alias("print"), "lowest")
    ids = stored(classes.join(linked, "print", "left")
                 .select("print", F.coalesce("lowest", "first").alias("component_id")), "fingerprint-components")
    return prints.join(ids, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def links(classes: DataFrame, radius: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct ``print`` values within ``radius`` bits."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = [F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << min(high - low, 63)) - 1)) for low, high in pairwise(cuts)]
    visits = classes.select("print", F.posexplode(F.array(*bands)).alias("band", "value"))
    shared = (visits.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
              .select("band", "value", F.ceil(F.col("n") / GROUP_ROWS).alias("parts")))
    pairs = (visits.join(shared, ["band", "value"]).withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("band", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "print",
                     (F.col("part") <= F.col("other")).alias("at_home")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, at_home in _groups(batches):
            prints, label = _forest(prints, at_home, radius)
            moved = label != np.arange(len(prints))
            if moved.any():
                yield pa.record_batch({"a": prints[moved].view(np.int64), "b": prints[label[moved]].view(np.int64)})

    return pairs.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(compare, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole groups from batches sorted by these, each of ``RUN_ROWS`` or more rows but the last.

    Small groups are compared together: links between them are as true as those within.
    """
    held, size, last = [], 0, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = np.stack([batch.column(c).cast(pa.int64()).to_numpy(zero_copy_only=False) for c in (*GROUP, "print", "at_home")])
        keys, rows = rows[:len(GROUP)], rows[len(GROUP):]
        starts = np.flatnonzero((np.diff(keys, axis=1, prepend=keys[:, :1] if last is None else last) != 0).any(axis=0))
        last, begin = keys[:, -1:], 0
        while (i := np.searchsorted(starts, begin + max(0, RUN_ROWS - size))) < len(starts):
            yield _joined([*held, rows[:, begin:starts[i]]])
            held, size, begin = [], 0, starts[i]
        held.append(rows[:, begin:])
        size += rows.shape[1] - begin
    if held:
        yield _joined(held)


def _joined(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.concatenate(held, axis=1)
    return rows[0].copy().view(np.uint64), rows[1].astype(bool)


def _forest(prints: np.ndarray, at_home: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints by population count, and for each the lowest position it is connected to.

    Tiles of those at home are compared with all whose counts are no further than ``radius`` from the tile's.
    """
    bits = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(bits, kind="stable")
    prints, bits = prints[order], bits[order]
    label = np.arange(len(prints))
    home = np.flatnonzero(at_home[order])
    rows = max(1, min(RUN_ROWS, 4_000_000 // max(1, len(prints))))
    for i in range(0, len(home), rows):
        mine = home[i:i + rows]
        begin, end = np.searchsorted(bits, bits[mine[0]] - radius), np.searchsorted(bits, bits[mine[-1]] + radius, side="right")
        a, b = np.nonzero(np.bitwise_count(prints[mine, None] ^ prints[None, begin:end]) <= radius)
        a, b = mine[a], b + begin
        while len(a):
            x, y = label[a], label[b]
            a, b, x, y = (v[x != y] for v in (a, b, x, y))
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label != label[label]).any():
                label = label[label]
    return prints, label
