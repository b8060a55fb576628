"""Removal of lines that many documents share (menus, footers, licence lines)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import blocks, stored, text_bytes
from rankwise.session import ship_package


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose key occurs in ``min_docs`` documents or more.

    A line's key is the line without ASCII white space at its ends and with
    A-Z in lower case; keys shorter than ``min_chars`` are never dropped.
    Returns the columns of ``docs`` with ``text`` holding the remaining lines
    and with ``n_lines`` (before) and ``n_dropped`` added, replacing columns of
    those names.

    A null text counts as empty (one empty line) and becomes an empty text.
    Rows with the same ``doc_id`` count as one document; rows without an id
    count as none, but lose common lines like any other.

    Lines travel as 16-byte digests. They are counted per (line, document)
    before per line, so a line that every document holds is spread over all
    tasks; the text itself is shuffled once, to meet its line flags.
    """
    ship_package(docs.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = text_bytes(batch)
            found = []
            for text in texts:
                lines = [line.strip() for line in text.lower().split(b"\n")]
                found.append([hashlib.md5(x).digest() if len(x) >= min_chars and len(x.decode()) >= min_chars else None
                              for x in lines])
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "text_key": pa.array([hashlib.md5(t).digest() for t in texts], pa.binary()),
                                   "keys": pa.array(found, pa.list_(pa.binary()))})

    keyed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInArrow(keys, "doc_id long, text_key binary, keys array<binary>"), "line-keys")
    common = stored(
        keyed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        .groupBy("key").agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") >= min_docs)
        .select("key", F.lit(True).alias("common")), "common-lines")
    flags = (keyed.select("doc_id", "text_key", F.posexplode("keys").alias("pos", "key"))
             .join(common, "key", "left")
             .groupBy(F.col("doc_id").alias("_line_doc"), F.col("text_key").alias("_line_text"))
             .agg(F.sort_array(F.collect_set(F.struct("pos", F.col("common").isNull().alias("keep")))).alias("_line_flags")))
    flags = flags.withColumn("_line_flags", F.col("_line_flags.keep"))
    # The other columns travel in one, so that none of their names can clash.
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    joined = rows.join(flags, F.col("document.doc_id").cast("long").eqNullSafe(F.col("_line_doc"))
                       & (F.unhex(F.md5("text")) == F.col("_line_text")), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: F.get(F.col("_line_flags"), i))
    new = {"text": F.array_join(kept, "\n"), "n_lines": F.size("_line_flags").cast("long"),
           "n_dropped": F.size(F.filter("_line_flags", lambda keep: ~keep)).cast("long")}
    return joined.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns], *[new[c].alias(c) for c in new if c not in docs.columns])
