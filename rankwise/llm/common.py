"""What several corpus operators share: stored intermediates and Arrow text blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankwise.session import scratch_path

#: Text bytes handled at once inside a task, so that a worker's memory does not follow the batch size.
BLOCK_BYTES = 8 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder once and read it back.

    Several later steps can then use it without repeating the work, and a lost
    executor costs no more than the files' readers.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``BLOCK_BYTES`` of text each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size, dtype=np.int64) // BLOCK_BYTES
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(int(a), int(b - a))


def text_bytes(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The texts as UTF-8, null as empty."""
    return pc.fill_null(batch.column(text), "").cast(pa.binary()).to_pylist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, end to end, and the number of words of each text."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = pc.list_flatten(parts)
    real = pc.not_equal(words, "")
    owner = pc.list_parent_indices(parts).filter(real).to_numpy()
    return words.filter(real), np.bincount(owner, minlength=len(texts))
