"""SentencePiece encoding and decoding through tables of distinct words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from rankwise.llm.common import blocks
from rankwise.session import ship_package

#: White space with the word after it: the longest stretch that a piece may lie in.
MARKED_WORD = re.compile("[ ▁]+[^ ▁]*")
#: Characters of distinct words that one task keeps; beyond that it starts a new table.
TABLE_CHARS = 8_000_000


def splits_at_markers(model: bytes) -> bool:
    """Whether texts can be segmented word by word with the same result as in one go.

    They can if no piece holds a white-space marker after another character and if
    the model neither rewrites text nor drops spaces.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec = proto.normalizer_spec
    return (spec.add_dummy_prefix and spec.escape_whitespaces and not spec.remove_extra_whitespaces
            and not spec.precompiled_charsmap and not proto.trainer_spec.treat_whitespace_as_suffix
            and any(p.piece == "▁" for p in proto.pieces) and not any(re.search("[^▁]▁", p.piece) for p in proto.pieces))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every text with begin and end ids.

    Returns one row per row of ``docs``: ``doc_id``, ``ids`` (all ids as little-endian
    unsigned 32-bit integers, the layout of token shards), ``n_tokens`` and
    ``decoded`` (the library's text for these ids). A null text counts as empty and
    has the two boundary ids.

    Each distinct marked word is segmented once per table and its ids are joined back
    at each place where it stands. A table lives in one task and is renewed when
    it has ``TABLE_CHARS`` characters. Models whose pieces may cross white space are
    given whole texts instead. The model file is read where the job is started.
    """
    ship_package(docs.sparkSession)
    model = Path(model_path).read_bytes()
    by_word = splits_at_markers(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (pieces.bos_id(), pieces.eos_id()))
        # A space that ends a text is a marker without a word; the library has no ids for an empty text.
        alone = np.array([pieces.piece_to_id("▁")], "<u4").tobytes()
        markers = {" ": alone, "▁": alone} if by_word else {}
        table, held = dict(markers), 0
        for batch in blocks(batches):
            ids = []
            for text in batch.column("text").fill_null("").to_pylist():
                # The first word gets the marker that the library puts before a text.
                words = [] if not text else MARKED_WORD.findall(" " + text) if by_word else [" " + text]
                new = [w for w in set(words) if w not in table]
                if new:
                    held += sum(map(len, new))
                    # The library itself adds the marker that is cut off here.
                    for word, found in zip(new, pieces.encode([w[1:] for w in new], num_threads=1)):
                        table[word] = np.array(found, "<u4").tobytes()
                ids.append(b"".join([begin, *map(table.__getitem__, words), end]))
                if held > TABLE_CHARS:
                    table, held = dict(markers), 0
            decoded = [pieces.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary()),
                                   "decoded": pa.array(decoded, pa.string())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encoded, "doc_id long, ids binary, decoded string")
            .select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded"))
