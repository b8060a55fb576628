"""From raw documents to token ids: toxicity, shared lines, near-duplicates, benchmark passages, encoding.

``run(spark, data_dir)`` applies the stages to ``documents``. Each stage's rows are
written to the shared scratch folder and read again by the next, so a lost executor
costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.common import stored
from rankwise.llm.decontamination import contamination
from rankwise.llm.line_dedup import drop_common_lines
from rankwise.llm.queries import PIECE_MODEL, table
from rankwise.llm.sentencepiece_table import encode
from rankwise.llm.simhash import near_duplicates
from rankwise.llm.toxicity import toxicity_score, train_toxicity


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` in ``document`` with a key in ``row``, written to storage so that every later read finds the same keys."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "numbered-documents")


def texts(rows: DataFrame) -> DataFrame:
    """The documents of :func:`numbered` for an operator: the row's key stands for the id."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, gives a probability below 0.3.

    All documents stay if the labels that match them don't include both toxic and harmless
    ones: there is nothing to tell them apart by.
    """
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs.select("doc_id", "text"), labels)
    return docs.where(toxicity_score(model)("text") < 0.3) if model.classes > 1 else docs


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    kept = drop_common_lines(docs.select("doc_id", "text", others), min_docs=10, min_chars=1)
    kept = kept.select(*["text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each SimHash group: the one with the smallest id, then the smallest text; rows without an id come last."""
    rows = numbered(docs)
    groups = near_duplicates(texts(rows), shingle=3, radius=2).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "document.text", "row")
    return rows.join(groups, "row").groupBy("component_id").agg(F.min_by("document", order).alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any ten-word window of the folder's ``benchmark``; each row is judged by its own text."""
    rows = numbered(docs)
    found = contamination(texts(rows), table(spark, data_dir, "benchmark"), window=10).where("n_hit > 0")
    return rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")


def to_piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``decoded`` with the SentencePiece model in ``TOKENIZER_DIR``."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece_ids", to_piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
