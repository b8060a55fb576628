"""One job per corpus operator: ``job(spark, data_dir)`` over the folder's tables, with production parameters.

Texts and spans are returned as digests, so that results of two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.decontamination import contamination
from rankwise.llm.graph_search import nearest
from rankwise.llm.lexical_search import lexical_search
from rankwise.llm.line_dedup import drop_common_lines
from rankwise.llm.quality import quality_score, train_quality
from rankwise.llm.secrets import findings, scan_into
from rankwise.llm.sentencepiece_table import encode
from rankwise.llm.simhash import near_duplicates
from rankwise.llm.substring_dedup import drop_repeated_passages
from rankwise.llm.topk import exact_top_k
from rankwise.llm.toxicity import toxicity_score, train_toxicity
from rankwise.session import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and a digest of the others."""
    kept = drop_common_lines(table(spark, data_dir, "documents").select("doc_id", "text"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash over three-word shingles and the group linked by two or fewer bits."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside ten-word benchmark windows and the items that they come from."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids and a digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode(table(spark, data_dir, "documents"), model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def in_fold(modulus: int, remainder: int) -> Column:
    """Whether a document belongs to the held-out fold: its id's checksum has this remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: probability that it is worth training on; one fifth of the ids is never learned from."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold(5, 0)
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _scored(docs, held_out, quality_score(train_quality(docs, labels))("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: probability that it is toxic; one quarter of the ids is never learned from."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold(4, 2)
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _scored(docs, held_out, toxicity_score(train_toxicity(docs, labels))("text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the highest inner product."""
    return exact_top_k(table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def secret_spans(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Per document: passwords and tokens assigned in its text, access key ids and long hexadecimal strings.

    Texts that an earlier run entered into the folder ``ledger`` are not scanned again (default: a new ledger).
    """
    docs = table(spark, data_dir, "documents")
    found = findings(docs, scan_into(docs, ledger or scratch_path(spark, "secret-ledger")))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words in twenty-word windows that stand earlier in the corpus, and a digest of the others."""
    kept = drop_repeated_passages(table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item the ten documents that match its terms best."""
    return lexical_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the five nearest others by cosine, as a graph search finds them."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)
