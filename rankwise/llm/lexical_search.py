"""Ranked lexical search the other way round: every document is streamed past an index of the items that look for it."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import blocks, split_words, stored
from rankwise.llm.decontamination import folded
from rankwise.llm.toplists import TopLists, answered, merged
from rankwise.session import ship_package

#: Scores, and postings behind them, that a task holds at once.
CELLS = 1 << 21
#: Weight of a document's length, in percent, and how fast repeated terms lose weight, in thousandths.
LENGTH_PERCENT = 90
SATURATION = 8


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For each item the ``k`` documents that match its terms best.

    Terms are runs of ASCII letters (in lower case), digits and non-ASCII characters. A document's score
    is the sum over the item's distinct terms of the term's weight, which falls with the number of documents that
    hold it, times its saturated frequency, which falls with the document's length; all in whole numbers.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: only documents with a score above 0,
    ties by the smaller id. Null and empty texts have no terms. The texts of repeated item ids make one item; items
    without an id or a term have no rows. Repeated documents are ranked row by row; documents without
    an id count in all statistics but aren't returned.

    Items go to the tasks in blocks of bounded size. Each document's counts of their terms are stored
    once; with the corpus statistics they are then streamed through the block's index, and each task keeps
    a short list per item.
    """
    ship_package(docs.sparkSession)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, counts = split_words(folded(batch.column("text")))
            yield pa.record_batch({"item_id": batch.column("item_id").take(pa.array(np.repeat(np.arange(len(counts)), counts))), "term": words})

    terms = (items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
             .mapInArrow(listed, "item_id long, term string").groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return answered(stored(terms, "item-terms"), "item_id", "terms", lambda block: _ranked(docs, block, k))


def _ranked(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """:func:`lexical_search` for one block of items with their distinct ``terms``."""
    flat = pc.list_flatten(items["terms"]).combine_chunks().dictionary_encode()
    vocabulary, term = flat.dictionary, flat.indices.to_numpy()
    # For each term the items that hold it, end to end.
    order = np.argsort(term, kind="stable")
    holders = pc.list_parent_indices(items["terms"]).to_numpy()[order]
    n_holders = np.bincount(term, minlength=len(vocabulary))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, length = split_words(folded(batch.column("text")))
            words = words.dictionary_encode()
            known = pc.fill_null(pc.index_in(words.dictionary, vocabulary), -1).to_numpy()
            found = known[words.indices.to_numpy()]
            doc = np.repeat(np.arange(len(length)), length)[found >= 0]
            cell, times = np.unique(doc * len(vocabulary) + found[found >= 0], return_counts=True)
            ends = np.searchsorted(cell, np.arange(len(length) + 1) * len(vocabulary)).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "length": pa.array(length, pa.int64()),
                                   "terms": pa.ListArray.from_arrays(ends, pa.array(cell % max(1, len(vocabulary)), pa.int32())),
                                   "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))})

    counts = stored(docs.mapInArrow(counted, "doc_id long, length long, terms array<int>, times array<int>"), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row for each term of the block at most.
    spread = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[spread["term"].to_numpy()] = spread["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    names = items.select(["item_id"])
    start = np.cumsum(n_holders) - n_holders

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = TopLists(len(items), k)
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            size = pc.list_value_length(batch.column("terms")).to_numpy()
            doc, length = np.repeat(np.arange(len(size)), size), batch.column("length").to_numpy()
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * n_docs // max(1, n_terms)
            gain = weight[terms] * (1_000_000_000 * times // (1000 * times + SATURATION * norm[doc]))
            work = np.cumsum(np.bincount(doc, n_holders[terms], len(size)) + len(items))
            for low, high in _runs(work):
                some = slice(*np.searchsorted(doc, [low, high]))
                n = n_holders[terms[some]]
                at = np.repeat(start[terms[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                score = np.zeros((len(items), high - low), np.int64)
                np.add.at(score.ravel(), holders[at] * (high - low) + np.repeat(doc[some] - low, n), np.repeat(gain[some], n))
                lists.add(np.arange(len(items)), np.where(score > 0, score, lists.none), batch.column("doc_id").to_numpy()[low:high])
        yield from lists.rows(names)

    found = merged(counts.mapInArrow(scored, "item_id long, id long, score long"), ["item_id"], k)
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def _runs(work: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents whose running total of ``work`` grows by about ``CELLS``."""
    cuts = np.flatnonzero(np.diff(work // CELLS, prepend=-1))
    yield from zip(cuts.tolist(), [*cuts[1:].tolist(), len(work)])
