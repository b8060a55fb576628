"""Token counts that follow edits without encoding a document anew."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import blocks
from rankwise.session import ship_package

#: The split pattern of the rank files: tokens never cross the borders of its matches (pre-tokens).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens per leaf of a new tree.
LEAF = 64
#: A border between pre-tokens depends on no more than this many characters after it.
CONTEXT = 2
TABLE_CHARS = 8_000_000


class Counter:
    """Tokens per pre-token; each distinct one is encoded once per table."""

    def __init__(self, ranks: bytes):
        pairs = map(bytes.split, ranks.splitlines())
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.pattern = regex.compile(PATTERN)
        self.table: dict[str, int] = {}
        self.held = 0

    def count(self, parts: list[str]) -> list[int]:
        if self.held > TABLE_CHARS:
            self.table, self.held = {}, 0
        for part in set(parts).difference(self.table):
            self.held += len(part)
            self.table[part] = len(self.encoding.encode_ordinary(part))
        return [self.table[p] for p in parts]


def _sums(values: list[int], slots: int) -> np.ndarray:
    """The values in order, dealt evenly into ``slots`` sums."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(totals[np.arange(slots + 1) * len(values) // slots])


class Tree:
    """Characters and tokens of a text in a binary tree of sums: node i has the children 2i and 2i + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.leaves = nodes.shape[1] // 2

    @classmethod
    def build(cls, text: str, counter: Counter) -> Tree:
        parts = counter.pattern.findall(text)
        leaves = 1 << max(0, (len(parts) - 1) // LEAF).bit_length()
        tree = cls(np.zeros((2, 2 * leaves), np.int64))
        tree.put(0, leaves, parts, counter)
        return tree

    def put(self, first: int, end: int, parts: list[str], counter: Counter) -> None:
        """Give the leaves from ``first`` to ``end`` these pre-tokens and update the sums above them."""
        a, b = first + self.leaves, end + self.leaves
        self.nodes[:, a:b] = _sums(list(map(len, parts)), end - first), _sums(counter.count(parts), end - first)
        while a > 1:
            a, b = a // 2, (b - 1) // 2 + 1
            self.nodes[:, a:b] = self.nodes[:, 2 * a:2 * b:2] + self.nodes[:, 2 * a + 1:2 * b:2]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if start + self.nodes[0, node] <= place and self.nodes[0, node + 1]:
                start += int(self.nodes[0, node])
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, start: int, end: int, replacement: str, counter: Counter) -> tuple[str, int]:
        """Replace ``text[start:end]``. Returns the new text and how many of its characters were split and encoded."""
        new = text[:start] + replacement + text[end:]
        first, begin = self.leaf_at(max(0, start - CONTEXT - 1))
        if begin > max(0, start - CONTEXT - 1):
            first, begin = 0, 0
        last, border = self.leaf_at(end)
        border += int(self.nodes[0, last + self.leaves])
        shift, parts, at = len(replacement) - (end - start), [], begin
        for match in counter.pattern.finditer(new, begin):
            parts.append(match[0])
            at = match.end()
            while at > border + shift and last + 1 < self.leaves:
                last += 1
                border += int(self.nodes[0, last + self.leaves])
            if at == border + shift and at >= start + len(replacement):
                break
        self.put(first, last + 1 if at < len(new) else self.leaves, parts, counter)
        return new, at - begin


_TREE = "tree array<array<int>>"


def token_trees(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``text`` and ``tree`` of every row; the first sum of ``tree[1]`` below the root is the token count.

    ``tree`` holds characters (0) and tokens (1) of each node. Null texts count as empty. The
    rank file is read where the job is started.
    """
    ship_package(docs.sparkSession)
    ranks = Path(ranks_path).read_bytes()

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks)
        for batch in blocks(batches):
            texts = batch.column("text").fill_null("")
            trees = [Tree.build(t, counter).nodes.tolist() for t in texts.to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": texts, "tree": pa.array(trees, _NODES)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(built, f"doc_id long, text string, {_TREE}")


def n_tokens(tree: str = "tree") -> Column:
    """Token count of a tree: its root's sum."""
    return F.col(tree)[1][1].cast("long")


def apply_edits(trees: DataFrame, ranks_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``edits`` (array of ``start``, ``end``, ``replacement``) to rows of ``token_trees`` and keep their sums right.

    Edits are made in order, each on the text that the one before has left; places are in
    characters and are cut to the text's length. Null edits, or a null in one, change nothing.
    Returns ``doc_id``, ``text``, ``tree``, the columns in ``keep`` and ``n_encoded``, the characters that were
    encoded again: the leaves that an edit touches, with a little context, up to where old and new
    borders meet.
    """
    ship_package(trees.sparkSession)
    ranks = Path(ranks_path).read_bytes()

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks)
        for batch in blocks(batches):
            rows = []
            for text, nodes, edits in zip(*[batch.column(c).to_pylist() for c in ("text", "tree", "edits")]):
                tree, n = Tree(np.array(nodes, np.int64)), 0
                for e in edits or []:
                    if e and None not in e.values():
                        start = min(max(0, e["start"]), len(text))
                        text, seen = tree.edit(text, start, min(max(start, e["end"]), len(text)), e["replacement"], counter)
                        n += seen
                rows.append((text, tree.nodes.tolist(), n))
            texts, found, n = zip(*rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                   "tree": pa.array(found, _NODES), "n_encoded": pa.array(n, pa.int64()),
                                   **{c: batch.column(c) for c in keep}})

    rows = trees.select("doc_id", "text", "tree", "edits", *keep)
    kept = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(edited, f"doc_id long, text string, {_TREE}, n_encoded long{kept}")


_NODES = pa.list_(pa.list_(pa.int32()))
