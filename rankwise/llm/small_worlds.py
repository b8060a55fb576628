"""Hierarchical navigable small-world graphs over unit vectors, as flat neighbour arrays.

Nodes are stored in the order of their levels: layer ``l`` is a graph over the
first ``sizes[l]`` nodes, so each layer is one integer matrix with a row of
neighbours per node. Many nodes are searched for at once, one step of all their
searches per pass over the arrays.
"""

from __future__ import annotations

import numpy as np

#: Neighbours that a new node picks, and those that a node can hold in each layer once others have picked it.
PICKS = 16
LINKS = 32
#: Candidates that a search keeps while the graph is built.
BUILD_WIDTH = 64
#: Nodes inserted or searched for at once.
STEP = 256


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour matrices from the top layer down to the one with all ``vectors``; -1 is no neighbour.

    Any prefix of ``vectors`` must be a fair sample of them: higher layers are prefixes.
    """
    sizes = [len(vectors)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // PICKS + 1)
    layers: list[np.ndarray] = []
    done = 0
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, np.int32)
        if layers:
            links[:done] = layers[-1]
        while done < size:
            until = min(size, done + max(1, min(done, STEP)))
            _insert(links, vectors, layers, done, until)
            done = until
        layers.append(links)
    return layers


def search(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, nearest first, and their inner products; -1 is no node."""
    start = np.zeros(len(queries), np.int64)
    for links in layers[:-1]:
        start = _beam(links, vectors, queries, start, 1)[0][:, 0]
    return _beam(layers[-1], vectors, queries, start, width)


def _beam(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer from one node each: visit the nearest open node until none is among the best ``width``."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    seen[rows, start] = True
    node = np.full((len(queries), width), -1, np.int64)
    near = np.full((len(queries), width), -np.inf, np.float32)
    open_ = np.zeros((len(queries), width), bool)
    node[:, 0], near[:, 0], open_[:, 0] = start, np.einsum("qd,qd->q", queries, vectors[start]), True
    while len(rows := rows[open_[rows].any(axis=1)]):
        at = np.where(open_[rows], near[rows], -np.inf).argmax(axis=1)
        open_[rows, at] = False
        found = links[node[rows, at]].astype(np.int64)
        fresh = ~seen[rows[:, None], found]
        seen[rows[:, None], found] = True
        score = np.matmul(vectors[found], queries[rows, :, None])[:, :, 0]
        score[~fresh] = -np.inf
        all_near = np.concatenate([near[rows], score], axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[rows] = np.take_along_axis(all_near, best, 1)
        node[rows] = np.take_along_axis(np.concatenate([node[rows], found], axis=1), best, 1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], fresh], axis=1), best, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    near = np.take_along_axis(near, order, 1)
    return np.where(near > -np.inf, np.take_along_axis(node, order, 1), -1), near


def _insert(links: np.ndarray, vectors: np.ndarray, above: list[np.ndarray], first: int, until: int) -> None:
    """Link the nodes ``first`` to ``until`` of one layer to near nodes, and those back to them."""
    new = vectors[first:until]
    ids = np.arange(first, until)
    among = new @ new.T
    np.fill_diagonal(among, -np.inf)
    node = np.broadcast_to(ids, among.shape)
    if first:
        found, near = search([*above, links[:first]], vectors, new, BUILD_WIDTH)
        node, among = np.concatenate([found, node], axis=1), np.concatenate([near, among], axis=1)
    links[first:until, :PICKS] = _spread(vectors, new, node, among, PICKS)

    # The other way round: each node named gets the new ones that named it, the nearest first.
    source, target = np.repeat(ids, PICKS), links[first:until, :PICKS].ravel().astype(np.int64)
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ed,ed->e", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    source, target, rank = (x[rank < LINKS] for x in (source, target, rank))
    named, row = np.unique(target, return_inverse=True)
    offered = np.full((len(named), LINKS), -1, np.int64)
    offered[row, rank] = source
    offered[(offered[:, :, None] == links[named][:, None, :]).any(axis=2)] = -1
    for i in range(0, len(named), STEP):
        at = named[i:i + STEP]
        node = np.concatenate([links[at], offered[i:i + STEP]], axis=1).astype(np.int64)
        near = np.matmul(vectors[node], vectors[at][:, :, None])[:, :, 0]
        near[node < 0] = -np.inf
        links[at] = _spread(vectors, vectors[at], node, near, LINKS)


def _spread(vectors: np.ndarray, centre: np.ndarray, node: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours in different directions: a candidate nearer to a chosen one than to the centre comes last."""
    width = min(node.shape[1], BUILD_WIDTH)
    order = np.argsort(-near, axis=1, kind="stable")[:, :width]
    node, near = np.take_along_axis(node, order, 1), np.take_along_axis(near, order, 1)
    there = near > -np.inf
    around = vectors[node]
    mutual = np.matmul(around, around.transpose(0, 2, 1))
    free, chosen = there.copy(), np.zeros_like(there)
    for i in range(width):
        chosen[:, i] = free[:, i] & (chosen.sum(axis=1) < most)
        free &= ~(chosen[:, i, None] & (mutual[:, i] > near))
    first = np.argsort(np.where(chosen, 0, np.where(there, 1, 2)), axis=1, kind="stable")[:, :most]
    kept = np.where(np.take_along_axis(there, first, 1), np.take_along_axis(node, first, 1), -1)
    return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=-1)
