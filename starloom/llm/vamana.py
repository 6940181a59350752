"""Batched construction and search of one shard's Vamana graph (Subramanya et al., NeurIPS 2019).

`edges` is an adjacency list with one row per point plus an empty sentinel row at the end. Unused
slots hold -1, which indexes the sentinel row.
"""

from __future__ import annotations

import numpy as np

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 64
_EXHAUSTED = np.uint64((1 << 64) - 1)


def build_graph(
    points: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_degree` out-edges for each of the distinct `points`, and entry points that reach them all.

    Points are inserted in random order. For each one, the nodes expanded by a beam search are pruned
    to select its neighbours, and each neighbour gets a reverse edge.
    """
    order = np.random.default_rng(0).permutation(len(points))
    edges = np.full((len(points) + 1, max_degree), -1, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = order[
            num_inserted : num_inserted + min(_BATCH_SIZE, 1 + num_inserted // 4)
        ]
        _, expanded = beam_search(
            points,
            edges,
            order[: min(num_inserted, _NUM_ENTRY_POINTS)],
            points[batch],
            beam_width,
        )
        edges[batch] = _robust_prune(points, batch, expanded, max_degree, alpha)
        _add_reverse_edges(points, edges, batch, alpha)
        num_inserted += len(batch)
    return edges, _find_entry_points(edges, order[:_NUM_ENTRY_POINTS])


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam_width` nearest points found and all expanded nodes for each query.

    Each beam entry packs a distance, a point index and an "expanded" flag (the lowest bit) into one
    integer, so a single sort merges in the new neighbours.
    """
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(edges)), bool)
    seen[:, -1] = True
    beam = np.empty((len(queries), 0), np.uint64)
    expanded = []
    neighbours = np.tile(entry_points, (len(queries), 1))
    while True:
        row, column = np.nonzero(~seen[rows[:, None], neighbours])
        new_nodes = neighbours[row, column]
        seen[row, new_nodes] = True
        deltas = points[new_nodes] - queries[row]
        distances = np.einsum("ij,ij->i", deltas, deltas).view(np.uint32)
        candidates = np.full(neighbours.shape, _EXHAUSTED)
        candidates[row, column] = (
            distances.astype(np.uint64) << 32 | new_nodes.astype(np.uint64) << 1
        )
        beam = np.sort(np.hstack([beam, candidates]))[:, :beam_width]
        nearest = (beam & 1).argmin(axis=1)
        selected = beam[rows, nearest]
        if (selected & 1).all():
            return beam.astype(np.int32) >> 1, np.column_stack(expanded)
        expanded.append(np.where(selected & 1, -1, selected.astype(np.int32) >> 1))
        beam[rows, nearest] |= 1
        neighbours = edges[expanded[-1]]


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select the nearest candidate and prune those `alpha` times closer to it than to the node.

    Candidates closer to the node than to any selected neighbour take priority, so a dense cluster
    cannot use up the edges that lead out of it. A third of the slots are reserved for reverse edges.
    """
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes][:, None]
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    distances = np.einsum("ijj->ij", dot_products)
    distance_ranks = distances.argsort(axis=1).argsort(axis=1)
    dist_to_selected = np.where(candidates < 0, 0, np.float32(np.inf))
    selected = np.full((len(nodes), max_degree), -1, np.int32)
    for slot in range(max_degree - max_degree // 3):
        is_pruned = alpha**2 * dist_to_selected <= distances
        best = (
            distance_ranks
            + candidates.shape[1] * ((dist_to_selected <= distances) + 2 * is_pruned)
        ).argmin(axis=1)
        selected[:, slot] = np.where(is_pruned[rows, best], -1, candidates[rows, best])
        dist_to_selected = np.minimum(
            dist_to_selected,
            distances + distances[rows, best, None] - 2 * dot_products[rows, best],
        )
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, alpha: float
) -> None:
    """Add reverse edges from the neighbours of `batch`, then prune nodes that exceed the maximum degree."""
    max_degree = edges.shape[1]
    row, column = np.nonzero(edges[batch] >= 0)
    nodes, node_indices = np.unique(edges[batch[row], column], return_inverse=True)
    reverse_edges = np.full((len(nodes), len(batch)), -1, np.int32)
    reverse_edges[node_indices, row] = batch[row]
    merged = np.sort(np.hstack([edges[nodes], reverse_edges]))[:, ::-1]
    edges[nodes] = merged[:, :max_degree]
    degrees = (merged >= 0).sum(axis=1)
    to_prune = np.argsort(-degrees)[: np.count_nonzero(degrees > max_degree)]
    for start in range(0, len(to_prune), _BATCH_SIZE):
        chunk = to_prune[start : start + _BATCH_SIZE]
        edges[nodes[chunk]] = _robust_prune(
            points, nodes[chunk], merged[chunk, : degrees[chunk[0]]], max_degree, alpha
        )


def _find_entry_points(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return `entry_points` plus any points that pruning left unreachable from them."""
    reached = np.zeros(len(edges), bool)
    frontier = np.append(entry_points, -1)
    while frontier.size:
        reached[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~reached[frontier]]
    return np.concatenate([entry_points, np.flatnonzero(~reached)])
