"""Vectorized construction and search of a single shard's proximity graph.

Similarity is the inner product: larger means nearer. A graph is a matrix with one adjacency list per
row, padded with -1. Node 0 is the entry point for every search.
"""

import numpy as np

_MAX_BATCH_SIZE = 256
_EMPTY_ENTRY = 0x7FFFFFFF << 32


def to_scaled_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32, scaled by a common factor so their inner products cannot overflow."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph by inserting points in order, in batches of at most an eighth of its current size.

    Each new node links to up to `degree` of the nodes visited while searching for it, and reverse edges
    are added. A node is re-pruned when its out-degree exceeds twice `degree`. Finally, each node is
    linked to the next to guarantee that all nodes are reachable.
    """
    graph = np.full((len(points), 2 * degree), -1, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + np.clip(n_inserted // 8, 1, _MAX_BATCH_SIZE), len(points)),
        )
        visited = beam_search(points, graph, points[new_nodes], beam_width)[1]
        graph[new_nodes, :degree] = robust_prune(
            points, new_nodes, visited, degree, alpha
        )
        _add_reverse_edges(points, graph, new_nodes, degree, alpha)
        n_inserted += len(new_nodes)
    next_nodes = np.roll(np.arange(len(points), dtype=np.int32), -1)
    return np.column_stack(
        [
            graph,
            np.where(
                (graph == next_nodes[:, None]).any(axis=1), np.int32(-1), next_nodes
            ),
        ]
    )


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam_width` nearest nodes found and the nodes visited for each query, both padded with -1.

    Each step expands the nearest open (unvisited) node in the beam, until none remain.
    """
    # The extra column marks the -1 padding as already seen, so it never enters the beam.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [0, -1]] = True
    entries = np.full((len(queries), beam_width + graph.shape[1]), _EMPTY_ENTRY)
    entries[:, 0] = _encode_open_entries(queries @ points[0], 0)
    visited = []
    while len(
        active_rows := np.flatnonzero(
            (is_open := entries[:, :beam_width] & 1).any(axis=1)
        )
    ):
        positions = is_open[active_rows].argmax(axis=1)
        entries[active_rows, positions] -= 1
        visited.append(np.full(len(queries), -1))
        visited[-1][active_rows] = _decode_node_ids(entries[active_rows, positions])
        neighbours = graph[visited[-1][active_rows]]
        row, slot = np.nonzero(~seen[active_rows[:, None], neighbours])
        query_indices = active_rows[row]
        nodes = neighbours[row, slot]
        seen[query_indices, nodes] = True
        entries[:, beam_width:] = _EMPTY_ENTRY
        similarity = np.einsum(
            "ij,ij->i", points.take(nodes, axis=0), queries.take(query_indices, axis=0)
        )
        entries[query_indices, beam_width + slot] = _encode_open_entries(
            similarity, nodes
        )
        entries.sort(axis=1)
    return _decode_node_ids(entries[:, :beam_width]), np.column_stack(visited)


def _encode_open_entries(similarity: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    """Bit-pack similarity, node id and an open flag (lowest bit) into int64 beam entries that sort nearest first."""
    bits = (-similarity).view(np.int32)
    return (
        (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | (nodes + 1) << 1 | 1
    )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return ((entries & 0xFFFFFFFF) >> 1) - 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` neighbours from each node's candidates, nearest first.

    A candidate is pruned if a selected neighbour is at least `alpha` times closer to it than the node is.
    Distances are between normalized vectors, since by inner product one large-norm vector would prune all others.
    """
    rows = np.arange(len(nodes))
    vectors = points.take(np.column_stack([candidates, nodes]), axis=0)
    inner_products = vectors @ vectors.transpose(0, 2, 1)
    norms = np.sqrt(inner_products.diagonal(axis1=1, axis2=2)) + 1e-15

    def squared_distances_from(index: np.ndarray | int) -> np.ndarray:
        return 2 - 2 * inner_products[rows, index, :-1] / (
            norms[rows, index, None] * norms[:, :-1]
        )

    similarity = np.where(candidates < 0, -np.inf, inner_products[:, -1, :-1])
    node_sq_distances = squared_distances_from(-1)
    selected = np.empty((len(nodes), degree), np.int32)
    for slot in range(degree):
        nearest = similarity.argmax(axis=1)
        selected[:, slot] = np.where(
            similarity[rows, nearest] > -np.inf, candidates[rows, nearest], -1
        )
        similarity[
            alpha**2 * squared_distances_from(nearest) <= node_sq_distances
        ] = -np.inf
        similarity[rows, nearest] = -np.inf
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    row, slot = np.nonzero(graph[new_nodes] >= 0)
    order = np.argsort(graph[new_nodes[row], slot], kind="stable")
    edge_sources = new_nodes[row[order]]
    edge_targets = graph[new_nodes[row], slot][order]
    targets, first_indices, inverse = np.unique(
        edge_targets, return_index=True, return_inverse=True
    )
    positions = (
        (graph[targets] >= 0).sum(axis=1)[inverse]
        + np.arange(len(edge_targets))
        - first_indices[inverse]
    )

    max_degree = graph.shape[1]
    neighbours = np.pad(
        graph[targets],
        ((0, 0), (0, max(positions.max() + 1 - max_degree, 1))),
        constant_values=-1,
    )
    neighbours[inverse, positions] = edge_sources
    graph[targets] = neighbours[:, :max_degree]
    overflow_rows = np.flatnonzero(neighbours[:, max_degree] >= 0)
    for start in range(0, len(overflow_rows), _MAX_BATCH_SIZE):
        batch = overflow_rows[start : start + _MAX_BATCH_SIZE]
        graph[targets[batch]] = -1
        graph[targets[batch], :degree] = robust_prune(
            points, targets[batch], neighbours[batch], degree, alpha
        )
