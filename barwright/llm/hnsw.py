"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) in flat arrays.

Each graph indexes one shard of bounded size. Construction and search are vectorized with NumPy
over batches of nodes or queries.
"""

from dataclasses import dataclass

import numpy as np

from barwright.llm.arrays import lengths_to_offsets

_NO_NODE = -1
_NODE_BATCH_SIZE = 128
# Nodes in the same insert batch cannot find each other, so keep batches small relative to the graph.
_NODES_PER_INSERT = 16
_EXPANSION_BATCH_SIZE = 8
_PAIR_BATCH_SIZE = 1024
_UNUSED = np.iinfo(np.int64).max
# Between these magnitudes, squared distances neither overflow nor underflow in float32.
_FLOAT32_SAFE_RANGE = (2.0**-32, 2.0**32)


@dataclass(frozen=True)
class Graph:
    """An HNSW index. Layer l holds the first `layer_sizes[l]` nodes, so node 0 is the entry point.

    `neighbours` concatenates the adjacency lists of all layers, with `2 * degree` slots per node in
    layer 0 and `degree` slots in higher layers. Unused slots hold -1. `vectors` are stored as
    float32 when the conversion is lossless.
    """

    vectors: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, build_beam: int) -> "Graph":
        """Build the graph in batches from `vectors`, which must be distinct and in random order.

        The random order makes the first 1 / `degree` of each layer a random sample for the next.
        Neighbours are found by searching the partial graph, so each node is compared with few others.
        """
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        empty_links = np.full(degree * (sizes[0] + sum(sizes)), _NO_NODE, np.int32)
        graph = cls(
            _downcast_if_lossless(vectors),
            degree,
            np.array(sizes, np.int32),
            empty_links,
        )
        num_inserted = 1
        for top_level in reversed(range(len(sizes))):
            while num_inserted < sizes[top_level]:
                batch_size = min(
                    num_inserted // _NODES_PER_INSERT + 1, _NODE_BATCH_SIZE
                )
                nodes = np.arange(
                    num_inserted, min(num_inserted + batch_size, sizes[top_level])
                )
                graph._insert(nodes, top_level, build_beam)
                num_inserted += len(nodes)
        return graph

    def layer(self, level: int) -> np.ndarray:
        widths = np.where(
            np.arange(len(self.layer_sizes)), self.degree, 2 * self.degree
        )
        offsets = lengths_to_offsets(widths * self.layer_sizes)
        return self.neighbours[offsets[level] : offsets[level + 1]].reshape(
            -1, widths[level]
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `beam_width` approximate nearest neighbours per query, with squared distances.

        Results are padded with -1 and infinity. Distances are computed in float64, regardless of
        the precision used for the traversal.
        """
        batches = np.split(
            queries, range(_NODE_BATCH_SIZE, len(queries), _NODE_BATCH_SIZE)
        )
        nodes = np.concatenate(
            [
                self._descend(_downcast_if_lossless(batch), 0, beam_width)[0]
                for batch in batches
            ]
        )
        query_ids, slots = np.nonzero(nodes != _NO_NODE)
        distances = np.full(nodes.shape, np.inf)
        distances[query_ids, slots] = self._distances(
            queries.astype(float), query_ids, nodes[query_ids, slots]
        )
        return nodes, distances

    def _insert(self, nodes: np.ndarray, top_level: int, beam_width: int) -> None:
        """Link each of `nodes` bidirectionally to `degree` nearby nodes on each of its layers."""
        for level, candidates in enumerate(
            self._descend(self.vectors[nodes], top_level, beam_width)
        ):
            links = self.layer(level)
            selected = _select_diverse_neighbours(
                self.vectors, nodes, candidates, self.degree
            )
            links[nodes, : selected.shape[1]] = selected
            rows, slots = np.nonzero(selected != _NO_NODE)
            _add_links(self.vectors, links, selected[rows, slots], nodes[rows])

    def _descend(
        self, queries: np.ndarray, max_beam_level: int, beam_width: int
    ) -> list[np.ndarray]:
        """Return beam search results for layers 0 to `max_beam_level`. Higher layers are greedy."""
        entry_points = np.zeros(len(queries), np.int64)
        results = []
        for level in reversed(range(len(self.layer_sizes))):
            width = beam_width if level <= max_beam_level else 1
            results.insert(0, self._search_layer(queries, entry_points, level, width))
            entry_points = results[0][:, 0]
        return results[: max_beam_level + 1]

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ):
        """Run a best-first search, expanding each query's nearest few unexpanded nodes per step.

        Each beam is a sorted row of packed integers. From high bits to low, each holds the leading
        bits of a distance, a node id, and a flag that is set once the node has been expanded.
        """
        links = self.layer(level)
        low_mask = (2 << len(links).bit_length()) - 1
        beams = np.full((len(queries), beam_width), _UNUSED)
        visited = np.zeros(len(queries) * len(links), bool)
        pairs = np.arange(len(queries)) * len(links) + entry_points
        while True:
            visited[pairs] = True
            query_ids = pairs // len(links)
            node_ids = pairs - query_ids * len(links)
            keys = (
                self._distances(queries, query_ids, node_ids).view(np.int64) & ~low_mask
                | node_ids << 1
            )
            is_closer = keys < beams[:, -1].take(query_ids)
            beams = np.sort(
                _append_to_rows(beams, query_ids[is_closer], keys[is_closer], _UNUSED)
            )[:, :beam_width]

            query_ids, slots = np.nonzero(beams & 1 == 0)
            if not len(query_ids):
                return np.where(beams == _UNUSED, _NO_NODE, (beams & low_mask) >> 1)
            should_expand = _rank_within_row(query_ids) < _EXPANSION_BATCH_SIZE
            query_ids = query_ids[should_expand]
            slots = slots[should_expand]
            beams[query_ids, slots] |= 1
            neighbours = links.take((beams[query_ids, slots] & low_mask) >> 1, 0)
            pairs = query_ids[:, None] * len(links) + neighbours
            pairs = np.sort(pairs[(neighbours != _NO_NODE) & ~visited.take(pairs)])
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]

    def _distances(
        self, queries: np.ndarray, query_ids: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Compute each query-node pair's squared distance, in batches that fit in the CPU cache."""
        distances = np.empty(len(node_ids))
        for start in range(0, len(node_ids), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            distances[batch] = _squared_norms(
                self.vectors.take(node_ids[batch], 0)
                - queries.take(query_ids[batch], 0)
            )
        return distances


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast `vectors` to float32 if that is lossless and in the safe range, else return them as is."""
    magnitudes = np.abs(vectors).max(axis=1)
    if (
        magnitudes.min() < _FLOAT32_SAFE_RANGE[0]
        or magnitudes.max() > _FLOAT32_SAFE_RANGE[1]
    ):
        return vectors
    downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _rank_within_row(rows: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank among equal entries. `rows` must be sorted ascending."""
    return np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows)).take(rows)


def _append_to_rows(
    table: np.ndarray, rows: np.ndarray, values: np.ndarray, fill_value
) -> np.ndarray:
    """Return `table` with `values` appended to the ascending `rows`, padded with `fill_value`."""
    slots = _rank_within_row(rows)
    new_columns = np.full(
        (len(table), slots.max(initial=-1) + 1), fill_value, table.dtype
    )
    new_columns[rows, slots] = values
    return np.hstack([table, new_columns])


def _add_links(
    vectors: np.ndarray, links: np.ndarray, sources: np.ndarray, targets: np.ndarray
):
    """Append `targets` to the adjacency lists of their `sources`, pruning lists that overflow."""
    max_degree = links.shape[1]
    order = np.argsort(sources, kind="stable")
    nodes, rows = np.unique(sources[order], return_inverse=True)
    adjacency = _append_to_rows(links[nodes], rows, targets[order], _NO_NODE)
    adjacency = np.take_along_axis(
        adjacency, np.argsort(adjacency == _NO_NODE, axis=1, kind="stable"), 1
    )
    links[nodes], degrees = adjacency[:, :max_degree], (adjacency != _NO_NODE).sum(
        axis=1
    )
    for degree in np.unique(degrees[degrees > max_degree]):
        to_prune = degrees == degree
        links[nodes[to_prune]] = _select_diverse_neighbours(
            vectors, nodes[to_prune], adjacency[to_prune, :degree], max_degree
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
):
    """Select neighbours nearest first, pruning those closer to a selected one than to the node.

    This HNSW heuristic spreads links in different directions so that they reach other clusters.
    Any remaining slots are filled with the nearest pruned candidates.
    """
    rows = np.arange(len(nodes))
    num_candidates = candidates.shape[1]
    distances = np.empty(candidates.shape)
    occludes = np.empty((len(nodes), num_candidates, num_candidates), bool)
    batch_size = _PAIR_BATCH_SIZE // num_candidates + 1
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        offsets = vectors.take(candidates[batch], 0) - vectors[nodes[batch], None]
        dot_products = offsets @ offsets.swapaxes(1, 2).copy()
        distances[batch] = squared_norms = dot_products.diagonal(0, 1, 2)
        occludes[batch] = dot_products > squared_norms[:, :, None] / 2

    excluded = candidates == _NO_NODE
    order = np.lexsort((distances, excluded))
    pruned = np.empty(order.shape, bool)
    for rank, slots in enumerate(order.T):
        pruned[:, rank] = excluded[rows, slots]
        excluded |= occludes[rows, slots] & ~pruned[:, rank, None]
    selected = np.take_along_axis(
        order, np.argsort(pruned, kind="stable")[:, :max_neighbours], 1
    )
    return np.take_along_axis(candidates, selected, 1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
