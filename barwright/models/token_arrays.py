"""Vectorized, memory-bounded NumPy routines for encoding bars and predicting the next token.

Tokens are identified here by their index in the model's sorted token list.
"""

from dataclasses import dataclass

import numpy as np

# Distances are computed in tiles of _TILE bars by _TILE tokens.
_TILE = 512
_VOTES_AT_ONCE = 2**21


def nearest(bars: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest centroid and the squared distance to it for each bar.

    A matrix product prunes each tile to a few candidate centroids. Their distances are then
    computed directly, so that ties resolve to the lowest index.
    """
    indices = np.zeros(len(bars), np.int64)
    min_distances = np.full(len(bars), np.inf)
    bar_sq_norms, centre_sq_norms = (
        np.square(points).sum(axis=1) for points in (bars, centres)
    )
    # Shrink the norms by more than the rounding error so the expanded square is a lower bound.
    shrink_factor = 1 - 1e-12
    left = np.column_stack([bars, np.ones(len(bars)), shrink_factor * bar_sq_norms])
    right = np.column_stack(
        [-2 * centres, shrink_factor * centre_sq_norms, np.ones(len(centres))]
    )
    for bar_start in range(0, len(bars), _TILE):
        tile = slice(bar_start, bar_start + _TILE)
        for centre_start in range(0, len(centres), _TILE):
            lower_bounds = left[tile] @ right[centre_start : centre_start + _TILE].T
            upper_bounds = np.square(
                bars[tile] - centres[centre_start + lower_bounds.argmin(axis=1)]
            ).sum(axis=1)
            candidates = np.flatnonzero(
                lower_bounds <= np.minimum(upper_bounds, min_distances[tile])[:, None]
            )
            bar_idx, centre_idx = np.divmod(candidates, lower_bounds.shape[1])
            bar_idx = bar_idx + bar_start
            centre_idx = centre_idx + centre_start
            distances = np.square(bars[bar_idx] - centres[centre_idx]).sum(axis=1)
            best = _argmin_per_group(bar_idx, distances)
            best = best[distances[best] < min_distances[bar_idx[best]]]
            indices[bar_idx[best]], min_distances[bar_idx[best]] = (
                centre_idx[best],
                distances[best],
            )
    return indices, min_distances


@dataclass(frozen=True)
class SparseWeights:
    """Sparse transition weights for `vocabulary` tokens, sorted by (lag, earlier token) `keys`.

    Each entry adds its weight in `values` to the score of the target token in `voted`.
    `reach` is the maximum lag.
    """

    vocabulary: int
    reach: int
    keys: np.ndarray
    voted: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: int, sources=(), lags=(), targets=(), values=()
    ) -> "SparseWeights":
        sources, lags, values = (
            np.asarray(array, np.int64) for array in (sources, lags, values)
        )
        keys = lags * vocabulary + sources
        order = np.argsort(keys, kind="stable")
        targets = np.asarray(targets, np.int32)[order]
        return cls(
            vocabulary, int(lags.max(initial=1)), keys[order], targets, values[order]
        )

    def following(self, histories: np.ndarray) -> np.ndarray:
        """Return the highest-scoring next token for each row of token indices (-1 is padding).

        A token's score is the sum of its weights, or 0 if it has none. Ties resolve to the lowest
        index. The cost scales with the number of matching weights, not the vocabulary size.
        """
        recent = histories[:, : -self.reach - 1 : -1]
        lags = np.arange(1, recent.shape[1] + 1)
        keys = np.where(recent < 0, -1, lags * self.vocabulary + recent)
        starts = np.searchsorted(self.keys, keys)
        return self._winners(starts, np.searchsorted(self.keys, keys, "right") - starts)

    def continued(self, histories: np.ndarray, steps: int) -> np.ndarray:
        """Generate the next `steps` tokens for each row autoregressively."""
        for _ in range(steps):
            histories = np.column_stack([histories, self.following(histories)])
        return histories[:, histories.shape[1] - steps :]

    def _winners(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each row's top-scoring token over the weight slices at `starts` with `sizes`."""
        num_rows = len(sizes)
        if num_rows > 1 and sizes.sum() > _VOTES_AT_ONCE:
            halves = zip(np.array_split(starts, 2), np.array_split(sizes, 2))
            return np.concatenate([self._winners(*half) for half in halves])
        ends = np.cumsum(sizes)
        weight_idx = np.arange(ends[-1]) + np.repeat(
            (starts + sizes).ravel() - ends, sizes.ravel()
        )
        row_idx = np.repeat(np.arange(num_rows), sizes.sum(axis=1))
        score_keys, inverse = np.unique(
            row_idx * self.vocabulary + self.voted[weight_idx], return_inverse=True
        )
        scores = np.zeros(len(score_keys), np.int64)
        np.add.at(scores, inverse, self.values[weight_idx])
        row_idx, token_idx = np.divmod(score_keys, self.vocabulary)

        # Indices are sorted within a row, so the first unscored token is the first gap from 0.
        is_contiguous = token_idx == np.arange(len(score_keys)) - np.searchsorted(
            row_idx, row_idx
        )
        first_unscored = np.bincount(row_idx[is_contiguous], minlength=num_rows)
        gap_rows = np.flatnonzero(first_unscored < self.vocabulary)
        row_idx = np.append(row_idx, gap_rows)
        token_idx = np.append(token_idx, first_unscored[gap_rows])
        return token_idx[
            _argmin_per_group(row_idx, -np.pad(scores, (0, len(gap_rows))), token_idx)
        ]


def _argmin_per_group(groups: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Return the index of each group's minimum by the `order` keys, taking the first on ties."""
    sorted_idx = np.lexsort((*reversed(order), groups))
    return sorted_idx[np.diff(groups[sorted_idx], prepend=-1) > 0]
