"""Random forest regression on flat arrays: exact-split training for a single series, and prediction.

Each tree has its own seed, and labels are summed as integers, so sums are independent of order.
A tree is therefore identical whichever task trains it, and whether rows are processed at once or in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barloom.models.settings import ForestSettings

# Number of (row, tree) pairs processed at once; small enough to fit in the CPU cache.
_CHUNK_SIZE = 12_000

# Bootstrap samples are drawn in stripes of this many rows, so each block can be sampled independently.
_STRIPE_ROWS = 4_096

_LEFT, _RIGHT, _DONE = 0, 1, 2


class Forest(NamedTuple):
    """Node arrays for all trees, with root indices in ``roots``. A leaf's feature and children are -1."""

    roots: np.ndarray
    split_feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    node_value: np.ndarray


def join(forests: Sequence[Forest]) -> Forest:
    """Concatenate forests into one, offsetting their node indices."""
    reindexed, offset = [], 0
    for forest in forests:
        left, right = (
            np.where(child < 0, -1, child + offset)
            for child in (forest.left_child, forest.right_child)
        )
        reindexed.append(
            forest._replace(
                roots=forest.roots + offset, left_child=left, right_child=right
            )
        )
        offset += len(forest.node_value)
    return Forest(*map(np.concatenate, zip(*reindexed)))


def build_traversal_tables(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return split features and a child table with node n's children at 2n and 2n + 1. Leaves point to themselves."""
    is_leaf = forest.split_feature < 0
    children = np.where(
        is_leaf, np.arange(len(is_leaf)), [forest.left_child, forest.right_child]
    ).T.ravel()
    return np.maximum(forest.split_feature, 0).astype(np.intp), children


def find_leaves(forest: Forest, roots: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the leaf index for each root and row. Values at or below the threshold go to the left child."""
    is_leaf = forest.split_feature < 0
    split_feature, children = build_traversal_tables(forest)
    leaves = np.empty((len(roots), len(features)), np.int32)
    rows_per_chunk = max(1, 2 * _CHUNK_SIZE // len(roots))
    for start in range(0, len(features), rows_per_chunk):
        chunk = np.ascontiguousarray(features[start : start + rows_per_chunk])
        row_starts = np.arange(len(chunk)) * chunk.shape[1]
        nodes = np.repeat(roots.astype(np.intp)[:, None], len(chunk), axis=1)
        while not is_leaf.take(nodes).all():
            goes_right = chunk.take(
                split_feature.take(nodes) + row_starts
            ) > forest.threshold.take(nodes)
            nodes = children.take(2 * nodes + goes_right)
        leaves[:, start : start + rows_per_chunk] = nodes
    return leaves


def predict(forest: Forest, features: np.ndarray) -> np.ndarray:
    """Return the mean prediction across trees for each row."""
    prediction_sum = sum(
        forest.node_value.take(leaves)
        for leaves in find_leaves(forest, forest.roots, features)
    )
    leaf_values = forest.node_value[forest.split_feature < 0]
    return np.clip(
        prediction_sum / len(forest.roots), leaf_values.min(), leaf_values.max()
    )


def draw_bootstrap_counts(
    n_rows: int, tree_ids: Sequence[int], seed: int, start: int, stop: int
) -> np.ndarray:
    """Count how often each row in ``[start, stop)`` appears in each tree's bootstrap sample of ``n_rows`` rows."""
    sizes = np.diff(np.arange(0, n_rows, _STRIPE_ROWS), append=n_rows)
    stripes = range(start // _STRIPE_ROWS, (stop - 1) // _STRIPE_ROWS + 1)
    bootstrap_counts = np.empty((len(tree_ids), stop - start), np.uint8)
    for tree_counts, tree in zip(bootstrap_counts, tree_ids):
        n_draws = (
            np.random.default_rng([seed, tree]).multinomial(n_rows, sizes / n_rows)
            if len(sizes) > 1
            else sizes
        )
        stripe_counts = []
        for stripe in stripes:
            sampled_rows = np.random.default_rng([seed, tree, 1 + stripe]).integers(
                sizes[stripe], size=n_draws[stripe]
            )
            stripe_counts.append(np.bincount(sampled_rows, minlength=sizes[stripe]))
        tree_counts[:] = np.concatenate(stripe_counts)[start % _STRIPE_ROWS :][
            : stop - start
        ]
    return bootstrap_counts


def label_exponent(max_abs_label: float, n_rows: int) -> int:
    """Return the base-2 exponent of the finest fixed-point scale that sums ``n_rows`` labels without overflow."""
    return math.frexp(max_abs_label)[1] + n_rows.bit_length() - 61


def quantize_labels(labels: np.ndarray, exponent: int) -> np.ndarray:
    return np.rint(np.ldexp(labels, -exponent)).astype(np.int64)


def node_means(
    sums: np.ndarray,
    weights: np.ndarray,
    exponent: int,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    return np.clip(np.ldexp(sums / weights, exponent), low, high)


def split_gain(
    left_residual: np.ndarray, left_weight: np.ndarray, node_weight: np.ndarray
) -> np.ndarray:
    """Return a split's reduction in squared error per unit of node weight."""
    gain = np.square(left_residual, dtype=float)
    left_weight = left_weight.astype(float, copy=False)
    gain /= left_weight * (node_weight - left_weight)
    return gain


def segmented_argmax(
    score: np.ndarray, starts: np.ndarray, sizes: np.ndarray, positions: np.ndarray
):
    """Return each node's maximum score and the position of its first occurrence."""
    best = np.maximum.reduceat(score, starts)
    return best, np.minimum.reduceat(
        np.where(score == np.repeat(best, sizes), positions, positions[-1]), starts
    )


def split_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


def compute_feature_importances(feature_gains: np.ndarray) -> np.ndarray:
    """Return each feature's share of a tree's squared error reduction, averaged over trees with at least one split."""
    normalized_gains = [
        tree_gains / tree_gains.sum()
        for tree_gains in feature_gains
        if tree_gains.any()
    ]
    return (
        np.mean(normalized_gains, axis=0)
        if normalized_gains
        else np.zeros(feature_gains.shape[1])
    )


def grow_forest(
    features: np.ndarray,
    labels: np.ndarray,
    settings: ForestSettings,
    tree_ids: Sequence[int] | None = None,
) -> tuple[Forest, np.ndarray]:
    """Train a forest, or only the trees in ``tree_ids``, and return it with its feature importances."""
    n_rows = len(labels)
    bootstrap_counts = draw_bootstrap_counts(
        n_rows, tree_ids or range(settings.n_trees), settings.seed, 0, n_rows
    )
    sort_order = np.argsort(features.T, axis=1, kind="stable")
    trees_per_chunk = max(1, _CHUNK_SIZE // n_rows)
    chunks = (
        bootstrap_counts[i : i + trees_per_chunk]
        for i in range(0, len(bootstrap_counts), trees_per_chunk)
    )
    forests, feature_gains = zip(
        *(
            _grow_tree_batch(features, labels, sort_order, chunk, settings)
            for chunk in chunks
        )
    )
    return join(forests), compute_feature_importances(np.concatenate(feature_gains))


def _grow_tree_batch(
    features: np.ndarray,
    labels: np.ndarray,
    sort_order: np.ndarray,
    bootstrap_counts: np.ndarray,
    settings: ForestSettings,
) -> tuple[Forest, np.ndarray]:
    """Grow one tree per row of ``bootstrap_counts``, level by level across all trees.

    A sample is a row drawn for a tree. Each row of ``sorted_ids`` lists the active samples grouped by node and
    sorted by one feature. Stably partitioning left children before right ones preserves this without re-sorting.
    """
    n_trees = len(bootstrap_counts)
    n_features = features.shape[1]
    sample_tree, sample_row = np.nonzero(bootstrap_counts)
    weight = bootstrap_counts[sample_tree, sample_row].astype(np.int64)
    label = labels[sample_row]
    exponent = label_exponent(np.abs(labels).max(), len(labels))
    weighted_label = weight * quantize_labels(label, exponent)
    values = np.ascontiguousarray(features[sample_row].T)
    sample_lookup = np.where(
        bootstrap_counts > 0,
        np.cumsum(bootstrap_counts > 0).reshape(bootstrap_counts.shape) - 1,
        -1,
    )
    sorted_ids = sample_lookup[:, sort_order].transpose(1, 0, 2).ravel()
    sorted_ids = sorted_ids.compress(sorted_ids >= 0).reshape(n_features, -1)

    samples, sizes, node_tree = (
        sorted_ids[0],
        np.bincount(sample_tree),
        np.arange(n_trees),
    )
    side = np.full(len(label), _LEFT, np.int8)
    residual = np.empty(len(label), np.int64)
    levels = []
    feature_gains = np.zeros((n_trees, n_features))
    n_nodes = 0
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        node_labels = label[samples]
        low = np.minimum.reduceat(node_labels, starts)
        high = np.maximum.reduceat(node_labels, starts)
        node_weight = np.add.reduceat(weight[samples], starts)
        sums = np.add.reduceat(weighted_label[samples], starts)
        split_feature, left_child, right_child = np.full((3, len(sizes)), -1)
        threshold = np.zeros(len(sizes))
        levels.append(
            (
                split_feature,
                threshold,
                left_child,
                right_child,
                node_means(sums, node_weight, exponent, low, high),
            )
        )
        n_nodes += len(sizes)
        can_split = (sizes >= settings.min_rows_to_split) & (low < high)
        if len(levels) > settings.max_depth or not can_split.any():
            break

        residual[samples] = weighted_label[samples] - weight[samples] * np.repeat(
            sums // node_weight, sizes
        )
        side[samples[np.repeat(~can_split, sizes)]] = _DONE
        sides = side.take(sorted_ids).ravel()
        sorted_ids = np.hstack(
            [
                sorted_ids.compress(sides == branch).reshape(n_features, -1)
                for branch in (_LEFT, _RIGHT)
            ]
        )
        sizes = sizes[can_split]
        feature, split_pos, gain = _find_best_splits(
            sorted_ids,
            sizes,
            node_weight[can_split],
            values,
            weight,
            residual,
            settings,
        )

        has_split = gain > 0
        parents, best_feature = np.flatnonzero(can_split)[has_split], feature[has_split]
        lower, upper = (
            values[
                best_feature, sorted_ids[best_feature, split_pos[has_split] + offset]
            ]
            for offset in (0, 1)
        )
        split_feature[parents], threshold[parents] = best_feature, split_threshold(
            lower, upper
        )
        left_child[parents], right_child[parents] = n_nodes + np.arange(
            2 * len(parents)
        ).reshape(2, len(parents))
        np.add.at(feature_gains, (node_tree[parents], best_feature), gain[has_split])

        positions = np.arange(sorted_ids.shape[1])
        samples = sorted_ids[np.repeat(feature, sizes), positions]
        side[samples] = np.where(
            np.repeat(has_split, sizes), positions > np.repeat(split_pos, sizes), _DONE
        )
        samples = np.concatenate(
            [samples[side[samples] == branch] for branch in (_LEFT, _RIGHT)]
        )
        right_sizes = (np.cumsum(sizes) - 1 - split_pos)[has_split]
        sizes = np.concatenate([sizes[has_split] - right_sizes, right_sizes])
        node_tree = np.tile(node_tree[parents], 2)
    return Forest(np.arange(n_trees), *map(np.concatenate, zip(*levels))), feature_gains


def _find_best_splits(
    sorted_ids: np.ndarray,
    sizes: np.ndarray,
    node_weight: np.ndarray,
    values: np.ndarray,
    sample_weight: np.ndarray,
    residual: np.ndarray,
    settings: ForestSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature, the last position in its left child, and the squared error reduction."""
    starts = np.cumsum(sizes) - sizes
    positions = np.arange(sorted_ids.shape[1])
    n_left = positions + 1 - np.repeat(starts, sizes)
    is_valid_split = (
        np.minimum(n_left, np.repeat(sizes, sizes) - n_left)
        >= settings.min_rows_per_leaf
    )

    def segmented_cumsum(sample_values: np.ndarray) -> np.ndarray:
        # Subtract each node's total at the start of the next node to reset the cumulative sum.
        terms = sample_values.take(sorted_ids)
        terms[:, starts[1:]] -= np.add.reduceat(terms[0], starts)[:-1]
        return terms.cumsum(axis=1, out=terms)

    parent_weights = np.where(is_valid_split, np.repeat(node_weight, sizes), np.inf)
    gain = split_gain(
        segmented_cumsum(residual), segmented_cumsum(sample_weight), parent_weights
    )
    sorted_values = values.take(
        sorted_ids + np.arange(len(values))[:, None] * values.shape[1]
    )
    gain[:, :-1][sorted_values[:, 1:] == sorted_values[:, :-1]] = 0
    best_gain, split_pos = segmented_argmax(gain.max(axis=0), starts, sizes, positions)
    return gain[:, split_pos].argmax(axis=0), split_pos, best_gain * node_weight
