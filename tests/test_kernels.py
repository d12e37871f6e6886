"""Tests for numerical kernels against exact fractions, exhaustive search and finite differences."""

import numpy as np
import pytest

from barloom.models.kernels import network, trees
from barloom.models.settings import ForestSettings, NetworkSettings
from tests import brute_force


@pytest.fixture
def random():
    return np.random.default_rng(3)


def test_tree_splits_match_exhaustive_search(random):
    features = random.integers(0, 12, (90, 3)).astype(float)
    labels = random.normal(size=90)
    settings = ForestSettings(n_trees=4, max_depth=4)
    forest, importances = trees.grow_forest(features, labels, settings)
    bootstrap_counts = trees.draw_bootstrap_counts(
        90, range(4), settings.seed, 0, 90
    ).astype(int)

    def sse(weights):
        return weights @ (labels - np.average(labels, weights=weights)) ** 2

    def check_subtree(node, weights, depth):
        """Check a subtree against an exhaustive search and return its squared error reduction per feature."""
        assert forest.node_value[node] == pytest.approx(
            np.average(labels, weights=weights)
        )
        left_candidates = [
            weights * (column <= value) for column in features.T for value in range(12)
        ]
        splits = [(left, weights - left) for left in left_candidates]
        errors = [
            sse(left) + sse(right)
            for left, right in splits
            if min(map(np.count_nonzero, (left, right))) >= 2
        ]
        feature = forest.split_feature[node]
        assert (feature >= 0) == (
            depth < 4 and np.count_nonzero(weights) >= 5 and bool(errors)
        )
        if feature < 0:
            return np.zeros(3)
        left = weights * (features[:, feature] <= forest.threshold[node])
        assert sse(left) + sse(weights - left) == pytest.approx(min(errors))
        child_gains = check_subtree(forest.left_child[node], left, depth + 1)
        child_gains += check_subtree(
            forest.right_child[node], weights - left, depth + 1
        )
        return child_gains + np.eye(3)[feature] * (sse(weights) - min(errors))

    gains = [
        check_subtree(root, weights, 0)
        for root, weights in zip(forest.roots, bootstrap_counts, strict=True)
    ]
    np.testing.assert_allclose(
        importances,
        np.mean([tree_gains / tree_gains.sum() for tree_gains in gains], axis=0),
    )
    nodes = forest._asdict()
    expected = [
        np.mean([brute_force.predict_tree(nodes, row, root) for root in forest.roots])
        for row in features
    ]
    np.testing.assert_allclose(trees.predict(forest, features), expected)


def test_bootstrap_counts_for_row_range_match_full_sample():
    counts = trees.draw_bootstrap_counts(10_000, range(3), 42, 0, 10_000)
    assert counts.sum(axis=1).tolist() == [10_000] * 3 and np.mean(
        counts == 0
    ) == pytest.approx(1 / np.e, abs=0.01)
    for start, stop in [(0, 1), (4_000, 4_096), (4_096, 9_000), (9_999, 10_000)]:
        assert np.array_equal(
            trees.draw_bootstrap_counts(10_000, [2], 42, start, stop)[0],
            counts[2, start:stop],
        )


def test_forest_does_not_split_on_constant_labels_or_features(random):
    for features in (np.ones((1, 2)), random.normal(size=(30, 2))):
        forest, importances = trees.grow_forest(
            features, np.full(len(features), 12.34), ForestSettings()
        )
        assert set(trees.predict(forest, features)) == {12.34} and not importances.any()
    forest, _ = trees.grow_forest(
        np.ones((30, 2)), random.normal(size=30), ForestSettings()
    )
    assert len(forest.node_value) == len(forest.roots) == 100


def test_network_predictions_match_reference_lstm(random):
    tensors = {
        name: random.normal(0, 0.5, shape)
        for name, shape in network.tensor_shapes(3, 4).items()
    }
    weights = np.concatenate([tensor.ravel() for tensor in tensors.values()])
    samples = random.normal(size=(300, 5, 3))
    np.testing.assert_allclose(
        network.Network(weights, 4).predict(samples),
        brute_force.predict_lstm(tensors, samples),
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [1e-9, 1, 1e6])
def test_scoring_is_accurate_across_scales_without_numpy_tanh(
    random, monkeypatch, scale
):
    tensors = {
        name: random.normal(0, 0.5, shape)
        for name, shape in network.tensor_shapes(3, 4).items()
    }
    weights = np.concatenate([tensor.ravel() for tensor in tensors.values()])
    samples = random.normal(0, scale, (101, 5, 3))
    with np.errstate(over="ignore"):
        expected = brute_force.predict_lstm(tensors, samples)
    monkeypatch.delattr(np, "tanh")
    np.testing.assert_allclose(
        network.score(weights, 4, samples), expected, rtol=0, atol=1e-13
    )


def test_network_gradient_matches_finite_differences(random):
    weights = network.initialize_weights(3, NetworkSettings(units=4)).astype(float)
    batch = (
        random.normal(size=(6, 5, 3)),
        random.normal(size=6),
        (random.random((6, 4, 6)) > 0.2) / 0.8,
    )

    def mean_loss(params):
        return network.Network(params, 4).gradient(*batch, np.empty_like(params)) / 6

    perturbations = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (mean_loss(weights + delta) - mean_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    gradient = np.empty_like(weights)
    network.Network(weights, 4).gradient(*batch, gradient)
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-8)


def test_training_matches_adam_update_rule(random):
    settings = NetworkSettings(units=4, dropout=0)
    batch = (random.normal(size=(6, 5, 3)), random.normal(size=6))
    weights = network.initialize_weights(3, settings).astype(float)
    trainer, (gradient, moment1, moment2) = network.Trainer(
        weights, settings
    ), np.zeros((3, len(weights)))
    for step in range(1, 6):
        trainer.run(*batch)
        network.Network(weights, 4).gradient(*batch, np.ones((6, 4, 6)), gradient)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights -= (
            0.001
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * moment1
            / (np.sqrt(moment2) + 1e-7)
        )
    np.testing.assert_allclose(trainer.weights, weights, atol=1e-12)


@pytest.mark.parametrize(
    ("val_losses", "n_epochs", "best_epoch"),
    [([3, 2, 2, 4, 2, 1], 5, 2), ([9, 8, 9, 9, 7, 6, 5, 4], 7, 7)],
)
def test_early_stopping_keeps_earliest_best_epoch(val_losses, n_epochs, best_epoch):
    stopper = network.EarlyStopping(NetworkSettings(max_epochs=7, patience=3))
    weights = np.zeros(1)
    while not stopper.finished:
        weights += 1
        stopper.record(weights, 0.0, val_losses[len(stopper.loss)])
    assert (len(stopper.loss), stopper.best_epoch, stopper.weights[0]) == (
        n_epochs,
        best_epoch,
        best_epoch,
    )


@pytest.mark.filterwarnings("error")
def test_scoring_avoids_numpy_exp_and_isolates_nan_samples(random, monkeypatch):
    tensors = {
        name: random.normal(0, 0.5, shape)
        for name, shape in network.tensor_shapes(3, 4).items()
    }
    weights = np.concatenate([tensor.ravel() for tensor in tensors.values()])
    samples = random.normal(0, 9, (70, 5, 3))
    samples[3, 2, 1] = np.nan
    tanh_inputs = np.r_[np.linspace(-25, 25, 100_003), np.inf, -np.inf, 1e308, np.nan]
    with np.errstate(invalid="ignore"):
        expected_predictions = brute_force.predict_lstm(tensors, samples)
        expected_tanh = np.tanh(tanh_inputs)
    with monkeypatch.context() as patch:
        patch.delattr(np, "exp")
        patch.delattr(np, "tanh")
        predictions = network.score(weights, 4, samples)
    np.testing.assert_allclose(predictions, expected_predictions, rtol=0, atol=1e-13)
    np.testing.assert_allclose(
        network._tanh(tanh_inputs), expected_tanh, rtol=0, atol=1e-15
    )


@pytest.mark.parametrize(
    ("target", "is_native"),
    [("AVX512_SKX", True), ("X86_V4", True), ("baseline(NEON)", False)],
)
def test_scoring_uses_native_tanh_on_fast_simd_targets(
    random, monkeypatch, target, is_native
):
    tensors = {
        name: random.normal(0, 0.5, shape)
        for name, shape in network.tensor_shapes(3, 4).items()
    }
    weights = np.concatenate([tensor.ravel() for tensor in tensors.values()])
    samples = random.normal(0, 9, (70, 5, 3))
    monkeypatch.setattr(
        network, "opt_func_info", lambda _: {"tanh": {"dd": {"current": target}}}
    )
    tanh = network.select_fastest_tanh()
    assert (tanh is not network._tanh) == is_native
    predictions = network.score(weights, 4, samples, tanh=tanh)
    np.testing.assert_allclose(
        predictions, brute_force.predict_lstm(tensors, samples), rtol=0, atol=1e-13
    )
