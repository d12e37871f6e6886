"""Tests that saved models are self-describing and each registered version resolves to the correct model."""

import numpy as np
import pytest

from barloom.columns import FEATURES, FOREST, LINEAR, LSTM
from barloom.models.kernels.network import tensor_shapes
from barloom.operators.saved_models import SavedModels
from barloom.sources.tables import read_table
from tests import brute_force
from tests.support import make_bars, day, write_tables

CLOSES = (50 + np.random.default_rng(1).normal(size=70).cumsum()).tolist()


def make_stump(threshold: float, left: float, right: float) -> dict:
    children = {"left_child": [1, -1, -1], "right_child": [2, -1, -1]}
    return {
        "split_feature": [0, -1, -1],
        "threshold": [threshold, 0, 0],
        "node_value": [0, left, right],
        **children,
    }


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Return a directory of saved models and the expected predictions of each usable one, by model type and ID."""
    rng = np.random.default_rng(2)
    bars = make_bars("A", CLOSES[:27])
    tensors = {
        name: rng.normal(0, 0.3, shape)
        for name, shape in tensor_shapes(len(FEATURES), 3).items()
    }
    network = (
        [0.0] * 14,
        [100.0] * 13 + [0.0],
        10.0,
        30.0,
        *(tensor.ravel() for tensor in tensors.values()),
    )
    leaf = {
        "split_feature": [-1],
        "threshold": [0],
        "left_child": [-1],
        "right_child": [-1],
        "node_value": [60],
    }
    linear_runs = [
        (9, "old", "A", 1),
        (2, "new", "A", 2),
        (3, "new", "A", 2),
        (4, "b", "B", 1),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("trained"),
        price_bars=[*bars, *make_bars("SHORT", CLOSES[:24]), *make_bars("a", CLOSES)],
        trained_linear=[
            (
                model_id,
                run_id,
                symbol,
                day(saved_on),
                float(model_id),
                [1.0] + [0.0] * 13,
            )
            for model_id, run_id, symbol, saved_on in linear_runs
        ],
        trained_forests=[(3, "trees", "A", day(1), [make_stump(12.0, 20, 40), leaf])],
        trained_networks=[
            (7, "net", "A", day(1), *network),
            (8, "net", "SHORT", day(1), *network),
        ],
        model_registry=[
            (symbol, model_type, version, run_id, "by_hand", day(version))
            for version, (symbol, model_type, run_id) in enumerate(
                [
                    *(
                        ("A", LINEAR, run_id)
                        for run_id in ("old", "new", "new", "gone", "trees", "b")
                    ),
                    *[
                        ("A", FOREST, "trees"),
                        ("A", LSTM, "net"),
                        ("A", "other", "old"),
                    ],
                    *[("SHORT", LSTM, "net"), ("B", LINEAR, "b")],
                ],
                start=1,
            )
        ],
    )
    inputs = np.array(
        [
            row[2]
            for row in brute_force.compute_feature_rows(
                [list(bar[2:7]) for bar in bars]
            )
        ]
    )
    scaled = inputs / ([100.0] * 13 + [1.0])
    lstm_outputs = brute_force.predict_lstm(
        tensors, np.stack([scaled[start : start + 5] for start in range(3)])
    )
    opens = inputs[:, 0]
    predictions = {
        (LINEAR, 9): opens + 9,
        (LINEAR, 3): opens + 3,
        (FOREST, 3): np.where(opens <= 12, 40.0, 50.0),
    }
    return data_dir, predictions | {(LSTM, 7): lstm_outputs * 20 + 10}


def test_load_raises_when_latest_model_is_ambiguous(spark, tmp_path):
    weights = [0.0] * len(FEATURES)
    data_dir = write_tables(
        tmp_path,
        linear_models=[("A", 1.0, weights)],
        pooled_linear_model=[(2.0, weights)],
    )
    with pytest.raises(ValueError, match="which is newer"):
        SavedModels(spark, data_dir).load(LINEAR)
