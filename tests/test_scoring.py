"""Tests for scoring with saved models against reference tree traversal and LSTM implementations."""

import pytest

from barloom.columns import LSTM
from barloom.models import forest, lstm, tasks
from barloom.sources.tables import read_table


def test_shared_model_is_validated_before_broadcast(spark, odd_dir, monkeypatch):
    trees_df, tensors_df = (
        read_table(spark, odd_dir, name) for name in ("forest_trees", "lstm_weights")
    )
    with pytest.raises(ValueError, match="is empty"):
        forest.shared_prediction(trees_df.limit(0))
    with pytest.raises(ValueError, match="does not have the tensors"):
        lstm.shared_prediction(tensors_df.filter("tensor_name != 'lstm2_bias'"))
    monkeypatch.setattr(tasks, "MAX_SHARED_MODEL_NUMBERS", 100)
    with pytest.raises(ValueError, match="may hold 100 numbers"):
        forest.shared_prediction(trees_df)
