"""Model hyperparameters and their representation in the experiment log."""

from __future__ import annotations

from dataclasses import dataclass

from barloom.columns import FOREST, LINEAR, LSTM

LINEAR_PARAMETERS = {"model_type": "Linear Regression"}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees use squared error, bootstrap sampling and all features at every split."""

    n_trees: int = 100
    max_depth: int = 10
    min_rows_to_split: int = 5
    min_rows_per_leaf: int = 2
    seed: int = 42

    def parameters(self) -> dict[str, str]:
        return {
            "model_type": "Random Forest",
            "n_estimators": str(self.n_trees),
            "max_depth": str(self.max_depth),
            "min_samples_split": str(self.min_rows_to_split),
            "min_samples_leaf": str(self.min_rows_per_leaf),
        }


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for a two-layer LSTM with dropout and a linear output, trained with Adam and early stopping.

    A symbol's samples are shuffled once, then reshuffled each epoch within runs of ``shuffled_batches`` batches.
    """

    units: int = 50
    dropout: float = 0.2
    learning_rate: float = 0.001
    batch_size: int = 32
    max_epochs: int = 50
    patience: int = 10
    shuffled_batches: int = 32
    seed: int = 42

    def parameters(self) -> dict[str, str]:
        return {
            "model_type": "LSTM",
            "lstm_units": str(self.units),
            "dropout_rate": str(self.dropout),
            "optimizer": "adam",
            "loss_function": "mean_squared_error",
        }


DEFAULT_FOREST = ForestSettings()
DEFAULT_NETWORK = NetworkSettings()

# A pooled network trains on far more samples, so it uses a larger batch size and learning rate.
POOLED_NETWORK = NetworkSettings(batch_size=128, learning_rate=0.002)

DEFAULT_PARAMETERS = {
    LINEAR: LINEAR_PARAMETERS,
    FOREST: DEFAULT_FOREST.parameters(),
    LSTM: DEFAULT_NETWORK.parameters(),
}
