"""Metadata saved with a model to keep its inputs consistent between training and inference."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from barloom.columns import DEFAULT_FEATURES, FeatureSet


@dataclass(frozen=True)
class ModelCard:
    """Metadata for a model that predicts the target ``horizon`` bars ahead, for all symbols if ``pooled``.

    A network's input window ends ``gap`` rows before the prediction row. ``times_of_day`` records whether the
    training files could include a time of day, in which case requests may include one too.
    """

    features: FeatureSet = DEFAULT_FEATURES
    horizon: int = 0
    gap: int = 1
    pooled: bool = False
    times_of_day: bool = False

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ModelCard:
        fields = json.loads(text)
        features = fields.pop("features")
        return cls(
            FeatureSet(features["target"], features["lags"], tuple(features["extras"])),
            **fields,
        )


SAME_CLOSE = ModelCard()
NEXT_CLOSE = ModelCard(horizon=1, gap=0)
