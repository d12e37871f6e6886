"""Column names and labels shared by all jobs."""

from dataclasses import dataclass

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

BAR_KEY = ("symbol", "ts")

# Bars may share a timestamp, so the OHLCV values break ties to keep row positions deterministic.
BAR_ORDER = ("ts", *OHLCV_COLUMNS)

# Headers of the input and output CSV files.
DATE_HEADER = "Date"
BAR_HEADER = (DATE_HEADER, *OHLCV_COLUMNS)
PREDICTION_HEADER = (DATE_HEADER, "Actual", "Predicted")

# Model types, in tie-break priority order.
LINEAR = "linear_regression"
FOREST = "random_forest"
LSTM = "lstm"
MODEL_TYPES = (LINEAR, FOREST, LSTM)

TRAIN = "train"
TEST = "test"
SPLIT_METRICS = ("train_rmse", "test_rmse", "train_mae", "test_mae", "test_r2")

DEFAULT_TARGET = "close"
DEFAULT_LAGS = 5

# Number of feature rows that a sequence model reads per prediction.
LOOKBACK = 5


def get_lag_column_names(
    target: str = DEFAULT_TARGET, lags: int = DEFAULT_LAGS
) -> tuple[str, ...]:
    """Return the lag column names for ``target``, starting at lag 1."""
    return tuple(f"{target}_lag_{lag}" for lag in range(1, lags + 1))


def get_indicator_column_names(
    target: str = DEFAULT_TARGET, lags: int = DEFAULT_LAGS
) -> tuple[str, ...]:
    """Return the names of the indicator columns derived from the history of ``target``."""
    return (
        "ma5",
        "ma20",
        "rsi",
        *get_lag_column_names(target, lags),
        "volatility",
        "momentum",
    )


@dataclass(frozen=True)
class FeatureSet:
    """Model inputs: the OHLCV columns except ``target``, ``extras`` by source name, and the target's indicators."""

    target: str = DEFAULT_TARGET
    lags: int = DEFAULT_LAGS
    extras: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.target not in OHLCV_COLUMNS:
            raise ValueError(
                f"The target must be one of {', '.join(OHLCV_COLUMNS)}, not {self.target!r}"
            )

    @property
    def extra_columns(self) -> tuple[str, ...]:
        """Internal column names for the extra features, whose source names could collide with other columns."""
        return tuple(f"extra_{index}" for index in range(len(self.extras)))

    @property
    def titles(self) -> dict[str, str]:
        return dict(zip(self.extra_columns, self.extras))

    @property
    def columns(self) -> tuple[str, ...]:
        """Feature columns, in the order used by saved weights, scaler ranges and tree splits."""
        base_columns = (name for name in OHLCV_COLUMNS if name != self.target)
        return (
            *base_columns,
            *self.extra_columns,
            *get_indicator_column_names(self.target, self.lags),
        )


INDICATORS = get_indicator_column_names()
DEFAULT_FEATURES = FeatureSet()
FEATURES = DEFAULT_FEATURES.columns

FEATURE_TABLE_COLUMNS = ("symbol", "pos", *BAR_ORDER, *INDICATORS)
