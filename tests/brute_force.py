"""Brute-force reference implementations of logic that SQL cannot express. They share no logic with the library."""

from __future__ import annotations

import csv
import json
import math
import re
import statistics
from datetime import date
from fractions import Fraction
from functools import cache

import numpy as np

from barloom.columns import OHLCV_COLUMNS
from tests.support import read_table_rows


def number(text: str | None) -> float | None:
    text = (text or "").replace(",", "").strip(" ")
    if (
        not text.isascii()
        or text != text.strip()
        or "_" in text
        or "nan" in text.lower()
    ):
        return None
    try:
        return float(text) + 0.0
    except ValueError:
        return None


def real_date(text: object) -> date | None:
    try:
        parsed = date.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat() == text else None


def compute_feature_rows(
    bars: list[list[float | None]],
) -> list[tuple[int, float, list[float]]]:
    """Return the index, close and 14 features of each OHLCV bar that has a complete feature set."""
    bars = [
        [value if value is not None and math.isfinite(value) else None for value in bar]
        for bar in bars
    ]
    rows = []
    for index in range(19, len(bars)):
        closes = [bar[3] for bar in bars[index - 19 : index + 1]][::-1]
        if None in closes or None in bars[index] or closes[5] == 0:
            continue
        changes = [closes[lag] - closes[lag + 1] for lag in range(14)]
        gain = sum(max(change, 0) for change in changes) / 14
        loss = sum(max(-change, 0) for change in changes) / 14
        rsi = 100 - 100 / (1 + gain / (loss or 2**-52))
        means = statistics.fmean(closes[:5]), statistics.fmean(closes)
        indicators = statistics.stdev(closes[:10]), closes[0] / closes[5] - 1
        rows.append(
            (
                index,
                closes[0],
                [
                    *bars[index][:3],
                    bars[index][4],
                    *means,
                    rsi,
                    *closes[1:6],
                    *indicators,
                ],
            )
        )
    return rows


def compute_error_metrics(actual, predicted) -> tuple[float, float, float]:
    residuals = np.subtract(actual, predicted)
    return (
        np.mean(residuals**2),
        np.sqrt(np.mean(residuals**2)),
        np.mean(np.abs(residuals)),
    )


def _read_linear_models(data_dir: str) -> dict[str, dict]:
    return {
        model["symbol"]: model for model in read_table_rows(data_dir, "linear_models")
    }


def predict_linear(model: dict, bars: list[list]) -> list[tuple[int, float, float]]:
    return [
        (index, close, model["intercept"] + np.dot(model["weights"], x))
        for index, close, x in compute_feature_rows(bars)
    ]


def _parse_bar_files(data_dir: str):
    for file in read_table_rows(data_dir, "bar_files"):
        header, *rows = [
            next(csv.reader([line]))
            for line in re.split("\r?\n", file["csv_text"])
            if line
        ] or [[]]
        header = [name.strip(" ") for name in header]
        rows = [
            [cell or None for cell in (row + [""] * len(header))[: len(header)]]
            for row in rows
        ]
        yield file["file_name"].removesuffix("_daily.csv"), header, rows


def _select_bar_cells(header: list[str], row: list) -> list:
    return [
        row[header.index(name)] if name in header else None
        for name in ("Date", *OHLCV_COLUMNS)
    ]


def scan_files(data_dir: str) -> list[tuple]:
    return [
        (symbol, row_no, "Date" in header, *_select_bar_cells(header, row))
        for symbol, header, rows in _parse_bar_files(data_dir)
        for row_no, row in enumerate(rows)
    ]


def clean_files(data_dir: str) -> list[tuple]:
    result = []
    for symbol, header, rows in _parse_bar_files(data_dir):
        dates = [(_select_bar_cells(header, row)[0] or "").strip(" ") for row in rows]
        if not {"Date", *OHLCV_COLUMNS} <= set(header) or any(
            text and not real_date(text) for text in dates
        ):
            continue
        required_indices, distinct_rows = {
            header.index(name) for name in ("Date", *OHLCV_COLUMNS)
        }, set()
        for text, row in zip(dates, rows):
            extra_cells = [
                cell for index, cell in enumerate(row) if index not in required_indices
            ]
            distinct_rows.add(
                (
                    real_date(text),
                    *map(number, _select_bar_cells(header, row)[1:]),
                    *extra_cells,
                )
            )
        valid_rows = sorted(row for row in distinct_rows if None not in row)
        result += [
            (symbol, pos, *row[:6]) for pos, row in enumerate(valid_rows, start=1)
        ]
    return result


def score_files(data_dir: str) -> list[tuple]:
    result, models = [], _read_linear_models(data_dir)
    for symbol, header, rows in _parse_bar_files(data_dir):
        rows = [_select_bar_cells(header, row) for row in rows]
        is_valid = all(
            (not text or real_date(text.strip(" ")))
            and all(
                "," not in cell and number(cell) is not None for cell in cells if cell
            )
            for text, *cells in rows
        )
        if (
            is_valid
            and symbol in models
            and sorted(header)
            in (sorted(OHLCV_COLUMNS), sorted(["Date", *OHLCV_COLUMNS]))
        ):
            for index, *prediction in predict_linear(
                models[symbol], [list(map(number, row[1:])) for row in rows]
            ):
                label = (
                    (rows[index][0] and rows[index][0].strip(" "))
                    if "Date" in header
                    else str(index)
                )
                result.append((symbol, index, label, *prediction))
    return result


def _parse_request_bars(data: object) -> list[tuple] | None:
    """Return the label and OHLCV values of each bar, or None if the data is invalid."""
    columns = list(data.values()) if isinstance(data, dict) else None
    if isinstance(data, list) and all(isinstance(record, dict) for record in data):
        names, records = {name for record in data for name in record}, dict(
            enumerate(data)
        )
    elif columns and all(
        isinstance(column, list) and len(column) == len(columns[0])
        for column in columns
    ):
        names, records = set(data), {
            index: dict(zip(data, cells)) for index, cells in enumerate(zip(*columns))
        }
    elif columns and all(isinstance(column, dict) for column in columns):
        keys = [key for column in columns for key in column]
        names, records = set(data), {
            key: {name: column.get(key) for name, column in data.items()}
            for key in keys
        }
    else:
        return None
    bars = [
        (row.get("Date") if "Date" in names else str(key), *map(row.get, OHLCV_COLUMNS))
        for key, row in records.items()
    ]
    has_valid_types = all(
        cell is None or type(cell) in (int, float) for bar in bars for cell in bar[1:]
    )
    has_valid_dates = "Date" not in names or all(real_date(bar[0]) for bar in bars)
    return (
        bars
        if bars
        and names - {"Date"} == set(OHLCV_COLUMNS)
        and has_valid_types
        and has_valid_dates
        else None
    )


def _parse_body(body: str | None) -> tuple[str | None, list[tuple]]:
    try:
        payload = json.loads(body or "", parse_constant=int)
    except ValueError:
        return "bad_json", []
    if not isinstance(payload, dict) or "data" not in payload:
        return "no_data", []
    bars = _parse_request_bars(payload["data"])
    return (None, bars) if bars else ("bad_data", [])


@cache
def answered_requests(data_dir: str) -> list[dict]:
    """Return each distinct request with its ``bars``, ``status``, ``reason`` and ``predictions``."""
    models = _read_linear_models(data_dir)
    requests = {}
    for request in read_table_rows(data_dir, "predict_requests"):
        parse_error, bars = _parse_body(request["body"])
        model = models.get(request["symbol"])
        predictions = predict_linear(model, [bar[1:] for bar in bars]) if model else []
        reason = (
            "no_model"
            if not model
            else parse_error or ("ok" if predictions else "too_short")
        )
        requests[request["request_id"]] = request | {
            "bars": bars,
            "reason": reason,
            "status": {"ok": 200, "no_data": 400, "no_model": 503}.get(reason, 500),
            "predictions": [
                (bars[index][0], actual, predicted)
                for index, actual, predicted in predictions
            ],
        }
    return list(requests.values())


def request_summaries(data_dir: str) -> list[tuple]:
    rows = []
    for request in answered_requests(data_dir):
        details = [None] * 5
        if request["predictions"]:
            labels, actual, predicted = zip(*request["predictions"])
            details = (
                labels[-1],
                predicted[-1],
                *compute_error_metrics(actual, predicted),
            )
        rows.append(
            (
                request["request_id"],
                request["status"],
                len(request["predictions"]),
                *details,
            )
        )
    return rows


def predict_tree(tree: dict, features, node: int = 0) -> float:
    while tree["split_feature"][node] != -1:
        goes_left = features[tree["split_feature"][node]] <= tree["threshold"][node]
        node = tree["left_child" if goes_left else "right_child"][node]
    return tree["node_value"][node]


def predict_lstm(tensors: dict[str, np.ndarray], samples: np.ndarray) -> np.ndarray:
    def sigmoid(z: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -z))

    inputs = list(samples.transpose(1, 0, 2))
    for layer in ("lstm1", "lstm2"):
        h = c = np.zeros((len(samples), len(tensors["dense_kernel"])))
        for step, x in enumerate(inputs):
            z = (
                x @ tensors[f"{layer}_kernel"]
                + h @ tensors[f"{layer}_recurrent"]
                + tensors[f"{layer}_bias"]
            )
            i, f, g, o = np.split(z, 4, axis=1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            inputs[step] = h = sigmoid(o) * np.tanh(c)
    return (inputs[-1] @ tensors["dense_kernel"] + tensors["dense_bias"]).ravel()


def solve_exact_least_squares(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Solve the normal equations for the intercept and weights in exact rational arithmetic. Requires full rank."""
    exact = np.vectorize(Fraction)(
        np.column_stack([np.ones(len(labels)), features, labels])
    )
    system = exact[:, :-1].T @ exact
    for pivot in range(len(system)):
        system[pivot] /= system[pivot, pivot]
        for row in range(len(system)):
            if row != pivot:
                system[row] -= system[row, pivot] * system[pivot]
    return system[:, -1].astype(float)


def fit_least_squares(features: np.ndarray, labels: np.ndarray):
    """Return a least-squares prediction function, or None if the features are near-constant or ill-conditioned."""
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    if (std < 1e-7).any() or np.linalg.cond((features - mean) / std) > 1e6:
        return None
    weights = np.linalg.lstsq((features - mean) / std, labels - labels.mean())[0]
    return lambda rows: (rows - mean) / std @ weights + labels.mean()
