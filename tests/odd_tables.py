"""Small tables full of odd rows. Everything here, including the corrupted text, is made up for the tests.

The symbol HOT holds over a third of the rows, and within it one bar is copied many times over.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from math import inf, nan

import numpy as np

from barloom.columns import (
    BAR_HEADER,
    FEATURES,
    FOREST,
    LINEAR,
    LSTM,
    MODEL_TYPES,
    OHLCV_COLUMNS,
)
from barloom.models.kernels.network import tensor_shapes
from tests.support import make_bars, day

HOT = "HOT"
EDGE_CASE_SYMBOLS = ["007", "A.B", "a.b", "A.B ", "É/%=+", ""]
TIME_SERIES_KEY = "Time Series (Daily)"

EDGE_CASE_NUMBERS = [
    *(
        "+7.",
        ".5",
        "1E3",
        " 12.5 ",
        "1,234.5",
        "1,5",
        "-0",
        "0",
        "inf",
        "-Infinity",
        "+INF",
        "1e-2",
        ", 3",
    ),
    *(None, "", " ", "NaN", "15d", "1f", "0x1p3", "1_000", "$4", "１２", "1.2.3"),
    *("-", ".", "e5", "1e", "4\t", "4\n", "1 2"),
]
EDGE_CASE_DATES = [
    *(None, "", " ", " 2030-01-05 ", "2030-02-30", "2030-1-5"),
    *("01/05/2030", "Date", "2030-01-05 00:00", "2030-01-05\n"),
]


def _generate_random_walk(
    rng: random.Random, length: int, price: float = 50.0
) -> list[list[float]]:
    rows = []
    for _ in range(length):
        previous = price
        price = round(price * rng.uniform(0.97, 1.031), 2)
        high = max(previous, price) + rng.randint(0, 90) / 100
        low = min(previous, price) - rng.randint(0, 90) / 100
        rows.append(
            [
                previous + rng.randint(-20, 20) / 100,
                high,
                low,
                price,
                float(rng.randint(1, 9 * 10**9)),
            ]
        )
    return rows


def _corrupt_cells(
    rng: random.Random, cells: list, replacements: list, corruption_rate: float
) -> list:
    return [
        rng.choice(replacements) if rng.random() < corruption_rate else cell
        for cell in cells
    ]


def _generate_price_bars(rng: random.Random) -> list[tuple]:
    rows = []
    for i, values in enumerate(_generate_random_walk(rng, 520)):
        ts = day(i / 8) + timedelta(microseconds=i % 3)
        loaded_at = day(130.5) if rng.random() < 0.01 else day(i // 8 + 0.9)
        rows.append(
            (
                HOT,
                ts,
                *_corrupt_cells(rng, values, [None, nan, inf, -inf, 0.0], 0.004),
                loaded_at,
            )
        )
    rows += [(*rows[200][:-1], day(30 + i % 2 * 100.5)) for i in range(150)]
    rows += [
        (HOT, day(50), *values, day(51)) for values in _generate_random_walk(rng, 130)
    ]
    for symbol in EDGE_CASE_SYMBOLS:
        for i, values in enumerate(_generate_random_walk(rng, 70)):
            values = _corrupt_cells(rng, values, [None, nan], 0.005)
            rows += [(symbol, day(i), *values, day(i + 0.9))] * rng.choice(
                [1] * 20 + [2]
            )
    rows.append(("007", day(40), 1.0, 2.0, 1.0, None, 5.0, day(130.1)))
    for length in (1, 19, 20, 21, 24, 25, 44, 45, 100):
        rows += [
            (f"N{length}", day(n), *values, day(n + 31.2))
            for n, values in enumerate(_generate_random_walk(rng, length))
        ]
    rows += [
        ("FLAT", day(i), 12.34, 12.34, 12.34, 12.34, 100.0, day(i)) for i in range(90)
    ]
    rows += make_bars("RISE", [100.0 + i for i in range(50)])
    rows += make_bars("ZERO", [0.0 if i % 17 == 0 else 3.0 + i % 4 for i in range(50)])
    rows += [
        ("FRESH", day(i), *values, day(130.2))
        for i, values in enumerate(_generate_random_walk(rng, 23))
    ]
    return rows


def make_quote_payload(values_by_date: dict[str, list]) -> str:
    """Build a JSON quote payload from the five OHLCV values for each date."""
    field_names = [f"{i}. {name}" for i, name in enumerate(OHLCV_COLUMNS, start=1)]
    return json.dumps(
        {
            "Meta Data": {},
            TIME_SERIES_KEY: {
                date: dict(zip(field_names, cells))
                for date, cells in values_by_date.items()
            },
        }
    )


def _generate_quote_payloads(rng: random.Random) -> list[tuple]:
    def make_snapshot(first_day: int, length: int) -> str:
        values_by_date = {}
        for day_offset in reversed(range(first_day, first_day + length)):
            cells = [
                f"{40 + day_offset * 7 % 11 + column_index + (rng.random() < 0.05):.4f}"
                for column_index in range(5)
            ]
            values_by_date[day(day_offset).date().isoformat()] = _corrupt_cells(
                rng, cells, EDGE_CASE_NUMBERS, 0.01
            )
        return make_quote_payload(values_by_date)

    payloads = [(HOT, make_snapshot(49, 3)) for _ in range(60)]
    payloads += [
        (symbol, make_snapshot(first_day, 30))
        for symbol in [*EDGE_CASE_SYMBOLS, "N100"]
        for first_day in (50, 55)
    ]
    invalid_bodies = [
        None,
        "",
        " \r\n\t",
        "<html>",
        make_snapshot(0, 2)[:-9],
        "[]",
        "null",
        '"text"',
    ]
    invalid_bodies.append(json.dumps({"Note": TIME_SERIES_KEY}))
    invalid_bodies += [
        json.dumps({TIME_SERIES_KEY: value}) for value in (None, [], "{}", 3)
    ] + [json.dumps({TIME_SERIES_KEY.lower(): {}})]
    payloads += [(symbol, body) for symbol in (HOT, "DOWN") for body in invalid_bodies]
    payloads += [
        ("EMPTY", make_quote_payload({})),
        (
            "TEXT",
            make_quote_payload(
                {"": ['a "b", c', " x ", "l1\r\nl2", "\\", "#"], "soon": []}
            ),
        ),
    ]
    duplicate_keys_json = (
        '{"2030-03-01": {"1. open": "1"}, "2030-03-02": null, "2030-03-03": 5, "2030-03-01": {"1. open": "2", '
        '"2. high": "3", "3. low": "1", "4. close": "2", "01. close": "9", "close": "9", '
        '"5. volume": "1", "6. volume": "8"}}'
    )
    payloads.append(("TWICE", f'{{"{TIME_SERIES_KEY}": {duplicate_keys_json}}}'))
    payload_ids = rng.sample(range(1000), len(payloads))
    rows = [
        (payload_id, symbol, day(50 + rng.randint(0, 40)), "compact", body)
        for payload_id, (symbol, body) in zip(payload_ids, payloads)
    ]
    return rows + rng.choices(rows, k=15)


def _generate_text_rows(
    rng: random.Random, length: int, corruption_rate: float
) -> list[list]:
    dates = [day(i).date().isoformat() for i in range(length)]
    cells = [
        _corrupt_cells(
            rng,
            [f"{value:.4f}" for value in values],
            EDGE_CASE_NUMBERS,
            corruption_rate,
        )
        for values in _generate_random_walk(rng, length)
    ]
    return [[date, *values] for date, values in zip(dates, cells)]


def _generate_raw_bars(rng: random.Random) -> list[tuple]:
    rows = [("JUNK", date, "1", "2", "x", "4", "5", day(0)) for date in EDGE_CASE_DATES]
    rows += [
        ("SPELL", "2030-01-01", "1", "2", "3", cell, "5", day(0))
        for cell in [*EDGE_CASE_NUMBERS, "15", "1000.0"]
    ]
    for symbol, length in [(HOT, 300), *((symbol, 40) for symbol in EDGE_CASE_SYMBOLS)]:
        for date, *cells in _generate_text_rows(rng, length, 0.04):
            rows.append(
                (
                    symbol,
                    *_corrupt_cells(rng, [date], EDGE_CASE_DATES, 0.05),
                    *cells,
                    day(rng.randint(0, 9)),
                )
            )
    return rows + [(*row[:-1], day(20)) for row in rng.choices(rows, k=120)]


def _generate_bar_files(rng: random.Random) -> list[tuple]:
    def to_csv(header: list[str], rows: list[list], line_terminator: str = "\n") -> str:
        def quote_cell(cell: str | None) -> str:
            cell = (cell or "").replace("\n", "")
            return (
                '"' + cell.replace('"', '""') + '"'
                if "," in cell or '"' in cell
                else cell
            )

        return "".join(
            ",".join(map(quote_cell, row)) + line_terminator for row in [header, *rows]
        )

    header = list(BAR_HEADER)
    valid_rows = _generate_text_rows(rng, 30, 0)
    rows_with_venue = [
        [*row, rng.choice(["x", "", 'floor, "late"', " "])] for row in valid_rows * 2
    ]
    files = {
        HOT: to_csv(header, _generate_text_rows(rng, 400, 0)),
        "007": to_csv(
            [" Date ", "open  ", " high", "low", "close", "volume "],
            valid_rows[::-1],
            "\r\n",
        ),
        "A.B": "\n"
        + to_csv(
            header[::-1], [row[::-1] for row in valid_rows + valid_rows[:3]], "\n\n"
        ),
        "a.b": to_csv(header[1:], [row[1:] for row in valid_rows[:20]]),
        "A.B ": to_csv(header, [[*row, "beyond"] for row in valid_rows])
        + "2030-03-01,1.5,2",
        "N100": to_csv(
            header,
            [
                *valid_rows,
                ["", *valid_rows[0][1:]],
                [" 2030-04-01 ", " 1 ", "2", "1", "2", "inf"],
            ],
        ),
        "N45": to_csv(header, _generate_text_rows(rng, 60, 0.05)),
        "N44": to_csv([*header, "venue"], rows_with_venue),
        "N25": to_csv(header, [*valid_rows, ["2030-02-30", *valid_rows[0][1:]]]),
        "N24": to_csv([*header, "close"], [[*row, "1"] for row in valid_rows]),
        "N21": to_csv(header[:-1], [row[:-1] for row in valid_rows]),
        "N20": to_csv(header, []),
        "N19": "",
        "NOMODEL": to_csv(header, valid_rows),
        "X_daily.csv": to_csv([name.lower() for name in header], valid_rows),
    }
    return [
        (f"{symbol}_daily.csv", day(0), csv_text) for symbol, csv_text in files.items()
    ]


def _generate_request_data(rng: random.Random) -> object:
    """Generate bars as records, column lists or column dicts, with at most one kind of corruption."""
    records = [
        {"Date": day(i).date().isoformat(), **dict(zip(OHLCV_COLUMNS, values))}
        for i, values in enumerate(
            _generate_random_walk(rng, rng.choice([1, 19, 20, 21, 26, 45]))
        )
    ]
    columns = rng.sample(BAR_HEADER, 6) if rng.random() < 0.6 else list(OHLCV_COLUMNS)
    corruption = rng.choice(
        [None, None, "cell", "cell", "absent", "absent", "column", "reverse"]
    )
    if corruption == "cell":
        replacements = [
            None,
            None,
            7,
            1e-3,
            "12.5",
            "",
            "NaN",
            True,
            [1],
            {},
            "2030-02-30",
            " 2030-01-01",
            "2031-01-01",
        ]
        rng.choice(records)[rng.choice(columns)] = rng.choice(replacements)
    if corruption == "column":
        columns = rng.choice([columns[1:], [*columns, "Close"], [*columns, "venue"]])
    records = [
        {name: record.get(name, 1) for name in columns}
        for record in records[:: -1 if corruption == "reverse" else 1]
    ]
    if corruption == "absent":
        del rng.choice(records[:2])[columns[0]]
    row_keys = rng.sample(range(100), len(records))
    column_dicts = {
        name: {
            key: record[name]
            for key, record in zip(row_keys, records)
            if name in record
        }
        for name in columns
    }
    column_lists = {name: list(cells.values()) for name, cells in column_dicts.items()}
    column_dicts[columns[-1]] = dict(sorted(column_dicts[columns[-1]].items()))
    return rng.choice([records, column_lists, column_dicts])


def _generate_predict_requests(rng: random.Random) -> list[tuple]:
    valid_body = json.dumps(
        {
            "data": [
                dict(zip(OHLCV_COLUMNS, values))
                for values in _generate_random_walk(rng, 20)
            ]
        }
    )
    bodies = [None, "", " ", "{}", "[]", "null", "3", '"data"', '["data"]']
    bodies += [
        valid_body,
        f" \n{valid_body}\t",
        f"[{valid_body}]",
        json.dumps(valid_body),
    ]
    bodies += [
        valid_body[:-1],
        valid_body + "}",
        valid_body + " x",
        f"{valid_body},{valid_body}",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
    ]
    bodies += [
        valid_body.replace("}]", "},]"),
        valid_body.replace("data", "Data"),
        valid_body.replace("[", "[null, "),
        '{"data": [NaN]}',
    ]
    edge_case_data = [
        None,
        [],
        {},
        "text",
        5,
        [[1, 2, 3, 4, 5]],
        [{}],
        json.dumps(json.loads(valid_body)["data"]),
    ]
    edge_case_data += [
        dict.fromkeys(OHLCV_COLUMNS, cells)
        for cells in ([], {}, None, 1, [None], {"a": None})
    ]
    edge_case_data += [
        {**dict.fromkeys(OHLCV_COLUMNS, [1]), name: override}
        for name in ("low", "Date")
        for override in (None, {"0": 1})
    ]
    bodies += [json.dumps({"data": data}) for data in edge_case_data]
    bodies += [
        json.dumps({"note": ["data", {"data": 1}], "data": _generate_request_data(rng)})
        for _ in range(240)
    ]
    symbols = [HOT] * 60 + rng.choices(
        [HOT] * 8 + [*EDGE_CASE_SYMBOLS, None, "hot"], k=len(bodies) - 60
    )
    rows = [
        (request_id, symbols[request_id], day(68 + rng.random()), body)
        for request_id, body in enumerate(bodies)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_past_predictions(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    rows = []
    for symbol, ts, _, _, _, close, *_ in bars:
        for model_type, scored_on in [
            (LINEAR, 200),
            (LINEAR, 150),
            (LSTM, 170),
            ("other", 160),
        ]:
            if rng.random() < (0.9 if symbol == HOT else 0.3):
                actual_and_predicted = _corrupt_cells(
                    rng,
                    [close, (close or 0) + rng.gauss(0, 1)],
                    [None, nan, inf, 5.0],
                    0.03,
                )
                (prediction_ts,) = _corrupt_cells(
                    rng, [ts], [day(-1), day(10.01)], 0.02
                )
                rows.append(
                    (
                        symbol,
                        model_type,
                        prediction_ts,
                        *actual_and_predicted,
                        day(scored_on),
                    )
                )
    rows += [("EXACT", FOREST, day(i), 0.1, 0.1, day(99)) for i in range(30)]
    rows += [
        ("BLANK", FOREST, day(1), actual, 1.0, day(scored_on))
        for actual, scored_on in [(1.0, 5), (None, 6)]
    ]
    return rows + rng.choices(rows, k=200)


def _generate_training_runs(rng: random.Random) -> list[tuple]:
    def generate_metric() -> float | None:
        return rng.choice([0.0, 1.0, 1.0, 2.0, 2.5, rng.random(), None, nan, inf, -inf])

    def generate_loss_history() -> list[dict]:
        epochs = [*range(1, rng.choice([1, 5, 15, 51])), None]
        is_improving = rng.random() < 0.4
        return [
            {
                "epoch": epoch,
                "loss": 1.0,
                "val_loss": 1 / (epoch or 99) if is_improving else generate_metric(),
            }
            for epoch in epochs
        ]

    rows = []
    for i in range(400):
        importances = [
            {
                "feature": rng.choice([*FEATURES, None, "Z"]),
                "importance": generate_metric(),
            }
            for _ in range(25)
        ]
        logs = [
            rng.choice([None, [], [None], entries, entries, entries[::-1]])
            for entries in (importances, generate_loss_history())
        ]
        symbol = rng.choice([HOT] * 6 + EDGE_CASE_SYMBOLS)
        model_type = rng.choice([*MODEL_TYPES * 3, "LSTM"])
        run_metadata = (
            f"{rng.choice('aBé')}{i}",
            rng.randint(1, 150),
            symbol,
            model_type,
            day(rng.randint(0, 20)),
            {},
        )
        rows.append((*run_metadata, *(generate_metric() for _ in range(6)), *logs))
    return rows


def _generate_forest_trees(rng: random.Random) -> list[tuple]:
    internal_nodes, leaf_markers = range(7), [-1] * 8
    children = [2 * node + 1 for node in internal_nodes] + leaf_markers, [
        2 * node + 2 for node in internal_nodes
    ] + leaf_markers
    rows = [
        (99, [-1], [0.0], [-1], [-1], [40.0]),
        (98, [0, -1, -1], [12.34, 0, 0], [1, -1, -1], [2, -1, -1], [0, 5.0, 60.0]),
    ]
    for tree_id in range(6):
        features = [rng.randrange(len(FEATURES)) for _ in internal_nodes] + leaf_markers
        thresholds, node_values = (
            [rng.uniform(30, 70) for _ in features] for _ in range(2)
        )
        rows.append((tree_id, features, thresholds, *children, node_values))
    return rows


def build() -> dict[str, list[tuple]]:
    """Return the rows of all twelve input tables in random order, keyed by table name."""
    rng = random.Random(7)
    normal = np.random.default_rng(7).normal
    bars = _generate_price_bars(rng)
    runs = _generate_training_runs(rng)
    symbols = sorted({bar[0] for bar in bars})
    feature_ranges = [0.0] * len(FEATURES), [
        {"volume": 1e10, "momentum": 0.0}.get(name, 100.0) for name in FEATURES
    ]
    tables = {
        "price_bars": bars,
        "quote_payloads": _generate_quote_payloads(rng),
        "raw_bars": _generate_raw_bars(rng),
        "bar_files": _generate_bar_files(rng),
        "predict_requests": _generate_predict_requests(rng),
        "past_predictions": _generate_past_predictions(rng, bars),
        "training_runs": runs,
        "model_registry": [
            (run[2], run[3], 2 * version + 1, run[0], "by_hand", day(rng.randint(0, 2)))
            for version, run in enumerate(rng.choices(runs, k=40))
        ],
        "linear_models": [
            (
                symbol,
                1.5,
                [1e-10 if name == "volume" else normal(0.1, 0.1) for name in FEATURES],
            )
            for symbol in [*symbols, "NOBARS"]
            if symbol != "RISE"
        ],
        "saved_scalers": [
            (symbol, *feature_ranges, 9.0, 9.0 if symbol == "FLAT" else 90.0)
            for symbol in symbols
            if symbol != "a.b"
        ],
        "forest_trees": _generate_forest_trees(rng),
        "lstm_weights": [
            (name, *shape, normal(0, 0.2, shape).ravel().tolist())
            for name, shape in tensor_shapes(len(FEATURES), 50).items()
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
