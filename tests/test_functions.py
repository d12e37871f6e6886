"""Column expressions on hand-picked and generated values. All malformed text is made up for the tests."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.functions import csv_text, json_text, metrics, scaling, values
from tests import brute_force
from tests.odd_tables import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import few_large_examples, settings


def apply(spark, column_fn, cells, data_type="string"):
    df = spark.createDataFrame(
        [(cell,) for cell in cells], f"cell {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(F.col("cell"))).collect()]


@few_large_examples
@given(st.lists(st.text("0123456789+-.eE, dfx_", max_size=5), min_size=200))
def test_parse_number_matches_python(spark, texts):
    texts = [*EDGE_CASE_NUMBERS, "9" * 50_000 + "x", *texts]
    assert list(map(repr, apply(spark, values.parse_number, texts))) == [
        repr(brute_force.number(t)) for t in texts
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = [
        *EDGE_CASE_DATES,
        "2028-02-29",
        "2030-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
    ]
    texts += ["２０３０-01-01", "20300101"]
    assert apply(spark, values.parse_date, texts) == list(
        map(brute_force.real_date, texts)
    )


@few_large_examples
@given(
    st.lists(
        st.floats(allow_nan=False) | st.integers(0, 2**62).map(float), min_size=100
    )
)
def test_format_count_is_lossless(spark, numbers):
    texts = apply(spark, values.format_count, [8e9, 0.5, *numbers], "double")
    assert texts[:2] == ["8000000000", "0.5"] and list(map(float, texts[2:])) == numbers


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a", \\é', max_size=4), min_size=2, max_size=5), min_size=80
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert apply(spark, csv_text.split_cells, buffer.getvalue().splitlines()) == rows


def test_json_validation_is_strict(spark):
    objects = ["{}", ' {"a": [1, {"a": null}], "a": 2}\n']
    non_objects = ["[]", "null", "1.5", '"{}"', "[{}]"]
    invalid = [
        None,
        "",
        "{",
        "{}}",
        "{} x",
        "{},{}",
        "{}{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    invalid += ['{"a": "\\q"}', '{"a": "\t"}', "{a: 1}", "{} // note"]
    # Injection attempts crafted to escape the array that wraps the input during validation.
    invalid += ['{},{"_mark":""}]} junk', '1,""] junk', '{}],"items":[{},{}']
    texts = objects + non_objects + invalid
    assert apply(spark, json_text.is_json_object, texts) == [
        text in objects for text in texts
    ]
    assert apply(spark, json_text.is_json, texts) == [
        text not in invalid for text in texts
    ]


def test_timestamp_functions_ignore_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        dst_gap_timestamps = [datetime(2030, 3, 10, 2, 30, 0, 5)]
        assert apply(spark, values.hour_start, dst_gap_timestamps, "timestamp_ntz") == [
            datetime(2030, 3, 10, 2)
        ]
        (text,) = apply(spark, values.format_time, dst_gap_timestamps, "timestamp_ntz")
        assert text == "2030-03-10 02:30:00.000005"


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        (
            [10.0, 20.0, 30.0, 40.0, 99.0],
            [11.0, 18.0, 33.0, 40.0, None],
            (3.5, 3.5**0.5, 1.5, 0.972),
        ),
        ([1.0, 2.0], [4.0, 5.0], (9.0, 3.0, 3.0, -35.0)),
        ([0.1] * 30, [0.1] * 30, (0.0, 0.0, 0.0, 1.0)),
        ([0.1] * 30, [1.1] * 30, (1.0, 1.0, 1.0, 0.0)),
        ([1.0], [3.0], (4.0, 2.0, 2.0, None)),
    ],
)
def test_metrics(spark, actual, predicted, expected):
    df = spark.createDataFrame(
        list(zip(actual, predicted)), "actual double, predicted double"
    )
    result = df.agg(
        *metrics.error_metrics(), metrics.r2(F.col("actual"), F.col("predicted"))
    ).first()
    assert tuple(result) == pytest.approx(expected)


def test_min_max_scale_does_not_clip_and_divides_by_one_for_zero_range(spark):
    cases = [(4.0, 2.0, 6.0), (8.0, 2.0, 6.0), (3.0, 3.0, 3.0), (1.0, 3.0, 3.0)]
    df = spark.createDataFrame(cases, ["x", "low", "high"])
    scaled = scaling.min_max_scale(df.x, df.low, df.high)
    result = df.select(
        scaled, scaling.inverse_min_max_scale(scaled, df.low, df.high)
    ).collect()
    assert list(map(tuple, result)) == [(0.5, 4.0), (1.5, 8.0), (0.0, 3.0), (-2.0, 1.0)]
