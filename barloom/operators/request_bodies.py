"""Parse bars from prediction request bodies.

A body is ``{"data": D}``, where D has one of three formats::

    [{"Date": "2030-01-02", "open": 12.3, ...}, ...]      records
    {"Date": ["2030-01-02", ...], "open": [12.3, ...]}    column lists
    {"Date": {"0": "2030-01-02"}, "open": {"0": 12.3}}    index-keyed columns

``Date`` is optional. Bars keep the order in which they were sent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.columns import BAR_HEADER, DATE_HEADER, OHLCV_COLUMNS, FeatureSet
from barloom.functions.json_text import (
    bind_once,
    is_json,
    is_json_object,
    parse_member,
    lookup_values,
)
from barloom.functions.values import all_of, prevent_inlining, parse_date, parse_time
from barloom.models.cards import SAME_CLOSE, ModelCard

DATA_FIELD = "data"

BAD_JSON = "bad_json"
NO_DATA = "no_data"
BAD_DATA = "bad_data"


def _parse_data(
    body: Column, schema_template: str, field_template: str, features: FeatureSet
) -> Column:
    """Parse the ``data`` field, returning null if it does not match the schema.

    ``schema_template`` wraps a struct with one field per column; ``field_template`` wraps each field's type.
    """

    def build_schema(extra_names: Sequence[str]) -> str:
        column_types = {
            DATE_HEADER: "string",
            **dict.fromkeys((*OHLCV_COLUMNS, *extra_names), "double"),
        }
        fields = (
            f"`{name.replace('`', '``')}`:{field_template.format(data_type)}"
            for name, data_type in column_types.items()
        )
        return schema_template.format(f"struct<{','.join(fields)}>")

    return parse_member(body, DATA_FIELD, build_schema(features.extras)).cast(
        build_schema(features.extra_columns)
    )


def _build_frame(
    column_names: Column,
    index: Column,
    get_values: Callable[[str], Column],
    features: FeatureSet,
) -> Column:
    """Build the normalized struct for all formats: the submitted column names, row index and one array per column."""
    arrays = (
        get_values(name).alias(name) for name in (*BAR_HEADER, *features.extra_columns)
    )
    return F.struct(column_names.alias("names"), index.alias("index"), *arrays)


def _positions(items: Column) -> Column:
    return F.transform(items, lambda _, index: index.cast("string"))


def _parse_records(body: Column, features: FeatureSet) -> Column:
    raw_records = parse_member(body, DATA_FIELD, "array<map<string,string>>")
    column_names = F.flatten(
        F.transform(raw_records, lambda record: F.map_keys(record))
    )

    def to_frame(records: Column) -> Column:
        return F.when(
            records.isNotNull(),
            _build_frame(
                column_names, _positions(records), lambda name: records[name], features
            ),
        )

    return bind_once(_parse_data(body, "array<{}>", "{}", features), to_frame)


def _parse_column_lists(body: Column, features: FeatureSet) -> Column:
    column_names = F.map_keys(parse_member(body, DATA_FIELD, "map<string,string>"))

    def to_frame(arrays: Column) -> Column:
        return F.when(
            arrays.isNotNull(),
            _build_frame(
                column_names,
                _positions(arrays["close"]),
                lambda name: arrays[name],
                features,
            ),
        )

    return bind_once(_parse_data(body, "{}", "array<{}>", features), to_frame)


def _parse_keyed_columns(body: Column, features: FeatureSet) -> Column:
    def to_frame(columns: Column, raw_columns: Column) -> Column:
        row_keys = F.flatten(
            F.transform(F.map_values(raw_columns), lambda column: F.map_keys(column))
        )
        return bind_once(
            F.array_distinct(row_keys),
            lambda index: _build_frame(
                F.map_keys(raw_columns),
                index,
                lambda name: lookup_values(columns[name], index),
                features,
            ),
        )

    def to_frame_or_null(columns: Column) -> Column:
        raw_columns = parse_member(body, DATA_FIELD, "map<string,map<string,string>>")
        return F.when(
            columns.isNotNull(),
            bind_once(raw_columns, lambda parsed: to_frame(columns, parsed)),
        )

    return bind_once(
        _parse_data(body, "{}", "map<string,{}>", features), to_frame_or_null
    )


def _frame_to_bars(frame: Column, card: ModelCard) -> Column:
    """Convert a frame to an array of bars, or null if it is empty, has invalid dates or does not match the model's columns."""
    numeric_columns = (*OHLCV_COLUMNS, *card.features.extra_columns)
    extras = card.features.extras
    n_rows = F.array_size(frame["index"])
    has_date = F.array_contains(frame["names"], DATE_HEADER)
    labels = F.when(has_date, frame[DATE_HEADER]).otherwise(frame["index"])
    value_names = F.array_sort(
        F.array_except(frame["names"], F.lit([DATE_HEADER, *extras]))
    )
    parse_label = parse_time if card.times_of_day else parse_date
    checks = [
        n_rows > 0,
        value_names == F.lit(sorted(OHLCV_COLUMNS)),
        *(
            F.array_size(values) == n_rows
            for values in (labels, *(frame[name] for name in OHLCV_COLUMNS))
        ),
        ~has_date | F.forall(labels, lambda label: parse_label(label).isNotNull()),
    ]
    for header, name in zip(extras, card.features.extra_columns):
        is_provided = F.array_contains(frame["names"], header) & (
            F.array_size(frame[name]) == n_rows
        )
        checks.append(is_provided | ~F.array_contains("extras", header))
    arrays = (
        F.coalesce(frame[name], F.array()).alias(name) for name in numeric_columns
    )
    return F.when(all_of(checks), F.arrays_zip(labels.alias("row_label"), *arrays))


def parse_requests(requests: DataFrame, card: ModelCard = SAME_CLOSE) -> DataFrame:
    """Replace ``body`` with the parsed ``bars``; invalid requests get null bars and an error code in ``fault``.

    If the model card has extra features, each request must include those listed in its ``extras`` column.
    """
    body = F.col("body")
    parsers = _parse_records, _parse_column_lists, _parse_keyed_columns
    frame = F.coalesce(*(parser(body, card.features) for parser in parsers))
    error_code = (
        F.when(F.col("bars").isNotNull(), None)
        .when(~is_json(body), BAD_JSON)
        .when(F.array_contains(F.json_object_keys(body), DATA_FIELD), BAD_DATA)
        .otherwise(NO_DATA)
    )
    bars = prevent_inlining(
        F.when(
            is_json_object(body),
            bind_once(frame, lambda parsed: _frame_to_bars(parsed, card)),
        )
    )
    return (
        requests.withColumn("bars", bars).withColumn("fault", error_code).drop("body")
    )


def explode_bars(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per bar with a zero-based ``row_no``. A request without bars keeps one row with null bar fields."""
    other_columns = [name for name in parsed_df.columns if name != "bars"]
    exploded_df = parsed_df.select(
        *other_columns, F.posexplode_outer("bars").alias("row_no", "bar")
    )
    return exploded_df.select(*other_columns, F.col("row_no").cast("bigint"), "bar.*")
