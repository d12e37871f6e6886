"""Strict JSON parsing and validation on top of the otherwise lenient ``from_json``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"

# A schema that matches any object without extracting its fields.
SKIPPED_OBJECT = "struct<_unused:string>"

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Captures the text since the previous match, then the next number outside a string literal.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'

# from_json ignores trailing content after the first value. The checks below therefore wrap the text in an
# array between two sentinels, and accept it only if both are parsed with exactly one element between them.
# The sentinel value is the text's own hash, so the text cannot contain it.
_SENTINEL = "_mark"


def _validate_with_sentinel(
    text: Column,
    template: str,
    schema: str,
    predicate: Callable[[Column, Column], Column],
) -> Column:
    """Wrap the text in sentinels using ``template``, parse it, and return ``predicate(parsed, sentinel)``."""

    def validate(mark: Column) -> Column:
        parsed = F.from_json(
            F.format_string(template, mark, F.coalesce(text, F.lit("")), mark),
            schema,
            _STRICT_JSON_OPTIONS,
        )
        return bind_once(parsed, lambda document: predicate(document, mark))

    return bind_once(F.sha2(text, 256), validate).eqNullSafe(True)


def _is_wrapped_in_sentinels(items: Column, mark: Column) -> Column:
    return (
        (F.array_size(items) == 3)
        & (F.get(items, 0) == mark)
        & (F.get(items, 2) == mark)
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return _validate_with_sentinel(
        text, '["%s",%s,"%s"]', "array<string>", _is_wrapped_in_sentinels
    )


def _is_matching_object(
    text: Column, fields: str, condition: Callable[[Column], Column]
) -> Column:
    """Check whether the text is exactly one JSON object that conforms to ``fields`` and satisfies ``condition``."""

    def is_valid(document: Column, mark: Column) -> Column:
        items = document["items"]
        return (
            document[_CORRUPT_RECORD_COLUMN].isNull()
            & _is_wrapped_in_sentinels(items[_SENTINEL], mark)
            & condition(F.get(items, 1))
        )

    template = f'{{"items":[{{"{_SENTINEL}":"%s"}},%s,{{"{_SENTINEL}":"%s"}}]}}'
    return _validate_with_sentinel(
        text,
        template,
        f"items array<struct<{fields}{_SENTINEL}:string>>, {_CORRUPT_RECORD_COLUMN} string",
        is_valid,
    )


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in valid JSON. Spark would otherwise reformat a number that is read as a string."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Its members are validated but not extracted."""
    return _is_matching_object(text, "", lambda document: document.isNotNull())


def has_object_member(text: Column, name: str) -> Column:
    """Check whether the text is exactly one JSON object whose member ``name`` is also an object."""
    return _is_matching_object(
        text, f"`{name}`:{SKIPPED_OBJECT},", lambda document: document[name].isNotNull()
    )


def parse_member(text: Column, name: str, data_type: str) -> Column:
    """Parse one member of a JSON object, returning null unless it fully conforms to ``data_type``."""
    parsed = F.from_json(
        text,
        f"`{name}` {data_type}, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(
        parsed,
        lambda document: F.when(
            document[_CORRUPT_RECORD_COLUMN].isNull(), document[name]
        ),
    )


def parse_members(text: Column) -> Column:
    """Parse a JSON object into a string map, preserving key order and duplicate keys."""
    return F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate the entries of a parsed JSON object by key, keeping the last occurrence."""

    def find_superseded_positions(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda item, index: F.get(sorted_keys, index + 1)["key"] == item["key"],
        )["place"]

    def drop_duplicates(items: Column) -> Column:
        indexed_keys = F.transform(
            items,
            lambda item, pos: F.struct(item["key"].alias("key"), pos.alias("place")),
        )
        last_positions = F.array_except(
            indexed_keys["place"],
            bind_once(F.sort_array(indexed_keys), find_superseded_positions),
        )
        has_duplicates = F.size(F.array_distinct(items["key"])) < F.size(items)
        return F.when(
            has_duplicates, F.transform(last_positions, lambda pos: items[pos])
        ).otherwise(items)

    return bind_once(entries, drop_duplicates)


def lookup_values(parsed: Column, keys: Column) -> Column:
    """Look up distinct ``keys`` in a parsed JSON object, using the last value of any duplicate key.

    A lookup in a Spark map is a linear search. Sorting the entries and the probe keys together
    puts each probe directly after its last matching entry, which avoids quadratic time on large objects.
    """

    def build_record(key: Column, is_probe: bool, pos: Column, value: Column) -> Column:
        return F.struct(
            key.alias("key"),
            F.lit(is_probe).alias("wanted"),
            pos.alias("place"),
            value.alias("value"),
        )

    def extract_values(merged: Column) -> Column:
        def resolve_probe(item: Column, index: Column) -> Column:
            previous = F.get(merged, index - 1)
            value = F.when(previous["key"] == item["key"], previous["value"])
            return F.when(
                item["wanted"],
                F.struct(item["place"].alias("place"), value.alias("value")),
            )

        return F.sort_array(F.array_compact(F.transform(merged, resolve_probe)))[
            "value"
        ]

    entries = F.transform(
        F.map_entries(parsed),
        lambda entry, pos: build_record(entry["key"], False, pos, entry["value"]),
    )
    probes = F.transform(
        keys, lambda key, pos: build_record(key, True, pos, F.lit(None))
    )
    matched_values = bind_once(F.sort_array(F.concat(entries, probes)), extract_values)
    return F.when(F.map_keys(parsed) == keys, F.map_values(parsed)).otherwise(
        matched_values
    )
