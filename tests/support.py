"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import hypothesis
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import sql_library
from barloom.sources.tables import SCHEMAS
from barloom.sources.versioned import Table

START = datetime(2030, 1, 1)

# Each generated example triggers a Spark job, so use a few examples with many cases each.
few_large_examples = hypothesis.settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def make_bars(
    symbol: str, closes: Sequence[float | None], first_day: int = 0
) -> list[tuple]:
    """Build daily ``price_bars`` rows with the given close prices, each loaded on the evening of the same day."""
    return [
        (
            symbol,
            day(n),
            10.0 + n % 7,
            20.0 + n % 3,
            1.0 + n % 5,
            close,
            1e3 + n**2,
            day(n + 0.9),
        )
        for n, close in enumerate(closes, start=first_day)
    ]


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_output_rows(spark: SparkSession, path: str, *columns: str) -> list[tuple]:
    """Read the given columns of a job's output table as sorted tuples."""
    return sorted(map(tuple, Table(spark, path).read().select(*columns).collect()))


def csv_lines(csv_dir: str | Path) -> list[str]:
    """Return the lines of all CSV files in a directory, in file name order."""
    return [
        line
        for path in sorted(Path(csv_dir).glob("*.csv"))
        for line in path.read_text("utf-8").splitlines()
    ]


def query_duckdb(data_dir: str, query_name: str) -> pa.Table:
    """Run a query from the SQL library in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if Path(f"{data_dir}/{table}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
                )
        return connection.sql(sql_library.build_statement(query_name)).to_arrow_table()


def query_duckdb_as_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    return query_duckdb(data_dir, query_name).to_pandas().sort_values(["symbol", "pos"])


def assert_same_rows(
    actual_df: DataFrame,
    expected: DataFrame | pa.Table | Sequence[tuple],
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within the given tolerances."""
    actual = actual_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif not isinstance(expected, pa.Table):
        expected = pa.Table.from_pylist(
            [dict(zip(actual.column_names, row, strict=True)) for row in expected],
            actual.schema,
        )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol,
                atol,
                err_msg=name,
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert not [pair for pair in pairs if pair[0] != pair[1]][:5], name


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
