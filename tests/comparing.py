"""Comparison of results as unordered rows: exact, except for rounding error in doubles."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depthline.sources.landed import INPUT_TABLES

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-10

Result = DataFrame | pa.Table | list[dict]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """The result of DuckDB SQL over the tables in a data folder."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                database.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return database.sql(statement).to_arrow_table()


def collect_rows(result: Result) -> list[dict]:
    """A result as plain dictionaries, with zone-aware times."""
    return result if isinstance(result, list) else _to_arrow_table(result).to_pylist()


def collect_sorted_values(result: Result, *columns: str) -> list:
    """Some columns of a result, sorted: tuples, or bare values for a single column."""
    picked = sorted(
        ([row[name] for name in columns] for row in collect_rows(result)),
        key=_null_safe_sort_key,
    )
    return [tuple(values) if len(columns) > 1 else values[0] for values in picked]


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Fail unless two results have the same columns and the same rows, in any order."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert (actual.column_names, actual.num_rows) == (
        expected.column_names,
        expected.num_rows,
    )
    flat = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    doubles_last = sorted(flat, key=lambda field: pa.types.is_floating(field.type))
    order = [(field.name, "ascending") for field in doubles_last]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        got, wanted = actual[name], expected[name]
        if pa.types.is_floating(got.type):
            assert got.is_null() == wanted.is_null(), name
            np.testing.assert_allclose(
                got, wanted, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE, err_msg=name
            )
        elif got != wanted:
            # The engines may give equal values different widths.
            for place, values in enumerate(zip(got.to_pylist(), wanted.to_pylist())):
                assert (
                    values[0] == values[1]
                ), f"{name} in {actual.slice(place, 1).to_pylist()}"


def _to_arrow_table(result: Result) -> pa.Table:
    if isinstance(result, DataFrame):
        return result.toArrow()
    return result if isinstance(result, pa.Table) else pa.Table.from_pylist(result)


def _null_safe_sort_key(values) -> list:
    return [(x is not None, repr(x) if isinstance(x, list) else x) for x in values]
