"""Helpers for comparing Spark results against DuckDB or pure Python reference implementations."""

import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quaydesk.sources.inputs import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each input table registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples. The sort key rounds floats to tolerate floating-point error."""
    table = _to_arrow(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    got, want = _to_arrow(actual), _to_arrow(expected)
    assert _schema_signature(got) == _schema_signature(want)
    assert got.num_rows == want.num_rows
    for got_row, want_row in zip(sorted_rows(got), sorted_rows(want)):
        assert all(map(_is_close, got_row, want_row)), f"{got_row} != {want_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_subplans(df: DataFrame) -> list[str]:
    """Return the physical plan subtree rooted at each shuffle ``Exchange`` node."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    subplans = []
    for start, line in enumerate(lines):
        if line.lstrip(" :+-").startswith("Exchange"):
            end = next(
                (i for i in range(start + 1, len(lines)) if depths[i] <= depths[start]),
                None,
            )
            subplans.append("\n".join(lines[start:end]))
    return subplans


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def find_connected_components(edges: list[tuple]) -> list[set]:
    """Find the connected components of a small graph using union by size."""
    component_by_node = {}
    for edge in edges:
        small, large = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if small is not large:
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1, round(value, 4))
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-10, abs_tol=1e-10)
    return got == want
