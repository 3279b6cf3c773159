"""Helpers for building small test registers and comparing results with their SQL definitions."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from placetally.definitions import load_definitions
from placetally.sources.schemas import SCHEMAS

DEFINITIONS = load_definitions()
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

# The places, fixes and rules below, like all people and addresses in the tests, are synthetic.
REFERENCE_TABLES = {
    "place_hierarchy": [
        (1, "Coast", "Bay"),
        (2, "Coast", "Dunes"),
        (3, "Hills", "Crête"),
        (4, "Hills", "Vale"),
        (5, "Plains", "Acre"),
        (6, "Plains", "Barren"),
    ],
    "name_fixes": [
        (4, "subdistrict", "remove", "Council", ""),
        (1, "district", "remove", "Region", ""),
        (2, "district", "rename", "Uplands", "Hills"),
        (3, "subdistrict", "remove", "Town Council", ""),
        (5, "subdistrict", "rename", "Old Bay (St. Ann)", "Bay"),
    ],
    "address_rules": [
        (3, [3], ["st. ann"], "Coast", "Bay", True),
        (1, [3], ["(VAL)"], "Hills", "Vale", False),
        (2, [1, 4], ["sandy", "Dune"], "Coast", "Dunes", False),
        (4, [2, 3], ["crÊte"], "Hills", "Crête", True),
        (5, [4], ["never typed"], "Plains", "Acre", False),
    ],
}


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def person(pmi_id, sex="F", born="2013-01-01", died=None) -> tuple:
    return pmi_id, sex, day(born), day(died)


def address(
    pmi_id, line1="1 Test Rd", code="0001", added="2021-01-01", active=1, **lines
) -> tuple:
    other_lines = (lines.get(f"line{number}") for number in (2, 3, 4))
    return pmi_id, line1, *other_lines, code, active, parse_timestamp(added)


def geocode(
    pmi_id, subdistrict, added="2021-01-01", district="Any", code=None, suburb=None
):
    return pmi_id, code, None, suburb, district, subdistrict, parse_timestamp(added)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_register(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a register as Parquet. Omitted tables are empty unless in ``REFERENCE_TABLES``."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            tables.get(name, REFERENCE_TABLES.get(name, [])),
        )
    return str(folder)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a register with DuckDB and return the schema (as Spark dtypes) and sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), sort_rows(result.fetchall())


def get_expected_rows(name: str, folder: str) -> list[tuple]:
    """Run the named SQL definition against a register and return the sorted rows."""
    return run_sql(DEFINITIONS[name], folder)[1]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, order, types and rows (with duplicates) match the SQL result."""
    expected_dtypes, expected_rows = run_sql(sql, folder)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected_rows)
