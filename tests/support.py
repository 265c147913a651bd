"""Helpers for building small test sources and comparing results with the reference SQL."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from intentloop import schemas
from intentloop.definitions import build_definition_sql

# Disable broadcast joins so every operator uses its large-data plan, and set a non-UTC time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def append_rows(source: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Append rows to a source table as a new Parquet file. Missing fields are written as null."""
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
        )
    table_dir = source / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_sql(source: str | Path, query: str) -> list[dict]:
    """Run a DuckDB query against the source tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            if path.stem in query:
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return connection.sql(query).to_arrow_table().to_pylist()


def run_reference_sql(source: str | Path, name: str) -> list[dict]:
    return run_sql(source, build_definition_sql(name))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates, with floats equal to nine digits."""

    def sort_key(row: dict) -> list:
        fields = sorted(
            row.items(), key=lambda field: (isinstance(field[1], float), field[0])
        )
        return [
            f"{value:.6e}" if isinstance(value, float) else _to_comparable_string(value)
            for _, value in fields
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(df: DataFrame, source: str | Path, name: str) -> None:
    assert_same_rows(collect_rows(df), run_reference_sql(source, name))


def _to_comparable_string(value: object) -> str:
    return str(value.timestamp()) if isinstance(value, datetime) else repr(value)
