"""Test helpers for comparing results and building small inputs."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moodwire import schemas
from moodwire.frames import to_arrow_table, create_small_df
from moodwire.sources.inputs import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def payload(**fields) -> bytes:
    return json.dumps(fields).encode()


def make_texts_df(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of ``id`` and ``text``, with sequential IDs starting at 0."""
    return create_small_df(spark, list(enumerate(texts)), "id bigint, text string")


def make_posts_df(spark: SparkSession, *posts: tuple) -> DataFrame:
    """Create a posts DataFrame from tuples, padding missing trailing columns with nulls."""
    return create_small_df(spark, posts, schemas.POST_SCHEMA)


def collect_in_id_order(df: DataFrame, column) -> list:
    return [value for _, value in rows(df.select("id", column))]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def list_files_recursive(path) -> set[Path]:
    return {file for file in Path(path).rglob("*") if file.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including full scan details."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, tolerating summation-order error in doubles."""
    actual = df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _columns(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-12, abs_tol=1e-14)
    return actual == wanted
