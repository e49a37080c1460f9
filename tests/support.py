"""Helpers for building small tables and comparing results."""

import io
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscore.plans.skew import BROADCAST_ROWS_SETTING, ROWS_PER_SHARD_SETTING
from shelfscore.sources.filesystem import Folder
from shelfscore.sources.tables import ALL_TABLES, InputTable

CATALOG_SCHEMA = "item_id string, avg_rating double, rating_count bigint, title string, authors string, year int"
# Force small tables through the large-scale code paths: lower the hot key threshold and disable broadcast joins.
LARGE_SCALE_SETTINGS = {
    ROWS_PER_SHARD_SETTING: 8,
    BROADCAST_ROWS_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def data_folder(scale: str) -> str:
    """Return the path of the generated dataset for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc_time(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def _to_arrow(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(_to_arrow(rows, schema))


def write_table(table: InputTable, rows: Iterable[Sequence], folder: Path | str) -> str:
    """Append the rows to a folder as a new Parquet file and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow(rows, table.schema), Path(folder) / f"{uuid.uuid4().hex}.parquet"
    )
    return str(folder)


def write_text(lines: Iterable[str], path: Path) -> str:
    """Write a UTF-8 text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text_files(folder: str) -> list[str]:
    """Read the lines of a folder's part files in filename order."""
    files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(table: str) -> Iterator[None]:
    """Inject and expect a job failure after a table's files are written but before they are committed."""
    original_create_text = Folder.create_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(table):
            raise SimulatedJobFailure(f"stopped before committing {table}")
        original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", fail_on_commit), pytest.raises(
        Exception, match="stopped before committing"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving order, with timestamps in UTC."""
    return _to_tuples(df.toArrow())


def _sort_key(row: tuple) -> str:
    """Build a sort key with doubles last, so other columns take precedence over floating-point noise."""
    values = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    return repr(
        [
            value
            for _, value in sorted(
                zip(row, values), key=lambda pair: isinstance(pair[0], float)
            )
        ]
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} != {right_row}"
    assert len(left) == len(
        right
    ), f"unmatched: {(left[len(right) :] or right[len(left) :])[:5]}"


def run_sql(
    sql: str, data_dir: str, tables: Sequence[InputTable] = ALL_TABLES
) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the data folder's tables as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in tables:
            path = table.path_in(data_dir)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(conn.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(
    actual: pa.Table, sql: str, data_dir: str, tables: Sequence[InputTable] = ALL_TABLES
) -> None:
    """Assert that the result is non-empty and matches the SQL query's column names, types and rows."""
    expected = run_sql(sql, data_dir, tables)
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
