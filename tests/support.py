"""Helpers for building test data and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tarmac import schemas
from tarmac.config import DEFAULT_TABLES, Limits, RunConfig
from tarmac.sources.datasets import SCHEMAS, table_path
from tarmac.sources.files import Folder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2025, 1, 1, 12)
CSV_HEADER = ",".join(schemas.REPORT_COLUMNS)


class SimulatedCrash(Exception):
    """Raised to simulate a job's process being killed."""


def crash_before_commit(table):
    """Return a context manager that crashes a job between the table's data write and commit."""
    create_text = Folder.create_text

    def create_text_or_crash(folder, name, text):
        if folder.path == table.path:
            raise SimulatedCrash
        create_text(folder, name, text)

    return mock.patch.object(Folder, "create_text", create_text_or_crash)


def partition_files(table):
    """Map each partition directory of a table to its data file names."""
    partition_dirs = Path(table.path).glob("*=*")
    return {
        path.name: {file.name for file in path.glob("part-*")}
        for path in partition_dirs
    }


def report(flight_id="F1", **overrides):
    """Build a raw report for an on-time flight, with ``overrides`` applied."""
    return {
        "flight_id": flight_id,
        "origin": "AAA",
        "dest": "BBB",
        "scheduled_dep": "2025-01-01 12:00:00",
        "actual_dep": "2025-01-01 12:05:00",
        "delay_min": "5",
        "status": "ON_TIME",
        "pax_count": "100",
        "source_file": "a.csv",
        "delivered_at": NOON,
        "bronze_loaded_at": NOON,
    } | overrides


def make_flight(flight_id="F1", day=0, **overrides):
    """Build a Silver row for a noon flight ``day`` days into 2025, with ``overrides`` applied."""
    return {
        "flight_id": flight_id,
        "origin": "AAA",
        "dest": "BBB",
        "scheduled_dep_ts": NOON + timedelta(days=day),
        "actual_dep_ts": NOON + timedelta(days=day, minutes=5),
        "delay_min": 5,
        "status": "ON_TIME",
        "pax_count": 100,
        "source_file": "a.csv",
        "bronze_loaded_at": NOON,
        "silver_loaded_at": NOON,
    } | overrides


def is_operated(row):
    return row["status"] not in (None, "CANCELLED")


def make_csv_text(*reports):
    """Render reports as the contents of a source CSV file."""
    lines = (
        ",".join(row[name] or "" for name in schemas.REPORT_COLUMNS) for row in reports
    )
    return "\n".join([CSV_HEADER, *lines]) + "\n"


def write_settings(source_path, tables=DEFAULT_TABLES, **limits):
    """Write a config file next to the source and return its path."""
    path = source_path.with_name("settings.json")
    path.write_text(RunConfig(str(source_path), tables, Limits(**limits)).to_json())
    return str(path)


def make_arrow_table(rows, schema):
    columns = (column.split() for column in schema.split(","))
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in columns]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_df(spark, reports):
    return make_df(spark, reports, schemas.BRONZE_SCHEMA)


def make_silver_df(spark, flights):
    return make_df(spark, flights, schemas.SILVER_SCHEMA)


def write_dataset(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(query))


def values(df, *columns):
    """Collect the columns into a sorted list: scalars for one column, tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return [row if len(columns) > 1 else row[0] for row in sorted(rows, key=_sort_key)]


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_rows(actual_df, expected_df):
    """Assert that two DataFrames have the same rows, comparing only the expected columns."""
    assert_same_table(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def _sort_key(row):
    rounded = (round(value, 7) if isinstance(value, float) else value for value in row)
    return [
        (value is not None, value) for value in rounded if not isinstance(value, list)
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
