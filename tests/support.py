"""Helpers for building small inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpusmill.core.rows import create_local_dataframe
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.plans.sql import load_statement
from corpusmill.sources.tables import SCHEMAS, table_path


def write_table(data_dir, name, rows):
    """Write tuples to Parquet using the named table's schema and return the file path."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    path = table_path(str(data_dir), name)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return path


def word_rows(kind, words):
    """Build lexicon rows from a string of space-separated words."""
    return [(kind, word, word, "WORD", 1.0) for word in words.split()]


def make_lexicon(spark, rows):
    return Lexicon(create_local_dataframe(spark, rows, SCHEMAS["lexicon"]))


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value."""
    df = create_local_dataframe(
        spark, list(enumerate(values)), f"id int, value {data_type}"
    )
    return [
        result
        for _, result in sorted(df.select("id", column_fn(df["value"])).collect())
    ]


def collect_sorted_rows(df):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def run_sql(query_name, data_dir):
    """Run the named SQL query in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    return run_statement(load_statement(query_name), data_dir)


def run_statement(sql, data_dir):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if Path(table_path(data_dir, table)).exists():
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
                )
        return conn.sql(sql).to_arrow_table()


def assert_equals_sql(df, query_name, data_dir):
    """Assert that the DataFrame's columns, types and rows match the named SQL query, and return the row count."""
    return assert_equals_statement(df, load_statement(query_name), data_dir)


def assert_equals_statement(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_statement(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_rows(actual), _rows(expected))
    return len(actual)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(left, right), f"{left!r} != {right!r}"
    assert len(actual) == len(expected)


def _column_types(table):
    def normalize_type(data_type):
        return (
            [normalize_type(data_type.value_type)]
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, (float, list))], repr(
        row
    )


def _is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
