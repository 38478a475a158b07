"""Compare Spark results with each other and with DuckDB results, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER": "int",
}


def collect_row_counts(df):
    """Collect the rows as a multiset of tuples."""
    table = df.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def connect_duckdb(folder):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        path_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{path_pattern}')"
        )
    return connection


def assert_matches_sql(df, query, folder):
    """Assert that schema and rows match the DuckDB query, with a tolerance for doubles. Return the row count."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(query)
        expected_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        actual = collect_row_counts(df)
        expected = Counter(relation.fetchall())

    if "double" in expected_types:
        assert actual.total() == expected.total()
        for actual_row, expected_row in zip(
            *(
                sorted(row_counts.elements(), key=_non_float_sort_key)
                for row_counts in (actual, expected)
            )
        ):
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
    else:
        assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
    return actual.total()


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])
