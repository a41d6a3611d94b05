"""Collect results as plain Python values and compare them with a query's reference SQL."""

import math
from pathlib import Path

import duckdb


def values(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving row order and time zones."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(values(df, *columns), key=_nulls_first_key)


def get_file_mtimes(directory):
    """Map the relative path of each data file under a directory to its modification time."""
    directory = Path(directory.removeprefix("file:"))
    files = (path for path in directory.rglob("[!_.]*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql, data_dir):
    return _to_tuples(run_sql(sql, data_dir))


def diff_against_sql(df, sql, data_dir):
    """Describe the first mismatch with the SQL result, or return None if the results match."""
    expected = run_sql(sql, data_dir)
    if df.columns != expected.column_names:
        return f"columns {df.columns} instead of {expected.column_names}"
    actual_rows = collect_sorted(df)
    expected_rows = sorted(_to_tuples(expected), key=_nulls_first_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_values_equal, actual_row, expected_row)):
            return f"{actual_row} instead of {expected_row}"
    return (
        f"{len(actual_rows)} rows instead of {len(expected_rows)}"
        if len(actual_rows) != len(expected_rows)
        else None
    )


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _nulls_first_key(row):
    row = row.values() if isinstance(row, dict) else row
    return [
        (v is not None, _nulls_first_key(v) if isinstance(v, list | dict) else v)
        for v in row
    ]


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
