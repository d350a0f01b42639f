"""Test helpers for building small tables, querying Parquet files and comparing results."""

import math
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sunsift.queries.statements import load_statement

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<date>": pa.list_(pa.date32()),
}


def day(day_number):
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def make_reading(on=1, currents=(), voltages=(), **overrides):
    """Build one daily inverter reading, using default identifiers unless overridden."""
    return {
        "raw_site_id": "7",
        "site_name": "Alder",
        "hw_id": "H1",
        "inverter_name": "INV-1",
        "reading_date": on and day(on),
        **{f"idc_{n}": value for n, value in enumerate(currents, 1)},
        **{f"vdc_{n}": value for n, value in enumerate(voltages, 1)},
        **overrides,
    }


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows using the given table's schema.

    Missing IDs default to the 1-based row number; other missing columns are null.
    """
    columns = {}
    for name, sql_type in table.types.items():
        values = [
            row.get(name, n if name == table.id_column else None)
            for n, row in enumerate(rows, 1)
        ]
        if sql_type.startswith("decimal"):
            precision, scale = map(int, sql_type[len("decimal(") : -1].split(","))
            values = [
                None if value is None else round(Decimal(str(value)), scale)
                for value in values
            ]
            columns[name] = pa.array(values, pa.decimal128(precision, scale))
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, list(rows)))


def write_tables(data_dir, tables):
    """Write ``{table: rows}`` as one Parquet file per table and return the directory path."""
    Path(data_dir).mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), f"{data_dir}/{table.name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_statement(data_dir, name):
    return run_sql(data_dir, load_statement(name))


def collect_sorted_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual, expected, **tolerances):
    """Assert equal columns and rows, ignoring row order. Doubles use per-column tolerances."""
    column_names = expected.schema.names
    assert actual.schema.names == column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerances.get(name, 1e-9))
            for name, a, b in zip(column_names, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{column_names}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b


def _sort_key(row):
    def to_comparable(value):
        if isinstance(value, float):
            return round(value, 3)
        return str(value) if isinstance(value, list) else value

    return [(value is not None, to_comparable(value)) for value in row]
