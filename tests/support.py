"""Helpers for building small tables and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kilocast.schema import CODES, sales_schema
from kilocast.session import configured
from kilocast.storage.scratch import literal_table

HISTORY_SCHEMA = f"row_id bigint, {sales_schema()}"


def day(day_number):
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_number)


def sale(on=1, kg=1.0, **codes):
    """Build a row of the seven sales columns; unspecified codes default to 1."""
    weight = None if kg is None else float(kg)
    return (
        None if on is None else day(on),
        *(codes.get(code, 1) for code in CODES),
        weight,
    )


def create_history_df(spark, sales):
    """Create a sales history DataFrame with row ids assigned in the order of ``sales``."""
    return literal_table(
        spark, [(row_id, *row) for row_id, row in enumerate(sales, 1)], HISTORY_SCHEMA
    )


def values(df, *columns, by=None):
    """Collect one column as values or several as tuples, sorted by ``by`` (default: ``columns``)."""
    sorted_rows = df.orderBy(by or list(columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(query))


def assert_dataframes_equal(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-9
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def override_setting(spark, key, value):
    return configured(spark, {key: value})


def get_parquet_mtimes(directory):
    """Return the path and modification time of every Parquet file under ``directory``."""
    return {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def working_ahead(compute, keys):
    """Precompute ``compute(key)`` for ``keys`` in background threads and yield a lookup function.

    Spark jobs on small tables leave most cores idle, so this makes the suite several times faster.
    """
    pool = ThreadPoolExecutor(4)
    futures = {key: pool.submit(compute, key) for key in keys}
    try:
        yield lambda key: (
            compute(key) if futures[key].cancel() else futures[key].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*_args, **_kwargs):
    raise SimulatedJobFailure


def _sort_rows(data):
    table = data.toArrow() if isinstance(data, DataFrame) else data
    pdf = table.to_pandas(date_as_object=False)
    return pdf.loc[pdf.round(7).sort_values(list(pdf.columns)).index].reset_index(
        drop=True
    )
