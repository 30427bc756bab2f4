"""Helpers for building small test tables and comparing results with reference SQL."""

import math
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from comeback.sources.schemas import TABLE_SCHEMAS

# Base date for test data (a Monday).
DAY = date(2024, 3, 4)

_event_ids = count(1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``DAY``."""
    return DAY + timedelta(offset)


def make_timestamp(offset: int = 0, seconds: int = 0) -> datetime:
    """Return the timestamp ``seconds`` after midnight on ``day(offset)``."""
    return datetime.combine(day(offset), time()) + timedelta(seconds=seconds)


def event(
    user: str | None, offset: int = 0, name: str | None = "firstLogin", **details
) -> dict:
    """Build an event with a monotonically increasing id and time of day. The load date defaults to the event date."""
    event_id = next(_event_ids)
    defaults = {
        "event_date": day(offset),
        "load_date": day(offset),
        "ts": make_timestamp(offset) + timedelta(microseconds=event_id),
    }
    return {"event_id": event_id, "user_id": user, "event": name, **defaults, **details}


def write_rows(path: Path, table_name: str, records: Iterable[dict]) -> None:
    """Write records to a Parquet file using the table's schema. Missing columns are filled with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in record
        ]

    return sorted(records, key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls last."""
    return _sort_records(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert found.column_names == expected.column_names
    assert (
        found.schema.types == expected.schema.types
    ), f"{found.schema.types} != {expected.schema.types}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows instead of {expected.num_rows}"
    found_rows, expected_rows = (
        _sort_records(zip(*table.to_pydict().values(), strict=True))
        for table in (found, expected)
    )
    for found_row, expected_row in zip(found_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of the reference SQL query."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def read_report(folder: Path) -> pd.DataFrame:
    """Recursively read and concatenate the CSV files in ``folder`` with pandas defaults, as an analyst would."""
    return pd.concat(
        [pd.read_csv(path) for path in sorted(folder.rglob("*.csv"))], ignore_index=True
    )


def list_files_by_partition(folder: Path) -> dict[str, set[str]]:
    """Return the data file names in each table partition. Rewritten files get new names."""
    return {
        partition.name: {path.name for path in partition.rglob("part-*")}
        for partition in folder.glob("*=*")
    }


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a retained user scores above a churned one, with ties counting as 0.5."""
    ranks = scores.rank().to_numpy()
    is_retained = np.asarray(labels == 1)
    n_retained = is_retained.sum()
    n_churned = (~is_retained).sum()
    return (ranks[is_retained].sum() - n_retained * (n_retained + 1) / 2) / (
        n_retained * n_churned
    )
