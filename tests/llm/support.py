"""Test helpers for building small corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comeback.llm.tables import SCHEMAS
from comeback.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÄÖ ü \U0001f600 x\x0by\x01 \x00z",
    "a  b\r\nc\fd e",
]


def words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ne ri so mu la ke di po vu"
) -> str:
    """Generate ``n_words`` words of synthetic text from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_small_dataframe(spark, full_rows, SCHEMAS["documents"]).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in (*names, "row", "a.b")})


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in (Path(data_dir, f"{name}.parquet") for name in SCHEMAS):
            if path.exists():
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def write_tables(spark: SparkSession, folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the given corpus tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            create_small_dataframe(spark, rows, SCHEMAS[name]).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def groups(ids: list, has_edge) -> list[tuple]:
    """Return each row's degree and the minimum id in its connected component, by testing all row index pairs."""
    neighbours = [
        [j for j in range(len(ids)) if j != row and has_edge(row, j)]
        for row in range(len(ids))
    ]

    def find_min_reachable_id(row: int):
        visited, frontier = {row}, {row}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
            visited |= frontier
        return min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )

    return [
        (len(neighbours[row]), find_min_reachable_id(row)) for row in range(len(ids))
    ]
