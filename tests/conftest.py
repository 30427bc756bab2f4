import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from comeback.session import build_session
from comeback.sources.schemas import LOG_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def rows_read(spark, monkeypatch) -> dict:
    """Return an accumulator per log table that counts the rows scanned, before any filtering."""
    counters = defaultdict(lambda: spark.sparkContext.accumulator(0))
    read_parquet = DataFrameReader.parquet

    def read_and_count(reader, path):
        df = read_parquet(reader, path)
        table_name = Path(path).stem
        if table_name not in LOG_SCHEMAS:
            return df
        counter = counters[table_name]

        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    return counters
