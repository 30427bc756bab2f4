"""Spark session setup, the shared scratch directory, and helpers for checkpointing, caching and concurrent jobs."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

# These settings only reduce runtime and storage; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class CountedDataFrame(NamedTuple):
    """A DataFrame that is cheap to read, and its row count."""

    rows: DataFrame
    size: int


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` picks the master by default."""
    builder = SparkSession.builder.appName("comeback").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder: on a cluster its content
    would vanish with the machine, so the setting is required there.
    """
    context = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not scratch_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = Path(tempfile.mkdtemp(prefix="comeback-")).as_uri()
    if not context.getCheckpointDir():
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the scratch directory."""
    output_path = (
        output_dir or f"{get_scratch_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )
    logger.info("Writing %s to %s", job_name, output_path)
    return output_path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, so it is computed once and survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the result of :func:`materialize`, followed by aggregates observed during the write (dates as strings).

    Metrics are read from the completed query. An ``Observation`` would wait for a listener event that a busy cluster
    may drop, and in Spark 4.1 it leaves the session unable to serialize MLlib models that have a training summary.
    """
    observed = df.observe(
        "measures",
        *(aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)),
    )
    materialized = materialize(observed)
    return (
        materialized,
        *json.loads(
            observed._jdf.queryExecution().observedMetrics().apply("measures").json()
        ).values(),
    )


def materialize_with_count(df: DataFrame) -> CountedDataFrame:
    """Return the result of :func:`materialize` with its row count, without running an extra Spark job."""
    return CountedDataFrame(*materialize_with_metrics(df, count("*")))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the repeated passes of a model fit, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows of statistics without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list:
    """Run independent callables in a thread pool so their Spark jobs share the cluster; return results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Any], Any],
    items: Iterable,
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Apply ``func`` to every item using :func:`run_concurrently`."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
