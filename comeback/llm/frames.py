"""DataFrame utilities shared by several corpus operators."""

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark import Broadcast, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    shiftleft,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from comeback.functions.columns import as_column, null_to_zero
from comeback.functions.hashing import hash_to_uniform
from comeback.operators.relational import (
    ROW_BITS,
    broadcast_if_small,
    top_n_per_key,
    is_broadcastable,
)
from comeback.session import (
    materialize,
    materialize_with_count,
    resolve_output_dir,
    create_small_dataframe,
)

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes added to each document's text size, to bound the number of tiny documents per task.
DOCUMENT_OVERHEAD = 64

# Up to this many duplicate rows may go to the same task without salting.
MAX_UNSALTED_DUPLICATES = 8

# A lookup salts keys with more than ROWS_PER_SPLIT rows. Buckets grow so that at most MAX_SPLIT_KEYS keys are salted.
ROWS_PER_SPLIT = 10_000
MAX_SPLIT_KEYS = 100_000


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark delete its upstream shuffle files.

    A multi-phase job then only needs enough disk for its largest phase.
    """
    with _shuffle_cleanup_enabled(df) as cleanup_df:
        return materialize(cleanup_df)


def checkpoint_for_join(aggregates: DataFrame) -> DataFrame:
    """Checkpoint narrow per-group aggregates, like :func:`checkpoint_and_cleanup`, to join back to their source rows.

    Rows are counted during the write, and a small result is broadcast, which avoids shuffling skewed groups.
    """
    with _shuffle_cleanup_enabled(aggregates) as cleanup_df:
        return broadcast_if_small(*materialize_with_count(cleanup_df))


@contextmanager
def _shuffle_cleanup_enabled(df: DataFrame) -> Iterator[DataFrame]:
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame reads this setting at creation time, so create a new one.
        yield df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, giving Spark accurate size statistics.

    A checkpoint retains its plan's size estimate, and every join multiplies the estimates of its inputs. In
    iterative joins, the estimates grow to millions of digits and planning takes longer than execution.
    """
    path = resolve_output_dir(df.sparkSession, None, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size. Results are unaffected.

    Full texts fill Spark's default 64 MB batches, and every running task holds several off-heap copies of its batch.
    Spark reads the setting at execution time, after the operator has returned, so it stays set for the session.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "4m")


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its code using cloudpickle. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def compute_total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if there are no rows."""
    return df.agg(null_to_zero(F.sum(column))).collect()[0][0]


def estimate_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, including per-document overhead, for sizing tasks."""
    return compute_total(
        documents, null_to_zero(octet_length("text")) + DOCUMENT_OVERHEAD
    )


def compute_partition_count(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def add_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size: Column | str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` over the total order given by ``order_by``.

    Rows are range-partitioned and only one total per partition is collected, so a skewed key
    is spread over many tasks. ``df`` is read twice and should be cheap to compute.
    """
    size = as_column(size).cast("long")
    partitioned = checkpoint_and_cleanup(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(sorted(partitioned.groupBy("_range").agg(F.sum(size)).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0), strict=False)
    offsets = broadcast_if_small(
        create_small_dataframe(df.sparkSession, offsets, "_range INT, _start LONG"),
        len(totals),
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.repartitionById(max(totals, default=0) + 1, "_range")
        .withColumn(output_col, null_to_zero(F.sum(size).over(preceding_rows)))
        .join(offsets, "_range")
        .withColumn(output_col, col(output_col) + col("_start"))
        .drop("_range", "_start")
    )


def salt_duplicates(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a ``copy`` salt column, so that hashing all columns distributes even millions of identical rows.

    Where more than ``MAX_UNSALTED_DUPLICATES`` rows share ``keys`` (nulls included), identical rows are numbered from 0.
    They are counted before the shuffle and re-expanded in parallel. All other rows get 0 and are not repartitioned.
    """
    key = struct(*keys)
    unsalted = documents.withColumn("copy", lit(0).cast("long"))
    hot_keys = checkpoint_and_cleanup(
        documents.groupBy(key.alias("_key"))
        .count()
        .filter(col("count") > MAX_UNSALTED_DUPLICATES)
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return unsalted
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    join_condition = key == col("_key")
    row_counts = (
        documents.join(hot_keys, join_condition, "left_semi")
        .groupBy(documents.columns)
        .agg(count("*").alias("_rows"))
    )
    return unsalted.join(hot_keys, join_condition, "left_anti").unionByName(
        replicate_rows(row_counts, documents.columns, "_rows")
    )


def replicate_rows(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Expand each row into ``count_col`` rows across many tasks, replacing the count with a 0-based ``copy`` index."""
    n_buckets = ceil(sqrt(count_col))
    salted = df.withColumn("_lane", explode(sequence(lit(0), n_buckets - 1)))
    salted = salted.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *keys, "_lane"
    )
    return salted.withColumn(
        "copy", explode(sequence("_lane", col(count_col) - 1, n_buckets))
    ).drop("_lane", count_col)


def look_up(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: Column, narrow: bool = True
) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``key`` and the number of matching ``df`` rows in ``n_rows``.

    A small, ``narrow`` lookup table is broadcast. Otherwise rows with a hot key are salted by a hash of ``spread_by``,
    and their lookup row is replicated to every salt bucket. Only the bounded list of hot keys is then broadcast.
    """
    lookup = checkpoint_and_cleanup(lookup)
    n_keys, n_matching_rows = lookup.agg(
        count("*"), null_to_zero(F.sum("n_rows"))
    ).first()
    if narrow and is_broadcastable(n_keys):
        return df.join(broadcast(lookup.drop("n_rows")), key, "left")
    n_buckets = ceil(
        col("n_rows")
        / max(ROWS_PER_SPLIT, compute_partition_count(n_matching_rows, MAX_SPLIT_KEYS))
    )
    hot_keys = broadcast(
        lookup.filter(n_buckets > 1).select(key, n_buckets.alias("_lanes"))
    )
    salted = df.join(hot_keys, key, "left").withColumn(
        "_lane", null_to_zero(pmod(xxhash64(spread_by), "_lanes"))
    )
    replicated_lookup = lookup.withColumn(
        "_lane", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted.join(replicated_lookup.drop("n_rows"), [key, "_lane"], "left").drop(
        "_lane", "_lanes"
    )


def parquet_row_position(df: DataFrame) -> Column | None:
    """Return a column that increases in write order, or None if ``df`` is not read from Parquet.

    It combines the row's index within its file with the partition number in the file name, if present.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        partition = regexp_extract(
            metadata["file_name"], r"^part-(\d{1,9})\b", 1
        ).try_cast("long")
        position = shiftleft(null_to_zero(partition), ROW_BITS) + metadata["row_index"]
        df.select(position)
    except AnalysisException:
        return None
    return position


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return xxhash64("text").alias("text_hash")


def row_hash(df: DataFrame) -> Column:
    """Hash the whole row for tie-breaking. Unlike the row itself, the hash is orderable even if a column is a map."""
    return xxhash64(*(as_column(name).cast("string") for name in df.columns))


def bounded_sample(df: DataFrame, max_rows: int, per: str | None = None) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``doc_id`` hashes, overall or for each value of ``per``.

    A prefilter based on each group's row count leaves about twice that many rows to shuffle and rank.
    """
    sample_key = hash_to_uniform(xxhash64("doc_id"), "sample")
    order_by = [sample_key, xxhash64(*df.columns)]
    n_candidates = 2 * max_rows + 50
    if per is None:
        return (
            df.filter(sample_key * df.count() < n_candidates)
            .orderBy(order_by)
            .limit(max_rows)
        )
    grouped = df.withColumn("_group", xxhash64(per))
    sizes = checkpoint_and_cleanup(
        grouped.groupBy("_group").agg(count("*").alias("_rows"))
    )
    candidates = grouped.join(
        broadcast_if_small(sizes, sizes.count()), "_group"
    ).filter(sample_key * col("_rows") < n_candidates)
    return top_n_per_key(candidates, ["_group", "_rows"], order_by, max_rows).select(
        df.columns
    )
