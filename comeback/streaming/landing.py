"""Streaming file sources for landing directories, and a helper to run streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from comeback.sources.id_lists import TEXT_OPTIONS, add_source_file_columns
from comeback.sources.schemas import TABLE_SCHEMAS

# By default, Spark ignores files over a week older than the newest one, which can skip files that were moved in.
# This value effectively disables expiry, at the cost of tracking every file name.
MAX_FILE_AGE = "365000d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``path`` using the declared schema of ``table_name``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(path)
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files in ``path`` and its subdirectories, with source file columns."""
    return add_source_file_columns(
        _create_stream_reader(spark, files_per_batch).text(path, **TEXT_OPTIONS)
    )


def run_stream(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> None:
    """Process all available data and return, or run indefinitely given an interval such as ``"5 minutes"``.

    The checkpoint is stored in ``output_dir``, so the next run resumes where this one stopped or failed.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/position")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
