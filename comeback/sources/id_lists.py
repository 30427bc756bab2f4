"""Read and publish daily ID lists: headerless text files with one user ID per line.

Analysts supply lists named ``userid_YYYY-MM-DD``, which are maintained manually and need validation.
A large list may be a directory of that name containing ``part-`` files. Lists published by the jobs
are partitioned by ``cohort_date``, so that multiple tasks can write a large day in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, left, length, substring_index, when

from comeback.config import KEY_COLUMNS
from comeback.functions.dates import ALL_DAYS, DayRange
from comeback.functions.text import parse_filename_date, parse_user_id, strip_padding
from comeback.sources.day_tables import DayPartitionedTable
from comeback.sources.schemas import COHORTS_SCHEMA
from comeback.sources.tables import read_table

# Split on line feeds only; carriage returns are treated as padding.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def add_source_file_columns(text_df: DataFrame) -> DataFrame:
    """Select ``folder``, ``file_name`` and ``line_text`` from a batch or streaming text source.

    A directory of ``part-`` files is treated as a single file named after the directory.
    """
    path = col("_metadata.file_path")
    is_part_file = col("_metadata.file_name").startswith("part-")
    relative_path = when(is_part_file, substring_index(path, "/", -2)).otherwise(
        substring_index(path, "/", -1)
    )
    return text_df.select(
        left(path, length(path) - length(relative_path) - 1).alias("folder"),
        substring_index(relative_path, "/", 1).alias("file_name"),
        col("value").alias("line_text"),
    )


def read_lines(spark: SparkSession, folders: Sequence[str] | str) -> DataFrame:
    """Recursively read the lines of all files in ``folders``. Spark skips names that start with ``.`` or ``_``."""
    paths = [folders] if isinstance(folders, str) else list(folders)
    return add_source_file_columns(spark.read.text(paths, **TEXT_OPTIONS))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``cohort_date`` and ``user_id``, and add a rejection ``reason`` for invalid lines."""
    parsed_df = lines_df.withColumns(
        {
            "cohort_date": parse_filename_date("file_name"),
            "user_id": parse_user_id("line_text"),
        }
    )
    reason = (
        when(col("cohort_date").isNull(), "misnamed file")
        .when(strip_padding("line_text") == "", "blank line")
        .when(col("user_id").isNull(), "invalid id")
    )
    return parsed_df.withColumn("reason", reason)


def valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have a valid user ID and file name."""
    return parsed_df.dropna(subset=KEY_COLUMNS).drop("reason")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file and rejection reason."""
    return parsed_df.dropna(subset="reason").select(
        "folder", "file_name", "line_text", "reason"
    )


def build_listed_cohort(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines to one row per user and day, with the occurrence count in ``n_lines``."""
    return valid_lines(parsed_df).groupBy(KEY_COLUMNS).agg(count("*").alias("n_lines"))


def read_listed_cohort(
    spark: SparkSession,
    data_dir: str,
    list_dirs: Sequence[str] = (),
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Run :func:`build_listed_cohort` for ``days`` on the files in ``list_dirs``, or on ``input_lines`` by default."""
    lines_df = (
        read_lines(spark, list_dirs)
        if list_dirs
        else read_table(spark, data_dir, "input_lines")
    )
    return build_listed_cohort(parse_lines(lines_df).filter(days.covers("cohort_date")))


def published_lists(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the published lists at ``path`` as a cohort table."""
    return DayPartitionedTable(spark, path, COHORTS_SCHEMA, file_format="text")


def publish_lists(
    cohort_df: DataFrame, path: str, days: DayRange
) -> DayPartitionedTable:
    """Write the ID list for each of ``days``, skipping IDs that are null, empty or contain line breaks."""
    table = published_lists(cohort_df.sparkSession, path)
    table.replace_days(
        cohort_df.filter(col("user_id").rlike(r"\A[^\r\n]+\z")),
        days,
        order_by=["user_id"],
    )
    return table
