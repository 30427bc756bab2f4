"""Read and clean daily conversion and churn sheets exported from a spreadsheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    split,
    url_decode,
)

from comeback.functions.text import (
    parse_number,
    parse_percentage,
    parse_sheet_date,
    strip_padding,
)
from comeback.session import materialize
from comeback.sources.schemas import TEXT, build_schema

SHEET_NAME = "check_pay.csv"

# Read cells as strings, so that a spreadsheet error invalidates one value rather than the whole row.
SHEET_SCHEMA = build_schema(user_time=TEXT, transform_rate=TEXT, churn_rate=TEXT)


def read_sheets(spark: SparkSession, sheets_dir: str) -> DataFrame:
    """Read the raw cells of every sheet under ``sheets_dir``, along with its parent directory name.

    The first line is always treated as the header. If it is blank, Spark's CSV reader would drop the next line.
    """
    text_df = spark.read.text(
        sheets_dir, lineSep="\n", pathGlobFilter=SHEET_NAME, recursiveFileLookup=True
    )
    line_id = monotonically_increasing_id().alias("place")
    lines_df = materialize(
        text_df.select(
            "value", "_metadata.file_path", "_metadata.file_block_start", line_id
        )
    )
    headers_df = (
        lines_df.filter(col("file_block_start") == 0)
        .groupBy("file_path")
        .agg(F.min("place").alias("place"))
    )
    encoded_folder = regexp_extract("file_path", r"([^/]*)/[^/]*\z", 1)
    folder = url_decode(replace(encoded_folder, lit("+"), lit("%2B")))
    cells = [
        get(split("value", ","), i).alias(name)
        for i, name in enumerate(SHEET_SCHEMA.names)
    ]
    return lines_df.join(headers_df.select("place"), "place", "left_anti").select(
        folder.alias("folder"), *cells
    )


def clean_sheets(raw_df: DataFrame) -> DataFrame:
    """Parse cells into typed values and drop the blank rows that spreadsheets append. Invalid cells become null."""
    stripped_df = raw_df.withColumns(
        {name: strip_padding(name) for name in SHEET_SCHEMA.names}
    )
    return stripped_df.filter(concat_ws("", *SHEET_SCHEMA.names) != "").withColumns(
        {
            "user_time": parse_sheet_date(col("user_time")),
            "transform_rate": parse_percentage(col("transform_rate")),
            "churn_rate": parse_number(col("churn_rate")),
        }
    )
