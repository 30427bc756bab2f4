"""Read and write UTF-8 CSV files with a header, using a lossless dialect.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling, as
spreadsheets and pandas expect. Whitespace and line breaks within values are preserved.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructField, StructType

from comeback.functions.dates import DayRange
from comeback.sources.day_tables import DayPartitionedTable, partition_writer
from comeback.sources.schemas import TEXT, SchemaMismatchError

DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which the reader would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

# Multiline CSV files are not splittable across tasks, so cap the records per file.
WRITE_OPTIONS = {
    **DIALECT,
    "header": True,
    "lineSep": "\n",
    "maxRecordsPerFile": 1_000_000,
}


def write_csv(df: DataFrame, path: str, index: str | None = None) -> None:
    """Write CSV files to a new directory. The ``index`` column is written first, with an empty header."""
    if index:
        df = df.select(
            col(index).alias(""), *(name for name in df.columns if name != index)
        )
    df.write.options(**WRITE_OPTIONS).csv(path)


def export_partitions(df: DataFrame, path: str, **partitions: Column) -> None:
    """Export CSV files partitioned by ``partitions``, overwriting the matching partitions."""
    partition_writer(df.withColumns(partitions), *partitions).options(
        **WRITE_OPTIONS
    ).csv(path)


def export_days(df: DataFrame, path: str, days: DayRange) -> None:
    """Export CSV files to one ``day=`` partition per cohort date, overwriting previous exports of all ``days``.

    The date is also kept as a data column, so that each file is self-contained.
    """
    export_df = df.withColumn("day", col("cohort_date"))
    DayPartitionedTable(
        df.sparkSession, path, export_df.schema, "day", "csv", WRITE_OPTIONS
    ).replace_days(export_df, days)


def _read_options(line_sep: str) -> dict:
    # Spark substitutes ``nullValue`` for empty fields and then treats any matching string as null.
    # A unique sentinel prevents empty strings and literals like "NULL" from being read as null.
    null_sentinel = uuid.uuid4().hex
    return {
        **DIALECT,
        "lineSep": line_sep,
        "multiLine": True,
        "nullValue": null_sentinel,
        "recursiveFileLookup": True,
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    unnamed_index: bool = False,
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV files, failing fast on any header or value that does not match ``schema``.

    Set ``unnamed_index`` if the schema's first column has an empty header.
    """
    options = _read_options(line_sep)
    fields = list(schema)
    if unnamed_index:
        # Spark writes an empty column name as "", while pandas writes an empty field.
        header = spark.read.options(**options).csv(path, "first_name STRING").first()
        index_name = (
            options["nullValue"] if header and header.first_name is None else ""
        )
        fields[0] = StructField(index_name, fields[0].dataType)
    reader = spark.read.options(
        **options, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, StructType(fields)).toDF(*schema.names)


def read_raw_csv(
    spark: SparkSession, path: str, header_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read external CSV files as strings, resolving each column to its first match in ``header_aliases``.

    Empty fields become null, and ``malformed`` holds the raw record if it has the wrong number of fields.
    The job fails if a column is missing or if headers differ between files.
    """
    header = spark.read.options(**_read_options("\n")).csv(path).first() or [None]
    options = _read_options("\r\n" if (header[-1] or "").endswith("\r") else "\n")
    header = [name and name.removesuffix("\r") for name in header]
    column_by_header = {
        (name or "").removeprefix("\ufeff"): f"cell_{i}"
        for i, name in enumerate(header)
    }
    missing = [
        names[0]
        for names in header_aliases.values()
        if column_by_header.keys().isdisjoint(names)
    ]
    if missing:
        raise SchemaMismatchError(f"{path} lacks the columns {missing}")

    names = [
        *(options["nullValue"] if name is None else name for name in header),
        "_malformed",
    ]
    reader = spark.read.options(
        **options,
        header=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="_malformed",
    )
    raw_df = reader.csv(path, StructType([StructField(name, TEXT) for name in names]))
    raw_df = raw_df.toDF(*(f"cell_{i}" for i in range(len(header))), "malformed")
    source_columns = {
        column: next(
            column_by_header[name] for name in names if name in column_by_header
        )
        for column, names in header_aliases.items()
    }
    return raw_df.select(
        *(
            nullif(source, lit("")).alias(column)
            for column, source in source_columns.items()
        ),
        "malformed",
    )
