"""Read and write wide CSV files: a few named columns followed by any number of count columns with dynamic headers.

The dynamic headers cannot be Spark column names: they may differ only in case or collide with a named column, and
query planning takes minutes beyond a few thousand columns. Instead, each row stores its counts as a sparse array
and is serialized to text after the last shuffle. Counts are read back as a dense array. The files use the dialect of
:mod:`comeback.sources.csv_files`, and each starts with the full header.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField, StructType

from comeback.functions.columns import as_column
from comeback.operators.relational import union_by_name
from comeback.session import CountedDataFrame
from comeback.sources.folders import change_suffixes, list_names
from comeback.sources.schemas import TEXT

# Target file size. Multiline CSV files are not splittable, so each is read by a single task.
FILE_BYTES = 32 << 20
NAMED_BYTES_PER_ROW = 64


class WideCsvData(NamedTuple):
    """A parsed wide CSV: ``records`` (named columns and a ``counts`` array) and ``headings`` (``place``, ``heading``)."""

    records: DataFrame
    headings: DataFrame


def write_wide_csv(
    table: CountedDataFrame, count_headers: CountedDataFrame, path: str
) -> None:
    """Write a wide CSV export, overwriting ``path``. An empty table produces a header-only file.

    The last column of ``table`` is a sparse array of (zero-based index, count), sorted by index; null means empty.
    ``count_headers`` has two columns: the index and the header of every count column.
    """
    *named, sparse_field = table.rows.schema
    n_files = (
        table.size * (NAMED_BYTES_PER_ROW + 2 * count_headers.size) // FILE_BYTES + 1
    )
    names = [field.name for field in named]

    sorted_headers = sort_array(
        collect_list(struct("place", _quote_field(col("heading")).alias("field")))
    )["field"]
    header_line = concat_ws(",", *map(lit, names), sorted_headers).alias("_header")
    headers_df = count_headers.rows.toDF("place", "heading").agg(header_line)
    headers_df = headers_df.withColumn(
        "_file", explode(sequence(lit(0), lit(n_files - 1)))
    )
    records_df = table.rows.withColumn("_file", pmod(F.hash(*names), lit(n_files)))
    records_df = records_df.withColumn(
        sparse_field.name,
        col(sparse_field.name).cast("ARRAY<STRUCT<place INT, count LONG>>"),
    )
    partitioned_df = union_by_name(records_df, headers_df).repartitionById(
        n_files, "_file"
    )

    record_line = concat(
        concat_ws(",", *map(_format_field, named)),
        _format_count_fields(col(sparse_field.name), count_headers.size),
    )
    lines_df = partitioned_df.sortWithinPartitions(
        col("_header").isNull(), *names
    ).select(coalesce("_header", record_line))
    lines_df.write.mode("overwrite").text(path, lineSep="\n")
    change_suffixes(lines_df.sparkSession, path, ".txt", ".csv")


def read_wide_csv(spark: SparkSession, path: str, named: StructType) -> WideCsvData:
    """Read a wide CSV export without a shuffle. ``named`` is the schema of the leading columns."""
    lines = posexplode(_split_outside_quotes(col("value"), "\n")).alias(
        "number", "line"
    )
    is_header = col("number") == 0
    fields = col("fields")

    def read_fields(input_path: str, line_filter: Column) -> DataFrame:
        lines_df = (
            spark.read.text(input_path, wholetext=True)
            .select(lines)
            .filter(line_filter)
        )
        # Wrap the split in a generator so that it runs once per line rather than once per field reference.
        return lines_df.select(
            explode(array(_split_outside_quotes(concat("line", lit(",")), ","))).alias(
                "fields"
            )
        )

    count_fields = F.slice(fields, len(named) + 1, size(fields))
    records_df = read_fields(path, ~is_header).select(
        *(
            _unquote_field(fields[i]).cast(field.dataType).alias(field.name)
            for i, field in enumerate(named)
        ),
        count_fields.cast("array<long>").alias("counts"),
    )
    first_file = next(name for name in list_names(spark, path) if name.endswith(".csv"))
    header_df = read_fields(f"{path}/{first_file}", is_header)
    return WideCsvData(
        records_df,
        header_df.select(
            posexplode(transform(count_fields, _unquote_field)).alias(
                "place", "heading"
            )
        ),
    )


def _split_outside_quotes(text: Column, end: str) -> Column:
    """Split ``text`` on the unquoted delimiter ``end``. Every token, including the last, must be followed by it."""
    return regexp_extract_all(text, lit(f'((?:"[^"]*+"|[^"{end}]++)*+){end}'))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _quote_field(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def _format_field(column: StructField) -> Column:
    value = as_column(column.name)
    return coalesce(
        _quote_field(value) if column.dataType == TEXT else value.cast("string"),
        lit(""),
    )


def _format_count_fields(sparse_counts: Column, n_counts: int) -> Column:
    """Serialize sparse counts as ``n_counts`` comma-prefixed fields, filling gaps with zeros."""

    def pad_zeros(previous_entry: Column, next_index: Column) -> Column:
        return repeat(
            lit(",0"), next_index - coalesce(previous_entry["place"] + 1, lit(0))
        )

    def format_entry(entry: Column, i: Column) -> Column:
        return concat(
            pad_zeros(get(sparse_counts, i - 1), entry["place"]),
            lit(","),
            entry["count"],
        )

    return concat_ws(
        "",
        transform(sparse_counts, format_entry),
        pad_zeros(try_element_at(sparse_counts, lit(-1)), lit(n_counts)),
    )
