"""Read and validate analyst-supplied feature and label extracts (CSV files exported from a DataFrame)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructField

from comeback.config import NUMERIC_FEATURES
from comeback.functions.columns import alias_columns
from comeback.functions.text import parse_iso_date, parse_integer
from comeback.operators.relational import broadcast_if_small
from comeback.session import materialize
from comeback.sources.csv_files import read_raw_csv
from comeback.sources.schemas import DATE, TABLE_SCHEMAS, TEXT

# Headers used by analysts, where they differ from the column names. The column names are accepted too.
HEADER_ALIASES = {
    "feature_extract": {
        "row_id": "",
        "user_id": "userid",
        "signin": "SignIn",
        "cohort_date": "date",
    },
    "label_extract": {"row_id": "", "user_id": "full_id"},
}
REQUIRED_COLUMNS = ("user_id", "row_id", "y")


def read_handover(
    spark: SparkSession, path: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV extract and return its valid rows in the table's schema and its raw rejected rows with a ``reason``.

    A valid row has as many fields as the header, values of the declared types, a ``user_id``, a unique
    ``row_id`` and no negative numeric features. Label rows must also have a ``y`` of 0 or 1.
    """
    schema = TABLE_SCHEMAS[table]
    header_aliases = {
        name: (HEADER_ALIASES[table].get(name, name), name) for name in schema.names
    }
    raw_df = materialize(read_raw_csv(spark, path, header_aliases))
    parsed_columns = {field.name: _parse_field(field) for field in schema}
    keyed_df = raw_df.withColumn("number", parsed_columns["row_id"])
    duplicate_ids_df = materialize(
        keyed_df.dropna(subset="number")
        .groupBy("number")
        .count()
        .filter(col("count") > 1)
    )
    rejection_rules = {
        "wrong number of fields": col("malformed").isNotNull(),
        **{
            f"no {name}": col(name).isNull()
            for name in REQUIRED_COLUMNS
            if name in parsed_columns
        },
        **{
            f"unreadable {name}": col(name).isNotNull() & value.isNull()
            for name, value in parsed_columns.items()
        },
        **{
            f"negative {name}": parsed_columns[name] < 0
            for name in NUMERIC_FEATURES
            if name in parsed_columns
        },
        **(
            {"y is not 0 or 1": ~parsed_columns["y"].isin(0, 1)}
            if "y" in parsed_columns
            else {}
        ),
        "repeated row_id": col("count").isNotNull(),
    }
    reason = coalesce(
        *(when(condition, message) for message, condition in rejection_rules.items())
    )
    checked_df = keyed_df.join(
        broadcast_if_small(duplicate_ids_df, duplicate_ids_df.count()), "number", "left"
    )
    checked_df = checked_df.withColumn("reason", reason)
    valid_df = checked_df.filter(col("reason").isNull()).select(
        alias_columns(parsed_columns)
    )
    return valid_df, checked_df.dropna(subset="reason").select(
        *raw_df.columns, "reason"
    )


def _parse_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.dataType == TEXT:
        return raw_value
    return (
        parse_iso_date(raw_value)
        if field.dataType == DATE
        else parse_integer(raw_value, field.dataType)
    )
