"""Strict parsers for manually maintained text data. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType

PADDING_CHARS = " \t\r"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A(-?[0-9]+)(\.0*)?\z"
ISO_DATE_PATTERN = r"\A[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}\z"
MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
BYTES_LITERAL_PATTERN = r"\Ab'(.*)'\z"
USER_ID_PATTERN = r"\A[0-9a-f]{24}\z"
ID_LIST_FILENAME_PATTERN = r"\Auserid_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z"


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return btrim(text, lit(PADDING_CHARS))


def parse_number(text: Column) -> Column:
    """Parse a decimal number, rejecting exponents, plus signs and leading or trailing decimal points."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer as ``data_type`` without losing precision. A trailing ``.0`` is allowed."""
    return regexp_extract(text, INTEGER_PATTERN, 1).try_cast(data_type)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in ``YYYY-MM-DD`` format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_percentage(text: Column) -> Column:
    """Parse a number with an optional trailing percent sign: ``4.50%`` becomes 4.5."""
    return parse_number(regexp_replace(text, r"%\z", ""))


def parse_sheet_date(text: Column) -> Column:
    """Parse a month-first spreadsheet date such as ``2/3/24``, assuming the years 2000 to 2099."""
    iso_date = regexp_replace(text, MONTH_DAY_YEAR_PATTERN, "20$3-$1-$2")
    return when(text.rlike(MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def parse_user_id(line: Column | str) -> Column:
    """Parse a user ID from a line of an ID list, stripping any padding and ``b'…'`` wrapper."""
    user_id = regexp_replace(strip_padding(line), BYTES_LITERAL_PATTERN, "$1")
    return when(user_id.rlike(USER_ID_PATTERN), user_id)


def parse_filename_date(file_name: Column | str) -> Column:
    """Extract the date from a file name of the form ``userid_YYYY-MM-DD``."""
    return nullif(
        regexp_extract(file_name, ID_LIST_FILENAME_PATTERN, 1), lit("")
    ).try_cast("date")
