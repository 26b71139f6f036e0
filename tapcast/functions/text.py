"""Expressions for parsing lines, CSV cells and numbers from raw text files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    expr,
    lower,
    split,
    transform,
    trim,
    when,
)

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"


def lines(text: Column | str) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(text, r"\r?\n")


def split_non_blank_lines(text: Column | str) -> Column:
    """Split text into lines, dropping those that are empty or contain only spaces."""
    return F.filter(lines(text), lambda line: trim(line) != "")


def cells(line: Column) -> Column:
    """Split an unquoted CSV line into cells and trim their surrounding spaces."""
    return transform(split(line, ","), lambda cell: trim(cell))


def format_csv_row(columns: Sequence[str]) -> Column:
    """Format columns as a CSV line, with nulls as empty cells. Values must not need quoting."""
    cell_exprs = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    return expr(f"concat_ws(',', {cell_exprs})")


def index_of(names: Column | str, name: Column | str) -> Column:
    """Return the first zero-based index of `name` in `names`, or -1 if absent (for which `F.get` returns null)."""
    return (array_position(names, name) - 1).cast("int")


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number. Return null for anything else, such as `nan`, `inf`, `0x10` or `1e999`."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer. Return null for other text and for values that overflow `data_type`."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_missing(cell: Column) -> Column:
    """Check whether an already trimmed cell is empty or `nan` (case-insensitive)."""
    return lower(cell).isin("", "nan")


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any number."""
    return expr(f"nanvl({col_name}, NULL)")
