"""Parsing the text cells of ';'-delimited lab files with Catalyst expressions.

Every rule is a regular expression or a cast, so parsing runs inside the JVM
and whole-stage code generation; no Python touches a cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# A decimal number written with '.', optionally with an exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The literal the lab's exports use for a missing-but-measured value.
NAN_TEXT = "NaN"

SEPARATOR = ";"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(col_of(line), r"\r\z", "")


def split_cells(text: str | Column) -> Column:
    """Cells of a line, keeping empty trailing cells."""
    return F.split(col_of(text), SEPARATOR, -1)


def clean_name(cell: str | Column) -> Column:
    """A header cell with every double quote and surrounding spaces removed."""
    return F.trim(F.regexp_replace(col_of(cell), '"', ""))


def header_names(text: str | Column) -> Column:
    """Cleaned column names of a header line."""
    return F.transform(split_cells(text), clean_name)


def cell_at(cells: Column, position: int | Column) -> Column:
    """The 1-based cell, trimmed of spaces; null when the line is shorter."""
    pos = F.lit(position) if isinstance(position, int) else position
    return F.trim(F.try_element_at(cells, pos))


def is_whole(cell: Column) -> Column:
    """True for a whole number such as '12' or '-3'."""
    return cell.rlike(WHOLE_NUMBER)


def is_decimal(cell: Column) -> Column:
    """True for a number written with '.' decimals, exponent allowed."""
    return cell.rlike(DECIMAL_NUMBER)


def is_number_or_nan(cell: Column) -> Column:
    """True for a decimal number or the text 'NaN'."""
    return is_decimal(cell) | (cell == F.lit(NAN_TEXT))


def parse_int(cell: Column) -> Column:
    """A whole number within 32 bits, else null."""
    return F.when(is_whole(cell), cell.try_cast("int"))


def parse_long(cell: Column) -> Column:
    """A whole number within 64 bits, else null."""
    return F.when(is_whole(cell), cell.try_cast("bigint"))


def parse_double(cell: Column) -> Column:
    """A '.'-decimal number, or NaN for the text 'NaN'; else null."""
    return F.when(cell == F.lit(NAN_TEXT), F.lit(float("nan"))).when(is_decimal(cell), cell.try_cast("double"))


def parse_as(cell: Column, type_name: str) -> Column:
    """Parse a trimmed cell as an inferred column type."""
    if type_name == "int":
        return parse_int(cell)
    if type_name == "bigint":
        return parse_long(cell)
    if type_name == "double":
        return parse_double(cell)
    return F.when(cell != F.lit(""), cell)


def parses_as(cell: Column, type_name: str) -> Column:
    """True when a non-empty trimmed cell is a value of the given type."""
    if type_name == "int":
        return parse_int(cell).isNotNull()
    if type_name == "bigint":
        return parse_long(cell).isNotNull()
    if type_name == "double":
        return is_number_or_nan(cell)
    return F.lit(True)


def file_role(file_name: str | Column) -> Column:
    """train, validation or test, from the dataset name inside a file name."""
    name = col_of(file_name)
    return (
        F.when(name.contains("TrainingDataset"), F.lit("train"))
        .when(name.contains("ValidationDataset"), F.lit("validation"))
        .when(name.contains("TestDataset"), F.lit("test"))
    )
