"""Parse mixed-type spreadsheet cells as text, amounts and years.

A cell is a struct of ``text``, ``num``, ``ts`` and ``flag``. The first non-null field is used;
a cell with none is blank. These functions never raise on invalid values, regardless of ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CELL_FIELDS = {
    "text": "string",
    "num": "double",
    "ts": "timestamp_ntz",
    "flag": "boolean",
}
CELL_TYPE = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in CELL_FIELDS.items())
    + ">"
)
# A cell struct column, or a mapping of its four field names to columns.
Cell = Column | Mapping[str, Column]

# Amounts are decimals so that a sum does not depend on how its rows are partitioned.
AMOUNT_TYPE = "decimal(24,6)"
NUMBER_LIMIT = 1e18
EXACT_INTEGER_LIMIT = 1e15

# Tab, LF, VT, FF, CR, every Unicode separator and the byte order mark.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
# The same characters, for use inside a regex character class.
WHITESPACE_CLASS = r"\s\p{Z}\uFEFF"


def as_cell(value: Column, data_type: DataType) -> Cell:
    """Wrap a scalar column as a cell so that typed tables share the same parsing rules."""
    if isinstance(data_type, StructType):
        return value
    if isinstance(data_type, NumericType):
        target_field = "num"
    elif isinstance(data_type, TimestampType):
        target_field, value = "ts", to_utc_timestamp_ntz(value)
    elif isinstance(data_type, (DateType, TimestampNTZType)):
        target_field = "ts"
    elif isinstance(data_type, BooleanType):
        target_field = "flag"
    else:
        target_field = "text"
    return {
        field: (value if field == target_field else F.lit(None)).cast(dtype)
        for field, dtype in CELL_FIELDS.items()
    }


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    unix_epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), unix_epoch)


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace.

    ``btrim`` scans the whole string, so it is skipped when both ends are visible ASCII characters.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, for use with functions that skip only nulls."""
    return F.nullif(text, F.lit(""))


def has_number(cell: Cell) -> Column:
    """Check whether the cell holds a number, excluding NaN and magnitudes of 10^18 or more."""
    return F.abs(cell["num"]) < NUMBER_LIMIT


def is_filled(cell: Cell) -> Column:
    """Check whether any cell field is set. Never returns null; an empty string counts as set."""
    return (
        cell["text"].isNotNull()
        | has_number(cell).eqNullSafe(True)
        | cell["ts"].isNotNull()
        | cell["flag"].isNotNull()
    )


def key_text(cell: Cell) -> Column:
    """Normalise a cell to a string key: the number 101 matches ``'101 '`` but not ``'0101'``."""
    return _as_text(
        cell, _format_plain_number(cell["num"]), cell["flag"].cast("string")
    )


def label_text(cell: Cell) -> Column:
    """Convert a name or description cell to a string.

    ERP exports use 0 or false for missing values, so both map to ``''``.
    """
    number_text = F.when(cell["num"] != 0, _format_plain_number(cell["num"]))
    return _as_text(cell, number_text, F.when(cell["flag"], "true"))


def _as_text(cell: Cell, number_text: Column, flag_text: Column) -> Column:
    timestamp_text = F.substring_index(cell["ts"].cast("string"), ".", 1)
    fallback = F.when(has_number(cell), number_text).otherwise(
        F.coalesce(timestamp_text, flag_text)
    )
    return F.coalesce(trim(cell["text"]), fallback, F.lit(""))


def _format_plain_number(number: Column) -> Column:
    """Format a number with up to six decimal places and no exponent or trailing zeros.

    Integers take a fast path.
    """
    is_integer = (number == F.rint(number)) & (F.abs(number) < EXACT_INTEGER_LIMIT)
    decimal_text = F.regexp_replace(
        number.cast(AMOUNT_TYPE).cast("string"), r"\.?0+$", ""
    )
    return F.when(is_integer, F.floor(number).cast("string")).otherwise(decimal_text)


def try_parse_amount(cell: Cell) -> Column:
    """Parse an amount or quantity, returning null if the cell cannot be parsed.

    Text uses the Italian number format: dots are thousands separators and the first comma is the
    decimal separator, so the string ``'12.5'`` parses as 125 while the number 12.5 is unchanged.
    Currency symbols and words are ignored.
    """
    numeric_chars = F.regexp_replace(cell["text"], "[^0-9,-]+", "")
    numeric_prefix = F.regexp_extract(numeric_chars, "^-?[0-9,]*", 0)
    decimal_text = F.replace(
        F.regexp_replace(numeric_prefix, "^([^,]*),", "$1."), F.lit(",")
    )
    return F.when(cell["text"].isNotNull(), decimal_text.try_cast(AMOUNT_TYPE)).when(
        has_number(cell), cell["num"].cast(AMOUNT_TYPE)
    )


def amount(cell: Cell) -> Column:
    """Parse an amount with :func:`try_parse_amount`, defaulting to 0 if parsing fails."""
    return F.coalesce(try_parse_amount(cell), F.lit(0))


def stated_year(cell: Cell) -> Column:
    """Parse the leading 32-bit integer of a text or numeric cell as a year.

    Returns null if there is none. The year is not range-checked.
    """
    number = cell["num"]
    integer_prefix = F.regexp_extract(
        cell["text"], f"^[{WHITESPACE_CLASS}]*([+-]?[0-9]+)", 1
    )
    rounded = F.when(number == F.rint(number), number).otherwise(F.round(number, 6))
    return F.when(
        cell["text"].isNotNull(), null_if_empty(integer_prefix).try_cast("int")
    ).otherwise(rounded.try_cast("int"))
