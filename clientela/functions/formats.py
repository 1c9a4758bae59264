"""Format numbers, currency, dates and booleans for the Italian locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boolean labels and the currency suffix (a no-break space and the euro sign) used in reports.
YES, NO = "Sì", "No"
EURO_SUFFIX = "\u00a0€"


def format_integer(number: Column) -> Column:
    """Format an integer with thousands separators, e.g. 1234 as ``1.234``."""
    return _format_italian_number(number, decimals=0)


def format_euro(amount: Column) -> Column:
    """Format an amount in euros, e.g. -1234.565 as ``-1.234,57 €``.

    Rounds half away from zero, unlike ``format_number``.
    """
    sign = F.when(amount < 0, "-").otherwise("")
    return F.concat(
        sign,
        _format_italian_number(F.round(F.abs(amount), 2), decimals=2),
        F.lit(EURO_SUFFIX),
    )


def day(timestamp: Column) -> Column:
    """Format a timestamp as ``dd/MM/yyyy``, returning ``''`` for null.

    Avoids ``date_format``, which depends on the session time zone.
    """
    parts = F.split(timestamp.cast("date").cast("string"), "-")
    return F.concat_ws("/", F.reverse(parts))


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as ``Sì`` or ``No``."""
    return F.when(flag, YES).otherwise(NO)


def _format_italian_number(number: Column, decimals: int) -> Column:
    return F.translate(F.format_number(number, decimals), ",.", ".,")
