"""Parse date cells to ``timestamp_ntz`` in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions.cells import WHITESPACE_CLASS, Cell, has_number

# The Excel serial date epoch, and the serial numbers of 0001-01-01 and 10000-01-01.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, END_SERIAL = -693_593, 2_958_466
MILLIS_PER_DAY = 86_400_000
FIRST_MOMENT = "0001-01-01"
LAST_MOMENT = "9999-12-31 23:59:59.999999"

PADDING_PATTERN = f"[{WHITESPACE_CLASS}]*+"
# Supported formats: a day-first date at the start of the string, or a full ISO 8601 match.
DAY_FIRST_PATTERN = "^" + PADDING_PATTERN + r"(\d{1,2})[/.-](\d{1,2})[/.-](\d{2,4})"
ISO_DATE_PATTERN = rf"\d{{4}}-\d\d-\d\d|\d{{4}}(?:-\d\d)?(?={PADDING_PATTERN}\z)"
# Minutes and seconds are optional, the last component may be fractional, and 24:00 is end of day.
ISO_CLOCK_PATTERN = r"(?:[01]\d|2[0-3])(?::[0-5]\d){0,2}|24(?::00){0,2}(?![.,]0*[1-9])"
ISO_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
ISO_TIME_PATTERN = (
    rf"[T ]({ISO_CLOCK_PATTERN})(?:[.,](\d{{1,12}})\d*+)?(?:Z|({ISO_OFFSET_PATTERN}))?"
)
ISO_8601_PATTERN = (
    rf"^{PADDING_PATTERN}({ISO_DATE_PATTERN})(?:{ISO_TIME_PATTERN})?{PADDING_PATTERN}\z"
)


def timestamp(cell: Cell) -> Column:
    """Parse a cell as a timestamp, returning null if it is invalid or outside years 1 to 9999.

    Non-zero numbers are Excel serial dates. Text is parsed as a day-first date, falling back to
    ISO 8601. In day-first dates, a two-digit year is 20yy, a zero-padded year below 100 is 19yy
    and 31 February rolls over into March.
    """
    text = cell["text"]
    parsed = (
        F.when(
            text.rlike(DAY_FIRST_PATTERN),
            _parse_day_first_date(text).cast("timestamp_ntz"),
        )
        .when(text.isNotNull(), _parse_iso_timestamp(text))
        .when(has_number(cell), _parse_excel_serial(cell["num"]))
        .otherwise(cell["ts"])
    )
    return F.when(
        parsed.between(
            _timestamp_literal(FIRST_MOMENT), _timestamp_literal(LAST_MOMENT)
        ),
        parsed,
    )


def has_date_overflow(cell: Cell) -> Column:
    """Check whether a day-first date string has an out-of-range day or month."""
    text = cell["text"]
    input_month = F.regexp_extract(text, DAY_FIRST_PATTERN, 2).cast("int")
    return F.when(
        text.rlike(DAY_FIRST_PATTERN),
        F.month(_parse_day_first_date(text)) != input_month,
    )


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _parse_day_first_date(text: Column) -> Column:
    day, month, year = (
        F.regexp_extract(text, DAY_FIRST_PATTERN, group) for group in (1, 2, 3)
    )
    year = F.regexp_replace(
        F.regexp_replace(year, r"^(\d\d)$", "20$1"), r"^0+(\d\d)$", "19$1"
    )
    year_start = F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    return F.date_add(
        F.add_months(year_start, month.cast("int") - 1), day.cast("int") - 1
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text to UTC: add the time and fraction to the date and subtract the offset."""
    date_part, time_part, fraction_digits, offset = (
        F.regexp_extract(text, ISO_8601_PATTERN, group) for group in (1, 2, 3, 4)
    )
    padded_time = F.overlay(F.lit("00:00:00"), time_part, 1)
    micros_per_unit = F.lit([0, 3_600_000_000, 60_000_000, 1_000_000])[
        F.ceil(F.length(time_part) / 3).cast("int")
    ]
    fraction_micros = (
        F.concat(F.lit("0."), fraction_digits).cast("decimal(12,12)") * micros_per_unit
    )
    utc_offset = F.regexp_replace(
        F.concat(offset, F.lit("0000")), r"^([+-]?\d\d):?(\d\d).*", "$1:$2"
    )
    base_ts = date_part.try_cast("timestamp_ntz") + padded_time.cast(
        "interval hour to second"
    )
    local_ts = F.timestamp_add("MICROSECOND", fraction_micros.cast("bigint"), base_ts)
    return local_ts - utc_offset.cast("interval hour to minute")


def _parse_excel_serial(days: Column) -> Column:
    epoch = _timestamp_literal(SERIAL_EPOCH)
    return F.when(
        (days != 0) & (days >= FIRST_SERIAL) & (days < END_SERIAL),
        F.timestamp_add("MILLISECOND", (days * MILLIS_PER_DAY).cast("bigint"), epoch),
    )
