"""Normalise and validate email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions.cells import WHITESPACE_CLASS, Cell, label_text

# Requires no whitespace, exactly one '@', a non-empty local part and a dot inside the domain.
# Possessive quantifiers keep matching time linear on very long cells.
EMAIL_PATTERN = (
    rf"^[^@{WHITESPACE_CLASS}]++@(?=[^@{WHITESPACE_CLASS}]++\z)[^@][^.]*+\.[^@]"
)


def address(cell: Cell) -> Column:
    """Trim and lowercase an email address for comparison, returning ``''`` if it is missing."""
    return F.lower(label_text(cell))


def is_valid(email: Column) -> Column:
    """Check whether a normalised value is a single address of the form ``x@y.z``."""
    return email.rlike(EMAIL_PATTERN)


def domain(email: Column | str) -> Column:
    """Extract the domain from a valid email address."""
    return F.substring_index(email, "@", -1)
