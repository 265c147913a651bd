"""Column expressions for ticket text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Tag values treated as true (case-insensitive).
TRUTHY_STRINGS = ("1", "true", "yes", "y", "t")


def strip(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    # The lookbehind tries each whitespace run only once, keeping matching linear in text length.
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def has_content(text: Column | str) -> Column:
    """Return whether the text contains anything but Unicode whitespace, or null for null input."""
    return F.rlike(text, F.lit(r"(?U)\S"))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def text_length(text: Column | str) -> Column:
    """Return the length in code points, or 0 for null input."""
    return F.coalesce(F.length(text), F.lit(0))


def terms(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores.

    Null input yields an empty array.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )


def is_truthy(value: Column) -> Column:
    """Parse a manually entered flag such as ' Yes ' as a boolean, treating null as false."""
    pattern = "|".join(TRUTHY_STRINGS)
    return F.coalesce(strip(value).rlike(rf"(?i)\A(?:{pattern})\z"), F.lit(False))


def whole_number(value: Column) -> Column:
    """Cast a value to an integer, truncating fractions and defaulting to 0 for invalid input."""
    return F.coalesce(value.try_cast("double").try_cast("int"), F.lit(0))
