"""Clean and cast raw string fields. Malformed input yields null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, upper, when

# Exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because the calendar has no year 0.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
# An optional sign, ASCII digits and an optional fraction; surrounding spaces are allowed.
NUMBER_PATTERN = r"^ *+[+-]?\d++(?:\.\d*+)? *+\z"


def is_blank(text: Column) -> Column:
    """True for null, empty or all-space text. A tab or a no-break space is not blank."""
    return text.isNull() | (trim(text) == "")


def is_non_empty(text: Column) -> Column:
    """True for text that is neither null nor empty."""
    return text.isNotNull() & (text != "")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def clean_id(text: Column) -> Column:
    """Trim spaces, preserving case. An all-space value becomes empty, not null."""
    return trim(empty_as_null(text))


def clean_code(text: Column) -> Column:
    """Trim and upper-case an airport code or a status."""
    return upper(clean_id(text))


def parse_timestamp(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss``; other formats and invalid dates yield null."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_integer(text: Column) -> Column:
    """Parse a decimal number and truncate it to an int; null if malformed or on 32-bit overflow."""
    return when(
        text.rlike(NUMBER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )
