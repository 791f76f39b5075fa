"""Parse CSV text stored in a column, for files that each have their own header.

``from_csv`` needs one schema for all rows, so it can't read files whose columns differ.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

# Optional byte-order mark and blank lines before the header.
PREAMBLE_PATTERN = r"\A\uFEFF?+(?: *+\r?\n)*+"
# One field with its leading comma: either fully quoted, or anything up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# One record with its leading newline. Only fully quoted fields can span lines.
_RECORD_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = rf"\n({_RECORD_FIELD_PATTERN}(?:,{_RECORD_FIELD_PATTERN})*+)"


def extract_header(content: Column) -> Column:
    """Return the first non-blank line, without its line ending."""
    return regexp_extract(content, PREAMBLE_PATTERN + r"([^\n]*?)(?:\r?\n|\z)", 1)


def extract_records(content: Column) -> Column:
    """Return the records after the header, including blank ones, without their LF or CRLF."""
    body = regexp_replace(content, PREAMBLE_PATTERN + r"[^\n]*+", "")
    lines = split(replace(body, lit("\r\n"), lit("\n")), "\n")
    return when(
        content.contains('"'), regexp_extract_all(body, lit(RECORD_PATTERN))
    ).otherwise(lines)


def split_fields(line: Column) -> Column:
    """Split a line on commas outside quoted fields. Quotes are preserved; see ``unquote``."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
