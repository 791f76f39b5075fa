"""Bronze layer: raw reports with every field stored as a string, plus lineage columns."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tarmac.functions.clock import timestamp_ntz_literal
from tarmac.functions.parsing import empty_as_null
from tarmac.schemas import REPORT_COLUMNS


def missing_columns(source: DataFrame) -> list[str]:
    """Return the required columns missing from the source, sorted. Matching is case-sensitive."""
    return sorted(name for name in REPORT_COLUMNS if name not in source.columns)


def with_required_columns(source: DataFrame) -> DataFrame:
    """Add the missing columns as nulls, for reports that profile a source rather than load it."""
    return source.withColumns(
        dict.fromkeys(missing_columns(source), lit(None).cast("string"))
    )


def bronze_rows(source: DataFrame, loaded_at: datetime, *passthrough: str) -> DataFrame:
    """Select the required columns as raw strings, plus ``source_file`` and the load timestamp.

    Empty strings become null. Other columns are dropped unless they are listed in ``passthrough``.
    """
    return source.select(
        *passthrough,
        *(
            empty_as_null(col(name).cast("string")).alias(name)
            for name in REPORT_COLUMNS
        ),
        "source_file",
        timestamp_ntz_literal(loaded_at).alias("bronze_loaded_at"),
    )
