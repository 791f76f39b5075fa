"""Parse and validate delivered CSV files (one file per row), each using its own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    min_by,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.functions.csv_text import (
    extract_records,
    extract_header,
    split_fields,
    unquote,
)
from tarmac.functions.parsing import empty_as_null, is_blank
from tarmac.operators import checks
from tarmac.schemas import REPORT_COLUMNS

REFUSED = "refused"
REPEAT = "repeat"
LOADED = "loaded"


def with_headers(deliveries_df: DataFrame) -> DataFrame:
    """Add the header ``positions`` of the required columns and a sorted list of any ``missing``."""
    header = col("header")
    required_cols = lit(sorted(REPORT_COLUMNS))
    positions = [
        (array_position(header, name) - 1).cast("int") for name in REPORT_COLUMNS
    ]
    return (
        deliveries_df.withColumn("header", extract_header(coalesce("content", lit(""))))
        .withColumn("header", transform(split_fields(header), unquote))
        .withColumn("positions", array(*positions))
        .withColumn("missing", array_except(required_cols, header))
        .drop("header")
    )


def rejected_files(deliveries_df: DataFrame) -> DataFrame:
    """Return files that are unreadable, empty or lack required columns, listed in ``missing``."""
    return (
        with_headers(deliveries_df)
        .filter(~_is_accepted())
        .select("file_id", "file_name", "missing")
    )


def parse_deliveries(
    deliveries_df: DataFrame, passthrough_col: str = "file_id"
) -> DataFrame:
    """Parse accepted files into one row per record with ``source_file`` and ``passthrough_col``."""
    lines_df = _explode_data_lines(
        with_headers(deliveries_df), [passthrough_col, "file_name"]
    ).filter("is_report")
    return lines_df.select(
        passthrough_col, *REPORT_COLUMNS, col("file_name").alias("source_file")
    )


def delivery_checks(
    deliveries_df: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the Bronze checks per file. The row count and rates are null for rejected files."""
    file_cols = ["file_id", "file_name", "missing"]
    lines_df = _explode_data_lines(with_headers(deliveries_df), file_cols)
    is_report = col("is_report")
    counters = {
        name: when(is_report, counter)
        for name, counter in checks.BRONZE.tallies().items()
    }
    metrics_df = (
        lines_df.withColumns(counters)
        .groupBy(*file_cols)
        .agg(*checks.BRONZE.measures())
    )
    metrics_df = metrics_df.withColumn(checks.REQUIRED_COLUMNS, size("missing"))
    accepted = _is_accepted()
    return metrics_df.select(
        "file_id",
        "file_name",
        array_join("missing", ", ").alias("missing_columns"),
        when(accepted, col(checks.BRONZE_ROWS)).alias("row_count"),
        *(
            when(accepted, col(rate)).alias(rate)
            for rate in checks.BLANK_RATE_CHECKS.values()
        ),
        checks.BRONZE.all_pass(metrics_df, limits).alias("passed"),
    )


def classify_files(
    deliveries_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Classify each file as rejected (``REFUSED``), a duplicate (``REPEAT``) or new (``LOADED``).

    A duplicate has the same name and content as an earlier delivery, either in this batch or in
    ``history_df``. Files are compared by ``digest`` to avoid shuffling their contents.
    """
    dedup_keys = ["file_name", "digest"]
    files_df = with_headers(deliveries_df).select(
        "file_id",
        "file_name",
        "delivered_at",
        "missing",
        sha2("content", 256).alias("digest"),
    )
    earliest_df = (
        files_df.filter(_is_accepted())
        .groupBy(*dedup_keys)
        .agg(min_by("file_id", struct("delivered_at", "file_id")).alias("file_id"))
    )
    if history_df is not None:
        earliest_df = earliest_df.join(
            history_df.filter(col("outcome") == LOADED), dedup_keys, "anti"
        )
    loaded_df = earliest_df.select("file_id", lit(LOADED).alias("outcome"))
    fallback_outcome = when(_is_accepted(), REPEAT).otherwise(REFUSED)
    return files_df.join(loaded_df, "file_id", "left").withColumn(
        "outcome", coalesce("outcome", fallback_outcome)
    )


def _is_accepted() -> Column:
    return size("missing") == 0


def _explode_data_lines(
    files_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode files into parsed lines, at least one row per file; ``is_report`` flags data rows."""
    line = explode_outer(when(_is_accepted(), extract_records(col("content"))))
    split_df = files_df.select(
        *passthrough_cols, "positions", line.alias("line")
    ).withColumn("fields", split_fields(col("line")))
    projected_df = split_df.select(
        *passthrough_cols,
        (~is_blank(col("line"))).alias("is_report"),
        *(
            get("fields", col("positions")[index]).alias(name)
            for index, name in enumerate(REPORT_COLUMNS)
        ),
    )
    cleaned_cols = {name: empty_as_null(unquote(col(name))) for name in REPORT_COLUMNS}
    return projected_df.withColumns(cleaned_cols)
