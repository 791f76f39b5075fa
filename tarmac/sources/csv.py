"""Read and write flight report CSV files, with a header row and all fields as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8, xxhash64

from tarmac.functions.clock import in_utc
from tarmac.sources.records import from_records

# RFC 4180 quoting, preserving leading and trailing whitespace.
DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Quoted fields may contain line breaks, so each file is read by one task. A header mismatch fails
# the read instead of loading values into the wrong columns.
READ_OPTIONS = {**DIALECT, "multiLine": "true", "enforceSchema": "false"}
# Options for sources without multiline fields, whose files can be split across tasks.
SINGLE_LINE_OPTIONS = {"multiLine": "false"}
ROWS_PER_FILE = 1_000_000

FILE_PATH_COLUMN = "_file_path"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default a file stream skips new files that are over a week older than the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def read_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, and add ``FILE_PATH_COLUMN``.

    The file path also populates ``source_file`` unless the source already has that column. For
    folders with mixed headers, see ``read_deliveries``.
    """
    df = spark.read.options(**{**READ_OPTIONS, **options}).csv(path)
    source_file_column = (
        "source_file" if "source_file" in df.columns else "_metadata.file_path"
    )
    return df.withColumns(
        {
            "source_file": col(source_file_column),
            FILE_PATH_COLUMN: col("_metadata.file_path"),
        }
    )


def list_source_files(source_df: DataFrame) -> DataFrame:
    """List a ``read_csv`` DataFrame's input files in ``FILE_PATH_COLUMN`` without opening them."""
    paths = ([path.replace(":///", ":/", 1)] for path in source_df.inputFiles())
    return from_records(source_df.sparkSession, paths, f"{FILE_PATH_COLUMN} string")


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write a DataFrame to a new folder as CSV files, each small enough for one task to read."""
    writer = df.write.options(**DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE)
    writer.options(**options).csv(path)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder into a single row so it can be parsed with its own header."""
    return _to_deliveries(spark.read.format("binaryFile").load(folder))


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream arriving files in the ``read_deliveries`` format, regardless of modification time."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    return _to_deliveries(reader.load(folder))


def _to_deliveries(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("file_name"),
        in_utc("modificationTime").alias("delivered_at"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )
