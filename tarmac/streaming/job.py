"""Base class and helpers for streaming jobs: checkpointing, tables and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.session import small_splits
from tarmac.sources.csv import UNLIMITED_FILE_AGE_OPTIONS
from tarmac.sources.stores import register_tables, resolve_table_folder
from tarmac.sources.tables import Draft, ParquetTable, rebalance_by_partition


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one root folder.

    On restart, Spark replays the unfinished batch with the same id. Each table commits that id with
    its data and skips batches it has already applied, so every row is processed exactly once. If
    ``database`` is set, the tables are also registered in the catalog.
    """

    schema: str
    output_mode = "append"
    checkpoint = "checkpoint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limits: Limits = DEFAULT_THRESHOLDS,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.limits = limits
        self.database = database
        self._tables: list[ParquetTable] = []

    @property
    def columns(self) -> list[str]:
        """The job's input column names."""
        return StructType.fromDDL(self.schema).names

    def watch(
        self, folder: str, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Read the files under ``folder`` recursively, as a stream with the job's schema."""
        reader = self.spark.readStream.format(file_format).schema(self.schema)
        return reader.options(
            recursiveFileLookup="true", **UNLIMITED_FILE_AGE_OPTIONS, **options
        ).load(folder)

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.process_batch(batch_df, batch_id)
            if self.database:
                self.register(self.database)

        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        writer = writer.option(
            "checkpointLocation", resolve_table_folder(self.root, self.checkpoint)
        )
        return writer.foreachBatch(handle_batch).trigger(**trigger).start()

    @contextmanager
    def running(
        self, stream: DataFrame, interval: str = "0 seconds"
    ) -> Iterator[StreamingQuery]:
        """Poll for new files for the duration of a ``with`` block."""
        with small_splits(stream.sparkSession):
            query = self.start(stream, processingTime=interval)
            try:
                yield query
            finally:
                query.stop()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        with small_splits(stream.sparkSession):
            self.start(stream, availableNow=True).awaitTermination()

    def table(self, name: str, partition: str | None = None) -> ParquetTable:
        """Add a table to the job and return it."""
        self._tables.append(
            ParquetTable(self.spark, resolve_table_folder(self.root, name), partition)
        )
        return self._tables[-1]

    def register(self, database: str) -> None:
        """Register the tables written so far in the catalog."""
        register_tables(database, *self._tables)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process_batch``."""
        return stream

    @abstractmethod
    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches processed so far."""


def draft_for_batch(table: ParquetTable, batch_id: int) -> Draft | None:
    """Return a draft for the batch, or None if the table has already committed the batch."""
    draft = table.draft()
    return draft if draft.state.get("batch_id", -1) < batch_id else None


def append_once(table: ParquetTable, batch_id: int, df: DataFrame) -> None:
    """Append a batch, unless the table has already committed it."""
    if draft := draft_for_batch(table, batch_id):
        draft.append(df).publish(batch_id=batch_id)


def merge_once(
    table: ParquetTable,
    batch_id: int,
    df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge a batch with ``Draft.merge``, unless the table has already committed it."""
    if draft := draft_for_batch(table, batch_id):
        draft.merge(
            df,
            lambda existing, new: rebalance_by_partition(
                merge_fn(existing, new), table.partition
            ),
        )
        draft.publish(batch_id=batch_id)


def aggregate_once(
    table: ParquetTable,
    batch_id: int,
    df: DataFrame,
    key: Sequence[str],
    *agg_exprs: Column,
) -> None:
    """Aggregate a batch by key, then re-aggregate it with the rows of the affected partitions.

    The table itself holds the aggregation state, so executor memory stays bounded without a
    watermark that drops late rows.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key, table.partition).agg(*agg_exprs)

    merge_once(
        table,
        batch_id,
        aggregate(df),
        lambda existing, new: aggregate(existing.unionByName(new)),
    )
