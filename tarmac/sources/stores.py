"""Table stores for full loads, backed by folders under a root path or by the session catalog."""

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import ParquetTable

TABLE_NAME_PATTERN = re.compile(r"\w[\w.-]*")


class TableStore(Protocol):
    """Interface for reading and writing tables by name.

    With ``by_date``, Silver and Gold are partitioned by ``flight_date`` to enable partition pruning
    for date-filtered reports. This is worthwhile once each day's data spans several files.
    """

    spark: SparkSession
    by_date: bool

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""


def resolve_table_folder(root: str, name: str) -> str:
    """Return a table's folder. Names come from config, so reject path traversal out of ``root``."""
    if not TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"Not a table name: {name!r}")
    return f"{root.rstrip('/')}/{name}"


def register_tables(database: str, *tables: ParquetTable) -> None:
    """Register tables in a catalog database, using their folder names as table names."""
    for table in tables:
        table.register(_qualify_table_name(database, table.path.rpartition("/")[2]))


@dataclass(frozen=True)
class FolderStore:
    """Store with one Parquet folder per table under ``root``. Failed writes leave tables intact."""

    spark: SparkSession
    root: str
    by_date: bool = False

    def exists(self, name: str) -> bool:
        return self._table(name).exists()

    def read(self, name: str) -> DataFrame:
        return self._table(name).read()

    def replace(self, name: str, df: DataFrame) -> None:
        self._table(name, _get_partition_column(self, df)).draft().replace(df).publish()

    def append(self, name: str, df: DataFrame) -> None:
        self._table(name).draft().append(df).publish()

    def _table(self, name: str, partition_column: str | None = None) -> ParquetTable:
        return ParquetTable(
            self.spark, resolve_table_folder(self.root, name), partition_column
        )


@dataclass(frozen=True)
class CatalogStore:
    """Store backed by managed tables in one session catalog database, in any supported format."""

    spark: SparkSession
    database: str = "default"
    table_format: str = "parquet"
    by_date: bool = False

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        writer = df.write.format(self.table_format).option("overwriteSchema", "true")
        partition_column = _get_partition_column(self, df)
        writer.saveAsTable(
            self._qualified(name), mode="overwrite", partitionBy=partition_column
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.format(self.table_format).saveAsTable(
            self._qualified(name), mode="append"
        )

    def _qualified(self, name: str) -> str:
        return _qualify_table_name(self.database, name)


def _qualify_table_name(database: str, name: str) -> str:
    return name if "." in name else f"{database}.{name}"


def _get_partition_column(store: TableStore, df: DataFrame) -> str | None:
    return "flight_date" if store.by_date and "flight_date" in df.columns else None
