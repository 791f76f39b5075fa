"""Plain Parquet tables that support appends and partition overwrites.

``spark.read.parquet`` or any other tool can read such a table in one scan. A job stages changes in
a draft and publishes them atomically with its state, such as a watermark or a batch id (see
``publishing``).
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from posixpath import dirname, join
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from tarmac.operators.joins import join_null_safe
from tarmac.sources.publishing import PublishedFolder
from tarmac.sources.scratch import workspace

# Spark's folder name for the null partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SIDE = "_side"
# Memory limit for the keys in one broadcast, and the maximum broadcast passes per change.
BROADCAST_BYTES = 32 * 2**20
BROADCAST_PASSES = 16
# A row group can't be split across read tasks, so keep it smaller than an input split.
SMALL_ROW_GROUPS = {"parquet.block.size": 8 * 2**20}
# Compact a partition once it has this many extra files beyond one per ``FILE_BYTES``.
SPARE_FILES = 4
FILE_BYTES = 8 * 2**20
# Below this size, shuffling a partition costs no more than writing an extra file.
TINY_PARTITION_BYTES = 128 * 2**10


class PartitionGroup(NamedTuple):
    """A set of partitions, identified by their ``values``, that is processed in one pass."""

    partition: str
    values: set[Any]
    is_broadcast: bool

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this group's partitions."""
        return df.filter(partition_filter(self.partition, self.values))

    def keys(self, changed_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the distinct changed keys in this group, for joining with existing rows."""
        keys_df = self.of(changed_df).select(*key).distinct()
        return broadcast(keys_df) if self.is_broadcast else keys_df


class ParquetTable:
    """A Parquet table, optionally partitioned by the date or integer column ``partition``.

    A job can store auxiliary rows that must change atomically with the table in *side* tables,
    which are hidden from readers of the main table.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition = partition
        self.folder = PublishedFolder(spark, path)

    def state(self) -> Mapping[str, Any]:
        """Return the job state published with the table's data."""
        return self.folder.marker().state

    def exists(self) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return "schema" in self.state()

    def read(self, partition_values: Collection[Any] | None = None) -> DataFrame:
        """Read a consistent snapshot of the table, or of the given partitions."""
        return self._read(
            "", "schema", _partition_folder_names(self.partition, partition_values)
        )

    def read_side(
        self,
        name: str,
        partition: str | None = None,
        partition_values: Collection[Any] | None = None,
    ) -> DataFrame:
        """Read a side table, optionally limited to the given partitions."""
        return self._read(
            join(SIDE, name),
            f"schema of {name}",
            _partition_folder_names(partition, partition_values),
        )

    def draft(self) -> "Draft":
        """Start a draft, first completing any interrupted publish."""
        return Draft(self)

    def register(self, name: str) -> None:
        """Register the table in the catalog and sync its current partitions."""
        if not self.exists():
            return
        sql = partial(self.spark.sql, args={"name": name})
        path = self.folder.files.qualified_path()
        partition_clause = (
            f"PARTITIONED BY ({self.partition})" if self.partition else ""
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.state()['schema']}) "
            f"USING parquet {partition_clause} LOCATION {{path}} COMMENT {{path}}",
            path=path,
        )
        if self.spark.catalog.getTable(name).description != path:
            raise FileExistsError(f"The catalog has another table called {name}")
        if self.partition:
            sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)

    def entries(self, subfolder: str, include: set[str] | None = None) -> list[str]:
        """List the data files and partition folders that Spark has written in ``subfolder``."""
        names = self.folder.files.names(subfolder)
        data_entries = (
            name for name in names if name.startswith("part-") or "=" in name
        )
        return [
            join(subfolder, name)
            for name in data_entries
            if include is None or name in include
        ]

    def laid_out(
        self, kept: DataFrame, new_df: DataFrame, group: PartitionGroup
    ) -> DataFrame:
        """Union a group's retained and new rows, keeping file count and shuffle size low.

        A broadcast join preserves the partitioning of existing rows, so they are copied without a
        shuffle and the new rows go to a separate file. Existing rows are rebalanced along with the
        new ones only if their partition is tiny or has accumulated too many files.
        """
        no_shuffle_values = (
            set(filter(self._is_tidy, group.values)) if group.is_broadcast else set()
        )
        copy_df = kept.filter(partition_filter(self.partition, no_shuffle_values))
        compact_df = kept.filter(
            partition_filter(self.partition, group.values - no_shuffle_values)
        )
        return copy_df.unionByName(
            rebalance_by_partition(compact_df.unionByName(new_df), self.partition)
        )

    def _is_tidy(self, value: Any) -> bool:
        [name] = _partition_folder_names(self.partition, [value])
        file_count, size_bytes = self.folder.files.usage(name)
        return (
            size_bytes >= TINY_PARTITION_BYTES
            and file_count < SPARE_FILES + size_bytes // FILE_BYTES
        )

    def _read(
        self, subfolder: str, schema_key: str, include: set[str] | None
    ) -> DataFrame:
        marker = self.folder.marker()
        if schema_key not in marker.state:
            raise FileNotFoundError(
                f"Nothing has been published to {join(self.path, subfolder)}"
            )
        schema = StructType.fromDDL(marker.state[schema_key])
        pending_adds, pending_removals = self.folder.unfinished(marker)
        if (
            include is None
            and not pending_removals
            and self.folder.files.has(subfolder)
        ):
            paths_by_base = {subfolder: [subfolder]}
        else:
            paths_by_base = {
                subfolder: set(self.entries(subfolder, include)).difference(
                    pending_removals
                )
            }
        if any(dirname(name) == subfolder for name in pending_adds):
            staging_dir = join(marker.staged, subfolder)
            paths_by_base[staging_dir] = self.entries(staging_dir, include)
        scans = [
            self.spark.read.schema(schema)
            .options(basePath=join(self.path, base), pathGlobFilter="part-*")
            .parquet(*(join(self.path, name) for name in sorted(names)))
            .select(*schema.names)
            for base, names in paths_by_base.items()
            if names
        ]
        if self.folder.marker().number != marker.number:
            return self._read(subfolder, schema_key, include)
        return reduce(
            DataFrame.union, scans or [self.spark.read.schema(schema).parquet()]
        )


class Draft:
    """Staged table changes, invisible until published. ``state`` is the state before the changes.

    Each table partition and each side table can be written once per draft.
    """

    def __init__(self, table: ParquetTable):
        self.table = table
        self._after, self._staged = table.folder.begin()
        self.state = self._after.state
        self._incoming = set()
        self._outgoing = []
        self._schemas = {}

    def append(self, df: DataFrame) -> "Draft":
        """Append rows to the table."""
        self._write(df, "", "schema", self.table.partition)
        return self

    def replace(
        self, df: DataFrame, partition_values: Collection[Any] | None = None
    ) -> "Draft":
        """Overwrite the table or the given partitions. Partitions left empty are dropped."""
        self._outgoing += self.table.entries(
            "", _partition_folder_names(self.table.partition, partition_values)
        )
        return self.append(df)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> "Draft":
        """Overwrite only the partitions present in ``df`` with ``merge_fn(existing rows, df)``."""
        observation = Observation()
        with workspace(self.table.spark, "merge") as materialize:
            new_df = materialize(
                df.observe(observation, collect_partition_values(self.table.partition))
            )
            partition_values = get_observed_partition_values(
                observation.get[self.table.partition]
            )
            if "schema" not in self.state:
                self.append(merge_fn(new_df.limit(0), new_df))
            elif partition_values:
                self.replace(
                    merge_fn(self.table.read(partition_values), new_df),
                    partition_values,
                )
        return self

    def append_side(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Append to a side table and return the staged rows, readable until they are published."""
        path = self._write(df, join(SIDE, name), f"schema of {name}", partition)
        return self.table.spark.read.schema(df.schema).parquet(path)

    def replace_side(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``append_side``, but overwrite the side table's existing rows."""
        self._outgoing += self.table.entries(join(SIDE, name))
        return self.append_side(name, df)

    def publish(self, **state: Any) -> None:
        """Atomically commit the changes and update the table's state."""
        incoming = sorted(self._incoming)
        state = self._schemas | state
        self.table.folder.publish(
            self._after, self._staged, incoming, self._outgoing, state
        )

    def _write(
        self, df: DataFrame, subfolder: str, schema_key: str, partition: str | None
    ) -> str:
        staging_dir = join(self._staged, subfolder)
        path = join(self.table.path, staging_dir)
        df.write.options(**SMALL_ROW_GROUPS).parquet(
            path, mode="append", partitionBy=partition
        )
        self._incoming |= {
            name.removeprefix(f"{self._staged}/")
            for name in self.table.entries(staging_dir)
        }
        self._schemas[schema_key] = ", ".join(
            f"`{name}` {dtype}" for name, dtype in df.dtypes
        )
        return path


def group_partitions(
    changed_df: DataFrame,
    partition: str,
    key: Sequence[str],
    also: Collection[Any] = (),
) -> list[PartitionGroup]:
    """Group the partitions in ``changed_df``, plus those in ``also``, by the size of their keys.

    A change is usually small relative to the partitions it affects. Broadcasting its keys one
    size-limited group at a time avoids shuffling the existing rows. Partitions with too many keys
    to broadcast form a final group, which uses a regular join.
    """
    keys_df = changed_df.select(*dict.fromkeys([partition, *key])).distinct()
    # A broadcast stores each key twice, plus about 80 bytes of overhead.
    estimated_bytes = F.sum(2 * octet_length(concat_ws("", *key)) + 80)
    size_rows = (
        keys_df.groupBy(col(partition).cast("string")).agg(estimated_bytes).collect()
    )
    sizes = dict.fromkeys(also, 0) | dict(size_rows)
    broadcast_groups = []
    shuffle_group = PartitionGroup(partition, set(), is_broadcast=False)
    free_bytes = -1
    for value in sorted(sizes, key=str):
        if (
            free_bytes < sizes[value] <= BROADCAST_BYTES
            and len(broadcast_groups) < BROADCAST_PASSES
        ):
            broadcast_groups.append(PartitionGroup(partition, set(), is_broadcast=True))
            free_bytes = BROADCAST_BYTES
        if sizes[value] <= free_bytes:
            broadcast_groups[-1].values.add(value)
            free_bytes -= sizes[value]
        else:
            shuffle_group.values.add(value)
    return (
        [*broadcast_groups, shuffle_group] if shuffle_group.values else broadcast_groups
    )


def upsert_rows(
    existing_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    replaced_df: DataFrame,
) -> DataFrame:
    """Drop existing rows whose key appears in ``replaced_df``, then add the rows of ``new_df``."""
    return join_null_safe(
        existing_df, replaced_df.select(*key), key, "anti"
    ).unionByName(new_df)


def rebalance_by_partition(df: DataFrame, partition: str) -> DataFrame:
    """Rebalance by the partition column to write fewer files. Spark splits large partitions."""
    return df.hint("rebalance", partition)


def partition_filter(partition: str, values: Collection[Any]) -> Column:
    """Build a null-safe partition pruning filter for a table that has already been read.

    Values are compared as strings. Spark rebases dates pushed down to Parquet to the legacy hybrid
    calendar, which lacks ten days in October 1582, so a date filter would miss rows on those days.
    """
    in_list = ", ".join(f"'{value}'" for value in values if value is not None)
    return expr(
        f"string({partition}) IN ({in_list or 'NULL'}) OR {None in values} AND {partition} IS NULL"
    )


def collect_partition_values(
    name: str, value: Column | None = None, condition: Column | bool = True
) -> Column:
    """Build an aggregate that collects the distinct partition values, including null.

    Values are strings, as in the partition folder names, because Python can't represent every
    Spark date.
    """
    value_array = array(name if value is None else value).cast("array<string>")
    return collect_set(when(lit(condition), value_array)).alias(name)


def get_observed_partition_values(observed: Sequence[Sequence[Any]]) -> set[Any]:
    """Unpack the result of ``collect_partition_values`` into a set."""
    return {value for [value] in observed}


def _partition_folder_names(
    partition: str | None, values: Collection[Any] | None
) -> set[str] | None:
    if values is None:
        return None
    return {
        f"{partition}={NULL_PARTITION if value is None else value}" for value in values
    }
