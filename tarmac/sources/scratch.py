"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that all executors can access. It is deleted on application exit."""
    return files.create_temporary_folder(
        spark, _get_scratch_root(spark), f"tarmac-{label}"
    )


def scoped_scratch_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Like ``create_scratch_folder``, but for large files needed only within a ``with`` block."""
    return files.temporary_folder(spark, _get_scratch_root(spark), f"tarmac-{label}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back so that it is computed only once.

    This truncates the lineage, freezes any partition-dependent values, and lets Spark choose
    between broadcast and shuffle joins based on the actual data size.
    """
    return _write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, label)}/rows"
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose files are deleted when the block exits."""
    counter = count()
    with scoped_scratch_folder(spark, label) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{next(counter)}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
