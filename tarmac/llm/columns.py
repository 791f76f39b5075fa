"""Text column expressions, and helpers for joining results to DataFrames with any schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, as defined by ``words``."""
    return regexp_count(text, lit(WORD)).cast("long")


def digest(text: Column) -> Column:
    """Return the content hash that identifies a text: the first 128 bits of its SHA-256."""
    return substring(unhex(sha2(text, 256)), 1, DIGEST_BYTES)


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn``, evaluating ``value`` once. In a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: fn(x))[0]


def map_span_gaps(
    spans: Column, length: Column, fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``fn(1-based start, length)`` to each gap around sorted, non-overlapping spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(starts, ends, lambda start, end: fn(start + 1, end - start))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it doesn't collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_results(
    df: DataFrame,
    inputs: Mapping[str, Column],
    results_df: DataFrame,
    output_fn: Callable[[Mapping[str, Column], Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from ``output_fn(inputs, result)``, replacing any with the same names.

    ``result`` is a struct of the ``results_df`` row whose ``key`` equals ``inputs["key"]``, or null
    if there is no match. The join is null-safe. Pass a materialized ``results_df`` so that Spark
    broadcasts it only if it is small, and otherwise splits skewed partitions.
    """
    aliases = {name: unique_column_name(df, f"_own_{name}") for name in inputs}
    result_col = unique_column_name(df, "_found")
    keyed_df = df.withColumns({aliases[name]: value for name, value in inputs.items()})
    lookup_df = results_df.select(struct("*").alias(result_col))
    joined_df = keyed_df.join(
        lookup_df, col(aliases["key"]).eqNullSafe(col(result_col)["key"]), "left"
    )
    outputs = output_fn(
        {name: col(alias) for name, alias in aliases.items()}, col(result_col)
    )
    return joined_df.withColumns(dict(outputs)).drop(result_col, *aliases.values())
