"""Column expressions for embedding vectors, and their binary encoding for Python tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    floor,
    forall,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, FloatType

from tarmac.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary


def all_below(vector: Column, limit: float = float("inf")) -> Column:
    """Check that the vector is non-null and each component is a number of magnitude below ``limit``."""
    return coalesce(forall(vector, lambda value: F.abs(value) < limit), lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null unless all results fit in an int64."""
    scaled = transform(vector, lambda value: value.cast("double") * scale)
    return when(
        all_below(scaled, 2.0**63), transform(scaled, lambda value: floor(value))
    )


class Packing(NamedTuple):
    """Binary encoding of vectors, using a ``dtype`` that represents their components losslessly."""

    dtype: type

    @classmethod
    def of(cls, array_type: ArrayType) -> "Packing":
        """Return the packing for a column of the given type."""
        return cls(np.float32 if array_type.elementType == FloatType() else np.float64)

    def packed(self, vector: Column | str) -> Column:
        """Serialize each vector to bytes. Vectors and their components must be non-null."""

        @arrow_udf("binary")
        def to_bytes(vectors: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(pc.list_value_length(vectors))
            return pack_binary(
                np.asarray(pc.list_flatten(vectors), self.dtype), offsets
            )

        return to_bytes(vector)

    def units(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack finite, non-zero vectors of equal dimension into L2-normalized float64 rows.

        Scaling by a power of two first is exact and prevents overflow when squaring.
        """
        values = unpack_binary(packed, self.dtype)[0].reshape(len(packed), -1)
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        scaled = np.ldexp(values.astype(float), -exponents)
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
