"""Row hashes that are deterministic across runs and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from staycast.functions import ColumnOrName
from staycast.functions.numbers import nan_to_null


def shuffle_key(namespace: str, seed: int, *columns: ColumnOrName) -> Column:
    """Return a pseudo-random 64-bit sort key, independent across namespaces and seeds."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *columns)


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the row, cast to a string first if it contains a map or variant."""
    return F.xxhash64("*" if _is_hashable(schema) else F.struct("*").cast("string"))


def _is_hashable(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_hashable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_hashable(dtype.elementType)
    return not isinstance(dtype, MapType | VariantType)


def row_fingerprint(fields: Sequence[StructField]) -> Column:
    """Return a 128-bit hash of the field values as 32 hex digits.

    Nulls compare equal, NaN is treated as null and numbers compare by value. Spark's hash skips
    nulls, so a null mask is hashed as well. For a trillion rows, the probability of any accidental
    collision is about 1e-15.
    """
    # Adding zero normalises -0.0 to 0.0.
    values = [
        (
            nan_to_null(f.name) + 0.0
            if isinstance(f.dataType, DoubleType | FloatType)
            else f.name
        )
        for f in fields
    ]
    null_mask = F.array(*map(F.isnull, values))
    hashes = (F.xxhash64(F.lit(salt), null_mask, *values) for salt in (0, 1))
    return F.concat(*(F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes))
