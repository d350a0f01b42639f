"""Helpers for adding computed columns with Arrow UDFs that process a column in bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sunsift.workspace import ship_library

# Vectorized code uses about 50 bytes per character and is fastest when that fits in the CPU cache.
CHUNK_SIZE = 256 << 10

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and set a small Arrow batch size if none is set.

    Each task holds several copies of its batch off-heap, where they cannot spill to disk.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def to_valid_utf8(text: Column | str) -> Column:
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def filter_with_operator(
    df: DataFrame,
    input_cols: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
    condition: str,
) -> DataFrame:
    """Filter ``df`` by a ``condition`` on the columns ``operator`` adds, returning rows unchanged.

    Columns not in ``input_cols`` are temporarily renamed so the operator cannot overwrite them.
    """
    temp_names = [
        name if name.lower() in input_cols else f"passed_{index}"
        for index, name in enumerate(df.columns)
    ]
    return (
        operator(df.toDF(*temp_names))
        .where(condition)
        .select(*temp_names)
        .toDF(*df.columns)
    )


def chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes for strings, or ``size`` elements for lists.

    Values are never split, so a slice can exceed ``size`` by at most one value.
    """
    is_list = pa.types.is_nested(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    )
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths.to_numpy()
    boundaries = np.flatnonzero(np.diff(offsets // size)) + 1
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values[start:end]


def map_chunks(
    func: Callable[[pa.Array], Sequence], column: Column, schema_ddl: str
) -> Column:
    """Build a struct column by applying ``func``, which returns one array per field, to each chunk."""
    return apply_struct_udf(
        lambda batch: map(func, chunks(batch)), [column], schema_ddl
    )


def map_chunks_streaming(
    func: Callable[[pa.Array], Sequence],
    column: Column,
    schema_ddl: str,
    size: int = CHUNK_SIZE,
) -> Column:
    """Like :func:`map_chunks`, but stream each chunk's result out of the worker immediately.

    Use this when the output is as large as the input. Spark runs a separate Python worker for each
    such column.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch, size):
                yield _to_struct_array(func(chunk), arrow_type)
                pa.default_memory_pool().release_unused()

    return _call_arrow_udf(compute, schema, column)


def apply_struct_udf(
    func: Callable[..., Iterator[Sequence]], columns: Sequence[Column], schema_ddl: str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF that returns a struct column.

    For each consecutive slice of a batch, ``func`` yields one array per field in ``schema_ddl``.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute(*batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_to_struct_array(arrays, arrow_type) for arrays in func(*batch)]
        )

    return _call_arrow_udf(compute, schema, *columns)


def _to_struct_array(arrays: Sequence, struct_type: pa.StructType) -> pa.Array:
    typed_arrays = [
        pa.array(array, field.type)
        for array, field in zip(arrays, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(typed_arrays, fields=list(struct_type))


def _call_arrow_udf(func: Callable, schema: StructType, *columns: Column) -> Column:
    prepare_workers(SparkSession.active())
    # Mark the UDF nondeterministic, or Spark inlines it into every filter on its result and
    # evaluates it twice.
    return arrow_udf(func, schema).asNondeterministic()(*columns)
