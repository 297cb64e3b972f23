"""Helpers for adding columns to a DataFrame regardless of its existing schema."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundsight.llm.arrays import slice_by_size
from fundsight.session import configure_python_batch_size

BLOCK_BYTES = 1024 * 1024


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    schema: str,
    compute: Callable[..., Sequence],
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the Arrow arrays of ``input_cols``.

    ``compute`` receives blocks of rows with about ``block_size`` bytes or list elements in the first input column.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_indices = _unshadowed_indices(df.columns, added_schema.names)
    input_indices = [
        [name.lower() for name in df.columns].index(input_col.lower())
        for input_col in input_cols
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    output_schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *added_schema.fields]
    )
    names = output_schema.names
    types = to_arrow_schema(added_schema).types

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, input_indices[0], block_size):
            computed = map(_as_arrow, compute(*map(block.column, input_indices)), types)
            yield pa.record_batch(
                [*map(block.column, passthrough_indices), *computed], names=names
            )

    return map_batches(positional_df, add_columns, output_schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def map_batches(
    df: DataFrame, transform: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to text data.

    Workers are reused and Arrow's memory pool retains freed memory, so each task releases it to the OS when done.
    """

    def transform_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    configure_python_batch_size(df.sparkSession)
    return df.mapInArrow(transform_and_release, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            lengths = pc.list_value_length(values)
        else:
            lengths = pc.binary_length(values.cast(pa.large_binary()))
        yield from (
            batch[chunk]
            for chunk in slice_by_size(lengths.fill_null(0).to_numpy(), size)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = pc.index(combined[key], combined[key][-1]).as_py()
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack(packed_df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack`` and append ``added_cols``, replacing any with the same name."""
    names = packed_df.schema["row"].dataType.names
    return packed_df.select(
        *(
            F.col("row")[names[i]].alias(names[i])
            for i in _unshadowed_indices(names, added_cols)
        ),
        *added_cols,
    )


def _unshadowed_indices(names: Sequence[str], added_cols: Sequence[str]) -> list[int]:
    shadowed = {name.lower() for name in added_cols}
    return [i for i, name in enumerate(names) if name.lower() not in shadowed]


def _as_arrow(values: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
