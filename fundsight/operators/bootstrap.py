"""Poisson bootstrap: resample with replacement in a single pass, without replicating or shuffling rows.

For large inputs, the number of times each row appears in a resample is approximately an independent Poisson(1) draw.
Each task therefore samples weights for its own rows and emits only the partial sums of each resample.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows sampled per block, sized so that their weights for all resamples fit in the CPU cache.
_BLOCK_ROWS = 128

# A task flushes its partial sums once it has buffered more than this many groups.
_MAX_BUFFERED_GROUPS = 1000


def compute_bootstrap_sums(
    df: DataFrame, keys: Sequence[str], value_col: str, n_resamples: int, seed: int
) -> DataFrame:
    """Return partial counts ``n`` and sums ``total`` per group and ``resample_no``, for the caller to aggregate.

    Resample 0 is the original data. Each partition seeds its own generator, so task retries produce the same draws.
    The helpers are closures serialised with the task, so executors do not need this package installed.
    """
    schema = StructType(
        [
            *df.select(*keys).schema,
            *StructType.fromDDL("counts array<double>, totals array<double>"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    # Precompute the inverse Poisson CDF for every 16-bit integer, so each draw is a single table lookup.
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(
        np.uint8
    )

    def compute_partial_sums(
        values: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        summands = np.stack([np.ones_like(values), values])
        sums = np.zeros((2, 1 + n_resamples))
        sums[:, 0] = summands.sum(axis=1)
        for start in range(0, len(values), _BLOCK_ROWS):
            block = summands[:, start : start + _BLOCK_ROWS]
            draws = rng.integers(
                2**16, size=(block.shape[1], n_resamples), dtype=np.uint16
            )
            sums[:, 1:] += block @ inverse_cdf.take(draws).astype(float)
        return sums

    def flush(buffer: dict[tuple, np.ndarray]) -> pa.RecordBatch:
        columns = zip(*((*key, *buffer.pop(key)) for key in list(buffer)), strict=True)
        return pa.record_batch(
            [list(column) for column in columns], schema=arrow_schema
        )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        buffer = {}
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(list(keys), use_threads=False)
                .aggregate([(value_col, "list")])
            )
            for *key, values in zip(
                *(groups[key].to_pylist() for key in keys),
                groups[f"{value_col}_list"],
                strict=True,
            ):
                buffer[tuple(key)] = buffer.get(tuple(key), 0) + compute_partial_sums(
                    values.values.to_numpy(), rng
                )
            if len(buffer) > _MAX_BUFFERED_GROUPS:
                yield flush(buffer)
        if buffer:
            yield flush(buffer)

    return (
        df.selectExpr(*keys, f"double({value_col}) AS {value_col}")
        .mapInArrow(resample_partition, schema)
        .selectExpr(
            *keys, "posexplode(arrays_zip(counts, totals)) AS (resample_no, sums)"
        )
        .selectExpr(
            *keys, "resample_no", "bigint(sums.counts) AS n", "sums.totals AS total"
        )
    )
