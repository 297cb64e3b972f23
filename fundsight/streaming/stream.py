"""Shared streaming utilities: sources, job execution, and skew-resistant stateful operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from fundsight.functions.columns import to_aliased_columns
from fundsight.session import configure_rocksdb_state_store
from fundsight.sources import files

_CHANGE_SCHEMA = "id bigint, before string, after string"


@dataclass(frozen=True)
class StreamingJob:
    """A set of configured stream writers and a function that reads their output."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the stored output."""
        queries = []
        try:
            queries.extend(
                writer.trigger(availableNow=True).start() for writer in self.writers
            )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def follow(self, interval: str) -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger interval such as ``5 minutes``."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files, oldest first. Each micro-batch reads all new files, up to ``files_per_batch`` if set."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    # A streaming source must be a directory or a glob, so wrap a single file name in a glob pattern.
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent_dir}/{{{name}}}" if name.endswith(".parquet") and parent_dir else path
    )


def foreach_batch(
    df: DataFrame, job_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch(batch_df, batch_id)``. A restart may replay the last micro-batch."""
    configure_rocksdb_state_store(df.sparkSession)
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", files.join(job_dir, "checkpoint")
    )
    return writer.foreachBatch(write_batch)


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str | Column], **aggregates: str
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with optional SQL ``aggregates`` over its rows in that batch.

    ``dropDuplicates`` sends all rows for a key to one task, whereas an aggregation combines them before the
    shuffle. In a stream, ``current_timestamp`` is the batch timestamp and is stable across replays, so a key
    is new as long as its minimum and maximum batch timestamps are equal.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                _is_new="min(_batch_time) = max(_batch_time)", **aggregates
            )
        )
        .where("_is_new")
        .drop("_is_new")
    )


def track_latest_changes(
    crawls: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """For each id in a micro-batch, emit its latest crawl's ``tracked_columns`` ``before`` and ``after`` the batch.

    ``before`` is null for a new id. State holds one crawl per id, so cost scales with batch size rather than
    stream history. Each task first deduplicates its rows by id, so a hot key cannot overload a single task.
    """
    min_long = -(2**63)
    payload = F.struct(*tracked_columns)

    def keep_latest_per_id(pdfs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            yield pdf.sort_values(["micros", "update_id"]).drop_duplicates(
                "id", keep="last"
            )

    def update_state(
        key: tuple[int], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = tuple(state.get) if state.exists else (min_long, min_long, "")
        after = max(
            before, *(tuple(row[1:]) for pdf in pdfs for row in pdf.to_numpy().tolist())
        )
        state.update(after)
        yield pd.DataFrame(
            {"id": key, "before": [before[-1] or None], "after": [after[-1]]}
        )

    serialized = crawls.select(
        "id",
        F.nvl(F.unix_micros("crawled_at"), F.lit(min_long)).alias("micros"),
        F.nvl("update_id", F.lit(min_long)).alias("update_id"),
        F.to_json(payload).alias("carried"),
    )
    changes = (
        serialized.mapInPandas(keep_latest_per_id, serialized.schema)
        .groupBy("id")
        .applyInPandasWithState(
            update_state,
            _CHANGE_SCHEMA,
            serialized.drop("id").schema,
            "update",
            "NoTimeout",
        )
    )
    payload_schema = crawls.select(*tracked_columns).schema
    return changes.withColumns(
        {name: F.from_json(name, payload_schema) for name in ("before", "after")}
    )


def arrived_after(hours: int) -> str:
    """Return a SQL predicate for updates that arrived more than ``hours`` after their crawl. Unaffected by DST."""
    return (
        f"(unix_micros(arrived_at) - unix_micros(crawled_at) > {hours * 3_600_000_000})"
    )
