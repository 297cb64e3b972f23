"""Incrementally updated Parquet tables with atomic, crash-safe batch commits.

Parquet has no in-place updates, so each batch publishes its changes to a new folder (see ``versions``) and the folders
are merged on read. Once enough folders accumulate in the same tier, they are compacted into one. Both the folder count
and the write amplification therefore grow only logarithmically with the number of batches.
"""

import time
from collections import deque
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundsight.functions.columns import to_aliased_columns
from fundsight.operators.joins import Lookup
from fundsight.sources import buckets, files
from fundsight.sources.versions import TableVersions

# How long a superseded version is retained for in-flight readers.
READERS_GRACE_SECONDS = 3600

_NEVER_MERGED = -1


class _Part(NamedTuple):
    """A data folder with its compaction tier and bucket count (0 if unbucketed)."""

    folder: str
    tier: int
    buckets: int


class VersionedTable:
    """A merge-on-read Parquet table. Assumes a single writer and consecutive batch IDs starting at 0.

    ``merge`` reduces rows of the schema to one per key, and must give the same result however the rows are batched.
    If ``bucket_key`` is set, every folder that holds more than one batch is bucketed by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 8,
        bucket_key: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.compact_every = compact_every
        self.bucket_key = bucket_key
        self._versions = TableVersions(spark, path)
        self._written: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    @classmethod
    def of_sums(
        cls, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> "VersionedTable":
        """Create a small table of sums per key, compacted on every commit. Keys whose first sum is zero are dropped."""
        sums = {name: f"sum({name})" for name in schema.names if name not in keys}

        def sum_by_key(rows: DataFrame) -> DataFrame:
            return (
                rows.groupBy(*keys)
                .agg(*to_aliased_columns(**sums))
                .filter(f"{next(iter(sums))} != 0")
            )

        return cls(spark, path, schema, sum_by_key, compact_every=1)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._note()["batch"]

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._note()["parts"]
        return self.merge(self._rows(parts)) if len(parts) > 1 else self._rows(parts)

    def before(self, batch: int) -> DataFrame:
        """Return the unmerged rows committed before ``batch``, which must be the next batch or a replay of the last."""
        return self._rows(self._parts_before(batch))

    def matching(self, keys: Lookup, batch: int) -> DataFrame:
        """Like ``before``, but filtered to the given bucket key values without shuffling bucketed data."""
        if keys.is_small:
            return keys.join_to(self.before(batch), "left_semi")
        parts = self._parts_before(batch)
        part_dfs = [self._rows([part for part in parts if not part.buckets])] + [
            buckets.read(
                self.spark,
                files.join(self.path, part.folder),
                self.schema,
                self.bucket_key,
                part.buckets,
            )
            for part in parts
            if part.buckets
        ]
        keys_df = keys.rows.hint("shuffle_hash")
        return reduce(
            DataFrame.unionByName,
            (df.join(keys_df, self.bucket_key, "left_semi") for df in part_dfs),
        )

    def start_from(self, rows: DataFrame) -> DataFrame:
        """Write an initial snapshot as batch 0 and read it back. It is stored unmerged and never rewritten."""
        return self._publish(0, [], [], rows, _NEVER_MERGED)

    def commit(self, batch: int, changes_df: DataFrame) -> DataFrame:
        """Commit the next batch and return the rows of the new folder. Recommitting the last batch replaces it."""
        earlier = self._parts_before(batch)
        retained, tier, n_peers = list(earlier), 0, self.compact_every - 1
        while (
            n_peers and [part.tier for part in retained[-n_peers:]] == [tier] * n_peers
        ):
            retained, tier = retained[:-n_peers], tier + 1
        retained = retained if n_peers else []
        if parts_to_compact := earlier[len(retained) :]:
            changes_df = self._rows(parts_to_compact).unionByName(changes_df)
        return self._publish(batch, earlier, retained, self.merge(changes_df), tier)

    def _publish(
        self,
        batch: int,
        earlier: list[_Part],
        retained: list[_Part],
        rows: DataFrame,
        tier: int,
    ) -> DataFrame:
        n_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if self.bucket_key and tier
            else 0
        )
        with self._versions.new_folder() as (folder, path):
            if n_buckets:
                buckets.write(rows, path, self.bucket_key, n_buckets)
            else:
                files.write_parquet(rows, path)
        part = _Part(folder, tier, n_buckets)
        previous_folders = self._note()["folders"]
        # Keep the earlier folders referenced until the next batch, in case this one is replayed.
        referenced_folders = [folder for folder, *_ in (*earlier, part)]
        self._versions.publish(
            referenced_folders, batch=batch, earlier=earlier, parts=[*retained, part]
        )
        self._written.add(folder)
        self._retire(set(previous_folders) - set(referenced_folders))
        return self._rows([part])

    def _retire(self, folders: set[str]) -> None:
        """Queue superseded folders created by this writer for deletion, and delete those past the grace period."""
        self._superseded.extend(
            (time.monotonic(), folder) for folder in folders & self._written
        )
        self._written -= folders
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= READERS_GRACE_SECONDS
        ):
            files.remove_own_folder(
                self.spark, files.join(self.path, self._superseded.popleft()[1])
            )

    def _parts_before(self, batch: int) -> list[_Part]:
        manifest = self._note()
        if batch not in (manifest["batch"], manifest["batch"] + 1):
            raise ValueError(
                f"{self.path} has got to batch {manifest['batch']}, and cannot take batch {batch}"
            )
        return [
            _Part(*part)
            for part in manifest["earlier" if batch == manifest["batch"] else "parts"]
        ]

    def _note(self) -> dict:
        return (
            self._versions.note()
            if self._versions.latest()
            else {"batch": -1, "parts": [], "folders": []}
        )

    def _rows(self, parts: Sequence[Sequence]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *self._versions.paths([folder for folder, *_ in parts])
        )
