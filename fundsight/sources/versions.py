"""Atomic table replacement using versioned manifests.

Data is always written to a new folder, and a small manifest publishes it only after the write completes. Manifests are
numbered, and each lists the folders that make up one version. Readers therefore always see a complete version,
in-flight reads finish on the version they started with, and an interrupted write needs no recovery.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundsight.sources import files

# Folders use Hive-style partition names, so that Spark can read several of them as one partitioned table.
WRITE_ID = "write_id"


class TableVersions:
    """The version history of the table at a path. Versions start at 1, and a single writer is assumed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known = 0

    def latest(self) -> int:
        """Return the current version number, or 0 if there is none. Uses exponential search to avoid listing files."""
        version, step = self._known, 1
        while files.exists(self.spark, self._note_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * files.exists(self.spark, self._note_path(version + step))
        self._known = version
        return version

    def note(self, version: int | None = None) -> dict:
        """Read the manifest of a version (the latest by default): its folders, publish time and any other metadata."""
        latest = self.latest()
        if version is None and not latest:
            raise files.IncompleteTableError(
                f"there is no finished table at {self.path}; build it first"
            )
        if version is not None and not 1 <= version <= latest:
            raise ValueError(
                f"{self.path} has no version {version}; its latest is {latest}"
            )
        return json.loads(
            files.read_text(self.spark, self._note_path(version or latest))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table. Its manifest must include a ``schema``."""
        manifest = self.note(version)
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *self.paths(manifest["folders"])
        )

    def paths(self, folders: Sequence[str]) -> list[str]:
        return [files.join(self.path, folder) for folder in folders]

    def replace(self, df: DataFrame) -> str:
        """Publish a DataFrame as the next version and return the path of its data files."""
        with self.new_folder() as (folder, path):
            files.write_parquet(df, path)
        self.publish([folder], schema=df.schema.jsonValue())
        return path

    def restore(self, version: int) -> None:
        """Republish an earlier version as the next one, without copying data or removing later versions."""
        self.publish(**self.note(version) | {"restored_from": version})

    @contextmanager
    def new_folder(self) -> Iterator[tuple[str, str]]:
        """Yield the name and path of a new data folder, and delete the folder if the block raises."""
        folder = f"{WRITE_ID}={uuid.uuid4().hex}"
        try:
            yield folder, files.join(self.path, folder)
        except Exception:
            files.remove_own_folder(self.spark, files.join(self.path, folder))
            raise

    def publish(self, folders: Sequence[str], **metadata) -> None:
        manifest = metadata | {
            "folders": list(folders),
            "published_at": datetime.now(UTC).isoformat(timespec="seconds"),
        }
        temp_path = files.join(self.path, "_versions", f"draft-{uuid.uuid4().hex}")
        files.write_text(self.spark, temp_path, json.dumps(manifest))
        files.rename(self.spark, temp_path, self._note_path(self.latest() + 1))

    def unused_paths(self, versions_kept: int) -> list[str]:
        """List the folders that no retained version references. They are safe to delete while no job is writing."""
        latest = self.latest()
        retained_versions = range(
            max(latest - max(versions_kept, 1), 0) + 1, latest + 1
        )
        referenced = {
            folder.split("/")[0]
            for version in retained_versions
            for folder in self.note(version)["folders"]
        }
        data_folders = files.matching(self.spark, self.path, f"{WRITE_ID}=*")
        return [entry.path for entry in data_folders if entry.name not in referenced]

    def _note_path(self, version: int) -> str:
        return files.join(self.path, "_versions", f"{version}.json")
