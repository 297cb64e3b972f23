"""Checkpoints and temporary tables on shared storage, so that intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from fundsight.functions.columns import to_aliased_columns
from fundsight.sources import files

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return files.join(
        get_shared_folder(spark), "fundsight", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with the given SQL aggregates, computed in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *to_aliased_columns(**aggregates))),
        observation.get,
    )


def checkpoint_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to ``checkpoint`` when wide rows benefit from column pruning."""
    return _materialize_parquet(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "table")
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``checkpoint_as_parquet`` whose tables are deleted when the context exits."""
    folder = new_scratch_path(spark, "temporary")
    try:
        yield lambda rows: _materialize_parquet(
            spark, rows, files.join(folder, uuid.uuid4().hex)
        )
    finally:
        files.remove_own_folder(spark, folder)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so that Spark deletes unreferenced shuffle files, which it otherwise does every 30 minutes."""
    spark._jvm.System.gc()


def _materialize_parquet(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="fundsight-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
