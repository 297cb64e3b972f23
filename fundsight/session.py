"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_COMPILED_METHOD_BYTES = 8000
_PYTHON_BATCH_BYTES = 7 * 1024 * 1024

# Some streams retain per-key state indefinitely, which would outgrow the default on-heap state store.
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_MAX_CONCURRENT_JOBS = 8


def build_session(job_name: str) -> SparkSession:
    """Get or create a session for a job. Master, resources and ``spark.checkpoint.dir`` are left to spark-submit."""
    builder = SparkSession.builder.appName(f"fundsight {job_name}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    configure_codegen_limit(spark)
    return spark


def configure_codegen_limit(spark: SparkSession) -> None:
    """Cap generated method size at the JVM's JIT compilation limit, unless already configured.

    Whole-stage codegen fuses a scan and all its expressions into one method. With every staged column included,
    that method is interpreted and runs five times slower than the smaller methods generated under this limit.
    """
    _set_conf_if_unset(
        spark, "spark.sql.codegen.hugeMethodLimit", _MAX_COMPILED_METHOD_BYTES
    )


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Enable the RocksDB state store and changelog checkpointing for new streams, unless already configured."""
    _set_conf_if_unset(
        spark,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_STATE_STORE_PROVIDER,
    )
    _set_conf_if_unset(
        spark,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
        "true",
    )


def configure_python_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python workers, unless already configured.

    The executor and its worker each buffer a few batches off-heap, which uses significant memory for long strings.
    """
    _set_conf_if_unset(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _PYTHON_BATCH_BYTES
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that small Spark stages do not leave the cluster idle.

    Results are returned in input order. Exceptions propagate after all submitted calls have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _set_conf_if_unset(spark: SparkSession, key: str, value: str | int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
