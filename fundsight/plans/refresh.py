"""Daily pipeline: ingest the shards, then build the raw table, staging view, marts and quality report."""

import hashlib
import json
import logging
import threading
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fundsight.functions.text import quoted
from fundsight.operators.checks import REPORT_SCHEMA, QualityError, describe_failures
from fundsight.plans.ingest import ingest
from fundsight.plans.load import load_rows
from fundsight.plans.marts import MARTS, make_mart_builder
from fundsight.plans.quality import EXPECTATIONS, check_asset
from fundsight.plans.staging import STAGING_VIEW, publish_view
from fundsight.session import run_concurrently
from fundsight.sources import files
from fundsight.sources.raw_table import RawTable
from fundsight.sources.shards import Shard
from fundsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MERGED_FILE = "merged_file"
RAW_TABLE = "raw_table"
QUALITY_REPORT = "quality_report"

# In dependency order: each asset reads the one before it, except that all marts read staging.
LAYERS = {
    "ingestion": (MERGED_FILE, RAW_TABLE),
    "staging": (STAGING_VIEW,),
    "marts": tuple(MARTS),
}
ASSETS = tuple(asset for layer in LAYERS.values() for asset in layer)


def select_assets(names: Collection[str]) -> list[str]:
    """Resolve layer and asset names to a list of assets in dependency order."""
    unknown = sorted(set(names) - {*LAYERS, *ASSETS})
    if unknown:
        raise ValueError(
            f"unknown names {', '.join(unknown)}; choose from {', '.join([*LAYERS, *ASSETS])}"
        )
    selected = {asset for name in names for asset in LAYERS.get(name, (name,))}
    return [asset for asset in ASSETS if asset in selected]


def refresh(
    warehouse: Warehouse,
    shards: Sequence[Shard] = (),
    select: Collection[str] = ASSETS,
    *,
    strict: bool = False,
) -> None:
    """Rebuild the selected layers and assets (all by default), running quality checks as each is built.

    Assets upstream or downstream of the selection are not rebuilt. An error aborts the run before any dependent
    step starts. Failed checks are only reported, unless ``strict`` is set, in which case they raise ``QualityError``.

    Each table is replaced atomically, so its last good version stays readable after a failure. An interrupted run
    resumes if restarted with the same arguments and inputs; otherwise all selected assets are rebuilt.
    """
    assets = select_assets(select)
    if MERGED_FILE in assets and not shards:
        raise ValueError("ingestion needs at least one shard")
    progress = _ProgressTracker(
        warehouse, _compute_run_fingerprint(warehouse, shards, assets, strict)
    )
    pending = [asset for asset in assets if asset not in progress.finished]
    if len(pending) < len(assets):
        log.info(
            "resuming a stopped run, which finished %s", ", ".join(progress.finished)
        )

    def finalize_asset(asset: str, df: DataFrame | None = None) -> None:
        if asset in EXPECTATIONS:
            _run_quality_checks(warehouse, asset, df, strict)
        progress.record(asset)
        log.info("finished %s", asset)

    if MERGED_FILE in pending:
        ingest(warehouse.spark, shards, warehouse.path(MERGED_FILE))
        finalize_asset(MERGED_FILE)
    if RAW_TABLE in pending:
        _load_and_register_raw(warehouse, warehouse.read(MERGED_FILE), MERGED_FILE)
        finalize_asset(RAW_TABLE)
    if STAGING_VIEW in pending:
        finalize_asset(STAGING_VIEW, _publish_staging(warehouse))
    marts = [asset for asset in pending if asset in MARTS]
    if marts:
        build_mart = make_mart_builder(read_staging_view(warehouse), marts)
        run_concurrently(
            warehouse.spark,
            lambda mart: finalize_asset(mart, warehouse.write(mart, build_mart(mart))),
            marts,
        )
    progress.close()


def restore(warehouse: Warehouse, version: int, *, strict: bool = False) -> None:
    """Roll back a bad dump by restoring an earlier version of the merged file and rebuilding downstream assets.

    An unknown version is rejected before anything changes. Later versions are retained and can also be restored.
    """
    warehouse.versions(MERGED_FILE).restore(version)
    refresh(warehouse, select=ASSETS[1:], strict=strict)


def load_raw(warehouse: Warehouse, source_path: str) -> None:
    """Load merged Parquet data into the raw table and register it so that dependent views see the new rows."""
    _load_and_register_raw(
        warehouse, warehouse.spark.read.parquet(source_path), source_path
    )


def raw_table(warehouse: Warehouse) -> RawTable:
    return warehouse.raw_table(RAW_TABLE)


def register_raw(warehouse: Warehouse) -> None:
    """Register the raw table's current version in the catalog, exposing it to SQL and the staging view."""
    warehouse.register_raw(RAW_TABLE)


def read_staging_view(warehouse: Warehouse) -> DataFrame:
    """Read the staging view, recreating it if it is not registered (e.g. in a new in-memory catalog)."""
    if warehouse.is_registered(STAGING_VIEW):
        return warehouse.spark.table(warehouse.catalog_name(STAGING_VIEW))
    return _publish_staging(warehouse)


def quality_report(warehouse: Warehouse) -> DataFrame:
    """Return the quality check results from each asset's most recent build."""
    reports = (
        warehouse.versions(f"{QUALITY_REPORT}/{asset}") for asset in EXPECTATIONS
    )
    paths = [
        path
        for report in reports
        if report.latest()
        for path in report.paths(report.note()["folders"])
    ]
    return warehouse.spark.read.schema(REPORT_SCHEMA).parquet(*paths)


def summarize(warehouse: Warehouse) -> DataFrame:
    """Return row, campaign and failed-check counts for the raw table, the staging view and each published mart."""
    spark = warehouse.spark
    published_marts = [
        mart for mart in MARTS.values() if warehouse.versions(mart.name).latest()
    ]
    staged_df = read_staging_view(warehouse)
    summaries = [
        _summarize_asset(
            RAW_TABLE, spark.table(warehouse.catalog_name(RAW_TABLE)), "1L"
        ),
        _summarize_asset(STAGING_VIEW, staged_df, "1L"),
        *run_concurrently(
            spark,
            lambda mart: _summarize_asset(
                mart.name, warehouse.read(mart.name), mart.counted
            ),
            published_marts,
        ),
    ]
    failure_counts_df = (
        quality_report(warehouse).filter("NOT passed").groupBy("asset").count()
    )
    return (
        reduce(DataFrame.unionByName, summaries)
        .join(failure_counts_df, "asset", "left")
        .selectExpr(
            "asset", "row_count", "campaigns", "coalesce(count, 0) AS failed_checks"
        )
    )


def summarize_versions(
    warehouse: Warehouse, versions: Collection[int] | None = None
) -> DataFrame:
    """Return the ``summarize`` columns for the current merged file and the given versions (all by default)."""
    merged = warehouse.versions(MERGED_FILE)
    versions_by_name = {
        f"merged_version_{version}": version
        for version in versions or range(1, merged.latest() + 1)
    }
    summaries = (
        _summarize_asset(name, merged.read(version), "1L")
        for name, version in (versions_by_name | {"merged_current": None}).items()
    )
    return reduce(DataFrame.unionByName, summaries).selectExpr(
        "*", "0L AS failed_checks"
    )


def _load_and_register_raw(
    warehouse: Warehouse, merged_df: DataFrame, source_name: str
) -> None:
    load_rows(raw_table(warehouse), merged_df, source_name)
    register_raw(warehouse)


def _summarize_asset(asset: str, df: DataFrame, campaign_count_expr: str) -> DataFrame:
    return df.selectExpr(
        f"{quoted(asset)} AS asset",
        "count(*) AS row_count",
        f"coalesce(sum({campaign_count_expr}), 0) AS campaigns",
    )


def _publish_staging(warehouse: Warehouse) -> DataFrame:
    if not warehouse.is_registered(RAW_TABLE):
        register_raw(warehouse)
    return publish_view(warehouse, RAW_TABLE)


def _run_quality_checks(
    warehouse: Warehouse, asset: str, df: DataFrame, strict: bool
) -> None:
    report = warehouse.versions(f"{QUALITY_REPORT}/{asset}")
    report.replace(check_asset(asset, df))
    failures = describe_failures(report.read())
    for failure in failures:
        log.warning(failure)
    if failures and strict:
        raise QualityError("; ".join(failures))


def _compute_run_fingerprint(
    warehouse: Warehouse, shards: Sequence[Shard], assets: Sequence[str], strict: bool
) -> str:
    """Hash the run's arguments together with its input file listings or upstream table version."""
    inputs = [files.list_data_entries(warehouse.spark, shard.path) for shard in shards]
    if assets and assets[0] != MERGED_FILE:
        inputs = [
            warehouse.versions(
                MERGED_FILE if assets[0] == RAW_TABLE else RAW_TABLE
            ).latest()
        ]
    return hashlib.sha256(
        json.dumps([shards, assets, strict, inputs]).encode()
    ).hexdigest()


class _ProgressTracker:
    """Track the current run's completed assets, writing a checkpoint to the warehouse after each one.

    A checkpoint that is corrupt or belongs to another run is ignored, so all selected assets are rebuilt.
    """

    def __init__(self, warehouse: Warehouse, run_fingerprint: str):
        self._spark = warehouse.spark
        self._path = warehouse.path("_unfinished_run.json")
        self._run = run_fingerprint
        self._lock = threading.Lock()
        try:
            self.finished = json.loads(files.read_text(self._spark, self._path)).get(
                run_fingerprint, []
            )
        except json.JSONDecodeError:
            self.finished = []
        self._save()

    def record(self, asset: str) -> None:
        with self._lock:
            self.finished.append(asset)
            self._save()

    def close(self) -> None:
        files.write_text(self._spark, self._path, "{}")

    def _save(self) -> None:
        files.write_text(
            self._spark, self._path, json.dumps({self._run: self.finished})
        )
