"""Declarative column-level data quality checks, evaluated in a single pass over the asset."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundsight.functions.columns import explode_records
from fundsight.functions.text import quoted
from fundsight.schemas import require_types

REPORT_SCHEMA = "asset string, column_name string, check_name string, threshold double, violations bigint, passed boolean"


class QualityError(RuntimeError):
    """Raised when a data quality check fails in a run that allows no violations."""


@dataclass(frozen=True)
class Check:
    """A rule for one column, with the SQL aggregate that counts its violations."""

    column: str
    name: str
    violations: str
    threshold: float | None = None


def unique(column: str) -> Check:
    """Build a uniqueness check. Each occurrence of a value after the first is a violation; nulls are ignored."""
    return Check(column, "unique", f"count({column}) - count(DISTINCT {column})")


def not_null(column: str) -> Check:
    return Check(column, "not_null", f"count_if({column} IS NULL)")


def at_least(column: str, threshold: float) -> Check:
    return Check(column, "min", f"count_if({column} < {threshold})", threshold)


def at_most(column: str, threshold: float) -> Check:
    return Check(column, "max", f"count_if({column} > {threshold})", threshold)


def run_checks(
    df: DataFrame,
    asset: str,
    expected_types: Mapping[str, str],
    checks: Sequence[Check],
) -> DataFrame:
    """Return one report row per check, passed or failed. A column type mismatch raises before any data is read."""
    require_types(df, expected_types, asset)
    results = explode_records(
        {
            "column_name": quoted(check.column),
            "check_name": quoted(check.name),
            "threshold": f"double({'NULL' if check.threshold is None else check.threshold})",
            "violations": f"counts[{index}]",
        }
        for index, check in enumerate(checks)
    )
    return (
        df.selectExpr(
            f"array({', '.join(check.violations for check in checks)}) AS counts"
        )
        .selectExpr(f"{quoted(asset)} AS asset", results)
        .selectExpr("*", "violations = 0 AS passed")
    )


def describe_failures(report: DataFrame) -> list[str]:
    """Return one message per failed check in the report."""
    return sorted(
        f"{row.asset}.{row.column_name} fails {row.check_name} with {row.violations} violations"
        for row in report.filter("NOT passed").collect()
    )


def raise_on_failures(report: DataFrame) -> None:
    """Raise a ``QualityError`` listing all failed checks in the report, if there are any."""
    failures = describe_failures(report)
    if failures:
        raise QualityError("; ".join(failures))
