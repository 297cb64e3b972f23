"""Helpers for building named columns from SQL fragments."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_aliased_columns(**exprs: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def column_with_comment(expr: str, name: str, description: str) -> Column:
    """Build an aliased column with comment metadata that is persisted when written to a table."""
    return F.expr(expr).alias(name, metadata={"comment": description})


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per record. Records map column names to SQL."""
    structs = (
        ", ".join(f"{expr} AS {name}" for name, expr in record.items())
        for record in records
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
