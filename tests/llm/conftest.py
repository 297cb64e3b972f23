from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return _write_tables(
        tmp_path_factory.mktemp("odd_corpus"), corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["typical_data", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


def _write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in corpus.SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
