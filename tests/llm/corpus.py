"""Small test corpora and helpers. All texts, pages and chat turns are synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsight.sources.literals import literal_table

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    ),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": _LONG, "text": _TEXT}),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
    "conversations": pa.schema(
        {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT}
    ),
}

# Names that could collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = (
    "row",
    "node",
    "owner",
    "start",
    "x",
    "strata",
    "stratum",
    "model",
    "size",
    "n",
    "_0",
    "a.b",
    "c`d",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri no ku se mi lo an et un"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties, duplicate rows and duplicate ids."""
    passage = generate_text(1, 120)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "1234 !!! 56",
        "É\u00a0é İ \x1c 😀 \x00 ß\u2028x <|endoftext|> it's",
        "a" * 3000,
        "ab " * 700,
        "same line\nsame line\n\n \nsame line\r\n# | & $",
        passage,
        f"{generate_text(2, 30)} é{passage}é {generate_text(3, 30)}",
        f"{generate_text(4, 30)} ©{passage}è",
        passage.upper(),
        generate_text(5, 200_000),
    ]
    docs = [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    docs += [
        (None, generate_text(6, 90), None, None, None),
        (None, generate_text(7, 90), "de", None, 0),
        (None,) * 5,
    ]
    docs += [(20, generate_text(8, 90), "en", "web", 1)] * 2 + [
        (20, generate_text(9, 90), "de", "web", 1)
    ]
    return {
        "documents": docs,
        "labels": [
            (3, 1, 1),
            (3, 1, 0),
            (4, None, None),
            (10, 1, 0),
            (11, 0, 1),
            (None, 1, 1),
            (20, 1, 0),
            (0, 1, 1),
        ],
        "benchmark": [
            (10, passage[:200]),
            (9, passage[:200]),
            (9, "ONE"),
            (None, "two, words"),
            (3, None),
            (4, "..."),
        ],
        "pages": [
            (1, "https://WWW.Example.com/en/a?x#y", "<p>é</p>"),
            (2, "http://example.com/en/", "<p>é</p>"),
            (3, None, None),
            (4, "no scheme", ""),
            (5, "http://example.com", "WARC/1.1\r\n\r\n\x00"),
            (6, "x://a.net/es/\r\nInjected: 1", generate_text(10, 300_000)),
            (7, "http://a.org/?to=http://b.net/fr/", "tie"),
            (7, "http://a.org/?to=http://b.net/fr/", "tie"),
            (None, "http://É.net:80/fr/", "tie"),
            (8, "http://notexample.com/en/" + "x" * 5000, "other"),
        ],
        "conversations": [
            (1, 1, "assistant", "fine </s> <\\/s> 😀"),
            (1, 0, "user", "[INST]"),
            (1, None, "assistant", None),
            (2, 0, None, ""),
            (2, 0, "tool[/ROLE]", "b"),
            (2, 1, "assistant", "b"),
            (2, 1, "assistant", "a"),
            (2, 1, "assistant", "a"),
            (None, 0, "system", "<"),
            (3, 0, "assistant", generate_text(11, 300_000)),
            (3, 1, "user", "\\"),
        ],
    }


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return literal_table(spark, enumerate(texts), "doc_id long, text string").coalesce(
        3
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def assert_preserves_other_columns(operator, df: DataFrame) -> None:
    """Assert that ``operator`` overwrites columns named like its outputs and passes all others through unchanged."""
    baseline = operator(df)
    added_columns = [name for name in baseline.columns if name not in df.columns]
    actual = operator(
        df.select(
            "*",
            *map(
                F.lit("mine").alias,
                [*map(str.upper, added_columns), *COLLIDING_COLUMN_NAMES],
            ),
        )
    )
    expected = [
        row.asDict() | dict.fromkeys(COLLIDING_COLUMN_NAMES, "mine")
        for row in baseline.collect()
    ]
    assert Counter(
        repr(sorted(row.asDict().items())) for row in actual.collect()
    ) == Counter(repr(sorted(row.items())) for row in expected)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
