"""Test data builders. All campaigns are synthetic, and their data quality issues are intentional."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundsight.plans.staging import stage_campaigns
from fundsight.schemas import RAW_SCHEMA, SHARD_SCHEMA, SOURCE_SCHEMA, UPDATE_SCHEMA
from fundsight.sources.shards import conform_to_source_schema

SECONDS_PER_DAY = 86400
NAN, INF = math.nan, math.inf
FIRST_CRAWL = datetime(2023, 3, 1, tzinfo=UTC)

_DRIFTED_DOUBLE_COLUMNS = (
    "state",
    "backers_count",
    "converted_pledged_amount",
    "launched_at",
    "deadline",
)
_DRIFTED_TYPES = {
    **dict.fromkeys(_DRIFTED_DOUBLE_COLUMNS, pa.float64()),
    "goal": pa.int64(),
}

SOURCE_ARROW_SCHEMA = to_arrow_schema(SOURCE_SCHEMA)
SCHEMAS = {
    "raw_campaigns": to_arrow_schema(RAW_SCHEMA),
    "campaign_updates": to_arrow_schema(UPDATE_SCHEMA),
    "campaign_shards": to_arrow_schema(SHARD_SCHEMA),
    "drifted_shards": pa.schema(
        (field.name, _DRIFTED_TYPES.get(field.name, field.type))
        for field in to_arrow_schema(SHARD_SCHEMA).append(
            pa.field("has_video", pa.bool_())
        )
        if field.name not in ("language", "ratio", "static_usd_rate")
    ),
    "shard_list": pa.schema([("shard_no", pa.int64()), ("file_name", pa.string())]),
}


def to_epoch_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def campaign(
    id: int | None = 1, on: date = date(2021, 1, 1), days: int = 30, **overrides
) -> dict:
    """Build a funded campaign row with launch date ``on`` and duration ``days``, then apply ``overrides``."""
    return {
        "id": id,
        "name": f"Campaign {id}",
        "blurb": "A short pitch",
        "category": "art/painting",
        "country": "US",
        "country_displayable_name": "the United States",
        "state": 1,
        "goal": 1000.0,
        "pledged": 1500.0,
        "usd_pledged": 1500.0,
        "converted_pledged_amount": 1500,
        "currency": "USD",
        "backers_count": 30,
        "launched_at": to_epoch_seconds(on),
        "launched_date": on,
        "deadline": to_epoch_seconds(on) + days * SECONDS_PER_DAY,
        "created_at": to_epoch_seconds(on) - 10 * SECONDS_PER_DAY,
        "staff_pick": False,
        "spotlight": True,
        "fx_rate": 1.0,
        "static_usd_rate": 1.0,
        "ratio": 0.5,
        "language": "en",
        "slug": f"campaign-{id}",
    } | overrides


def update(
    update_id: int,
    id: int | None = 1,
    hour: float = 0,
    late_hours: float = 0,
    **overrides,
) -> dict:
    """Build a campaign update crawled ``hour`` hours after ``FIRST_CRAWL`` and arriving ``late_hours`` later."""
    crawled_at = FIRST_CRAWL + timedelta(hours=hour)
    timestamps = {
        "crawled_at": crawled_at,
        "arrived_at": crawled_at + timedelta(hours=late_hours),
    }
    return campaign(id, **overrides) | {"update_id": update_id} | timestamps


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_staged_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return stage_campaigns(make_df(spark, rows))


def dump(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Return the rows as a single-shard DataFrame conformed to the source schema."""
    shard_rows = (
        {**row, "shard_no": 1, "row_no": index} for index, row in enumerate(rows)
    )
    return conform_to_source_schema(
        make_df(spark, shard_rows, SHARD_SCHEMA),
        "shard_no",
        "row_no",
        "0 AS list_position",
    )


def write_parquet(path: Path, rows: Iterable[Mapping], schema: pa.Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``folder``, keyed by relative path."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }


_EDGE_CASE_VALUES = {
    "name": ["Plain", "", None, 'It\'s "quoted"\t🎲\n', "\u00e9", "e\u0301"],
    "category": [
        *["games/board games"] * 7,
        *(
            "Games/Video",
            " art/ Oil ",
            "\u3000ART\u00a0",
            "art/",
            "/",
            "a/b/c",
            "",
            None,
        ),
        *("music", "música/jazz", "o'clock\\${x}=1"),
    ],
    "country": [*["US"] * 5, " us\t", "GB", "GB", "de", "", None],
    "country_displayable_name": ["One", "One", "One", "Another", None],
    "state": [0, 0, 0, 0, 1, 1, 1, 2, 2, 3, -1, None],
    "goal": [
        500.0,
        999.99,
        999.995,
        1000.0,
        5000.0,
        5000.0,
        25000.0,
        100000.0,
        3.0,
        0.0,
        -5.0,
        1e9,
        NAN,
        INF,
        None,
    ],
    "pledged": [
        0.0,
        1.005,
        300.0,
        1000.0,
        5000.0,
        7321.55,
        250000.0,
        -1.0,
        NAN,
        INF,
        None,
    ],
    "usd_pledged": [
        0.0,
        0.0,
        -0.0,
        0.004,
        1.005,
        2.675,
        310.4449,
        5000.0,
        5000.0,
        91234.565,
        -3.335,
        NAN,
        -INF,
        None,
    ],
    "converted_pledged_amount": [0, 17, 5000, None],
    "currency": ["USD", "USD", "JPY", "usd", None],
    "backers_count": [0, 1, 3, 3, 40, 41, 977, -2, None],
    "staff_pick": [True, False, False, None],
    "fx_rate": [1.0, 1.0, 1.0, 1.0, 1.25, 0.0075005, 0.0, -1.0, NAN, INF, None],
    "ratio": [0.0, -0.0, 0.5, INF, NAN, None],
}
_LAUNCH_DAYS = [
    date(year, month, day)
    for year in (2019, 2020, 2021)
    for month, day in ((2, 14), (2, 28), (3, 15))
]
_BAD_EPOCHS = [None, 0, -1, 1_600_000_000_000, 2**63 - 1, -(2**63), 9_223_372_037]


def make_edge_case_tables(size: int = 600, seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates, extreme values and key skew (one id has a third of the rows)."""
    rng = random.Random(seed)

    def make_random_campaign() -> dict:
        id = 7 if rng.random() < 1 / 3 else rng.choice([None, None, *range(size // 2)])
        values = {
            name: rng.choice(choices) for name, choices in _EDGE_CASE_VALUES.items()
        }
        days = rng.choice([30, 30, 30, 14, 1, 7, 8, 60, 61, 120, 121, 0, -3])
        row = campaign(id, rng.choice(_LAUNCH_DAYS), days, **values)
        for name in ("launched_at", "deadline", "created_at"):
            shifted_epoch = row[name] + rng.choice([0, 0, 1, SECONDS_PER_DAY - 1])
            row[name] = (
                rng.choice(_BAD_EPOCHS) if rng.random() < 0.04 else shifted_epoch
            )
        return row | ({"launched_date": None} if rng.random() < 0.05 else {})

    def apply_schema_drift(row: dict) -> dict:
        fractions = [0.0, 0.0, 0.5]
        double_values = {
            name: NAN if row[name] is None else row[name] + rng.choice(fractions)
            for name in _DRIFTED_DOUBLE_COLUMNS
        }
        return (
            row
            | double_values
            | {"goal": rng.choice([0, 1000, None]), "has_video": True}
        )

    def make_random_update(update_id: int) -> dict:
        hour = rng.randrange(-40, 80) * 6
        late_hours = rng.choice([0, 0, 0, 1, 24, 25, 72, 73, 400])
        return (
            update(update_id, hour=hour, late_hours=late_hours) | make_random_campaign()
        )

    def assign_shards(rows: Iterable[dict], shards: list[int]) -> list[dict]:
        return [
            row | {"shard_no": rng.choice(shards), "row_no": 3 * index}
            for index, row in enumerate(rows)
        ]

    raw_rows = [make_random_campaign() for _ in range(size)]
    updates = [
        make_random_update(update_id)
        for update_id in rng.sample(range(10 * size), size)
    ]
    return {
        "raw_campaigns": raw_rows + rng.sample(raw_rows, size // 10),
        "campaign_updates": updates + rng.sample(updates, size // 10),
        "campaign_shards": assign_shards(
            (make_random_campaign() for _ in range(size)), [1, 2, 4, 9]
        ),
        "drifted_shards": assign_shards(
            (apply_schema_drift(make_random_campaign()) for _ in range(size // 2)),
            [2, 5],
        ),
        "shard_list": [
            {"shard_no": shard_no, "file_name": f"dump-{shard_no}.parquet"}
            for shard_no in range(1, 7)
        ],
    }
