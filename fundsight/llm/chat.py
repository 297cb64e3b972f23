"""Format conversations for fine-tuning, with a loss mask, so that the text parses back to the original turns."""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundsight.functions.columns import to_aliased_columns
from fundsight.llm.chat_grammar import ChatTemplate
from fundsight.llm.frames import (
    BLOCK_BYTES,
    with_arrow_columns,
    split_batches,
    map_batches,
)
from fundsight.operators.joins import Lookup

SECTION_TURNS = 1024
PART_CHARS = 1_000_000

_ROWS_PER_BATCH = 4096
_PART_SCHEMA = "part int, formatted string, loss_spans array<struct<start: int, end: int>>, n_escaped int, is_whole boolean"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_escaped long"


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add a ``rendered`` column built from each row's role and text, verified to parse back to exactly that turn.

    Also adds content_start and content_end (the code point offsets of the escaped text) and escape_rounds.
    A null role or text is treated as an empty string.
    """

    def render_batch(texts: pa.Array, roles: pa.Array) -> list[list]:
        pairs = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        rendered, parsed, rounds = zip(
            *(template.render(role or "", text or "") for role, text in pairs),
            strict=True,
        )
        return [
            rendered,
            [turn.start for turn in parsed],
            [turn.end for turn in parsed],
            rounds,
        ]

    schema = "rendered string, content_start int, content_end int, escape_rounds int"
    return with_arrow_columns(turns, ["text", "role"], schema, render_batch)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Combine (conv_id, turn, role, text) rows into ``formatted`` text, usually one row per conversation.

    ``loss_spans`` holds the code point ranges of the text from ``loss_roles``, and ``n_escaped`` counts the turns that
    needed escaping. A long conversation is split across rows; concatenate them by ``section`` and ``part`` to get the
    full text. A section covers ``section_turns`` turn numbers and is assembled independently, and a part holds
    complete turns up to ``part_chars``, so no task or row ever has to hold an entire conversation.
    ``is_whole`` is true when the conversation has only one output row.

    Turns are ordered by turn (nulls last), then by role and text. Duplicate rows are kept, and rows with a null
    conv_id form one conversation. Other columns are dropped.
    """
    section = F.when(F.col("turn").isNull(), 2**63 - 1).otherwise(
        F.expr(f"greatest(turn, 0) div {section_turns}")
    )
    turns = turns.select("conv_id", section.alias("section"), "turn", "role", "text")
    section_bounds = turns.groupBy("conv_id").agg(
        *to_aliased_columns(first_section="min(section)", last_section="max(section)")
    )
    # The original text is the sort tiebreaker. Only shuffle it if escaping changed it; otherwise read it from rendered.
    rendered = render_turns(turns, template).withColumn(
        "text", F.expr("IF(escape_rounds > 0, text, NULL)")
    )
    rendered = Lookup(section_bounds.where("last_section > 0"), ["conv_id"]).join_to(
        rendered, "left"
    )
    original_text = F.expr(
        "nvl(text, substring(rendered, content_start + 1, content_end - content_start))"
    )
    sort_cols = [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), original_text]
    assemble = partial(
        _assemble_parts,
        begin=template.begin,
        loss_roles=frozenset(loss_roles),
        part_chars=part_chars,
    )
    keys = ["conv_id", "section"]
    return _flat_map_groups(
        _repartition_and_sort(rendered, keys, sort_cols),
        keys,
        "rendered",
        assemble,
        _PART_SCHEMA,
    )


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts and return one row of counts and SHA-256 digests per conversation.

    turns_sha256 hashes each turn's role and text, each followed by a line feed; loss_sha256 hashes the unescaped text
    in the loss spans. Single-row conversations are processed without a shuffle. SHA-256 is sequential, so the parts of
    a multi-row conversation are streamed through one task, using Spark's sort, which can spill to disk.
    """
    sorted_parts = _repartition_and_sort(
        parts.where("NOT is_whole"), ["conv_id"], ["section", "part"]
    )

    def compute_digests(df: DataFrame) -> DataFrame:
        return _flat_map_groups(
            df,
            ["conv_id"],
            "formatted",
            partial(_digest_conversation, template=template),
            _DIGEST_SCHEMA,
        )

    return compute_digests(parts.where("is_whole")).union(compute_digests(sorted_parts))


def _repartition_and_sort(df: DataFrame, keys: list[str], sort_cols: list) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)


def _flat_map_groups(
    df: DataFrame,
    keys: list[str],
    text_column: str,
    func: Callable[..., Iterator[tuple]],
    value_schema: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal keys through ``func``, which yields ``value_schema`` rows."""
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(value_schema)])
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for block in split_batches(batches, text_column)
            for row in block.to_pylist()
        )
        buffer, buffered_chars = [], 0
        for key, group in groupby(records, lambda row: [row[name] for name in keys]):
            for values in func(group):
                buffer.append((*key, *values))
                buffered_chars += sum(
                    len(value) for value in values if isinstance(value, str)
                )
                if buffered_chars >= BLOCK_BYTES or len(buffer) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_batches(df, process_partition, schema)


def _assemble_parts(
    turns: Iterable[dict], begin: str, loss_roles: frozenset[str], part_chars: int
) -> Iterator[tuple]:
    part_idx = 0
    texts = []
    length = 0
    spans = []
    n_escaped = 0
    for turn_idx, turn in enumerate(turns):
        if not turn_idx and turn["section"] == (turn["first_section"] or 0):
            texts, length = [begin], len(begin)
        if turn_idx and length + len(turn["rendered"]) > part_chars:
            yield part_idx, "".join(texts), spans, n_escaped, False
            part_idx = part_idx + 1
            texts = []
            length = 0
            spans = []
            n_escaped = 0
        if turn["role"] in loss_roles:
            spans.append((length + turn["content_start"], length + turn["content_end"]))
        texts.append(turn["rendered"])
        length += len(turn["rendered"])
        n_escaped += turn["escape_rounds"] > 0
    yield part_idx, "".join(texts), spans, n_escaped, not part_idx and turn[
        "first_section"
    ] == turn["last_section"]


def _digest_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> Iterator[tuple]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_escaped = 0
    for part in parts:
        for turn in template.parse(part["formatted"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["formatted"])
        n_escaped += part["n_escaped"]
    yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_escaped
