from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsight.llm.chat import digest_conversations, format_conversations, render_turns
from fundsight.llm.chat_grammar import ChatTemplate, GrammarError
from fundsight.sources.dataset import read_table
from fundsight.sources.literals import literal_table
from tests.llm.corpus import assert_rows, assert_preserves_other_columns, read, sha256

# All chat turns in this file are synthetic test data.
TEMPLATE = ChatTemplate()
NAMED_ROLES_TEMPLATE = ChatTemplate(
    {}, "<|begin|>", ("<|header|>", "<|end_header|>"), "<|end|>"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

_FRAGMENTS = [
    *TEMPLATE.control_strings,
    *NAMED_ROLES_TEMPLATE.control_strings,
    *"\\ < [ s> /s> INST] <SYS>> a".split(),
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(_FRAGMENTS), max_size=8).map("".join)


def brute_force_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] is None, r[2], r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    return digests


@pytest.mark.parametrize("limits", [{}, {"section_turns": 3, "part_chars": 30}])
def test_formatted_conversations_round_trip(spark, any_corpus, limits):
    parts = format_conversations(
        read_table(spark, any_corpus, "conversations"), **limits
    )
    expected = brute_force_digests(
        read(any_corpus, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_rows(
        digest_conversations(parts).drop("formatted_chars", "n_escaped"), expected
    )


@pytest.mark.parametrize("template", [TEMPLATE, NAMED_ROLES_TEMPLATE])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_render_and_parse_round_trip_arbitrary_turns(template, turns):
    rendered = template.begin + "".join(
        template.render(role, text)[0] for role, text in turns
    )
    parsed = list(template.parse(rendered))
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert not any(
        marker in rendered[turn.start : turn.end]
        for turn in parsed
        for marker in template.control_strings
    )


@pytest.mark.parametrize(
    ("text", "content", "rounds"),
    [
        ("a \\ b", "a \\ b", 0),
        ("a </s>", "a <\\/s>", 1),
        ("</s> <\\/s>", "<\\/s> <\\\\/s>", 2),
    ],
)
def test_only_conflicting_content_is_escaped(text, content, rounds):
    rendered, _, actual_rounds = TEMPLATE.render("user", text)
    assert (rendered, actual_rounds) == (f"[INST]{content}[/INST]", rounds)


@pytest.mark.parametrize(
    "rendered", ["text", "[INST]open", "[INST]a</s>", "[/INST]", "[ROLE]a</s>"]
)
def test_parser_rejects_malformed_input(rendered):
    with pytest.raises(GrammarError):
        list(TEMPLATE.parse(rendered))


def test_loss_mask_covers_only_replies_and_long_conversations_are_split(spark):
    turns = literal_table(
        spark, [(1, 6, "assistant", "é</s>"), (1, 5, "user", "😀")], TURNS_SCHEMA
    )
    (unsplit,) = format_conversations(turns).collect()
    assert unsplit.formatted == "<s>[INST]😀[/INST][REPLY]é<\\/s></s>"
    assert [unsplit.formatted[start:end] for start, end in unsplit.loss_spans] == [
        "é<\\/s>"
    ]
    for limits, expected_part_keys in (
        ({"part_chars": 1}, [(0, 0), (0, 1)]),
        ({"section_turns": 2}, [(2, 0), (3, 0)]),
    ):
        parts = sorted(format_conversations(turns, **limits).collect())
        assert [(row.section, row.part) for row in parts] == expected_part_keys
        assert "".join(row.formatted for row in parts) == unsplit.formatted
        assert unsplit.is_whole and not any(row.is_whole for row in parts)


def test_tied_turns_are_ordered_by_unescaped_text(spark):
    rows = [(1, 0, "user", "[J"), (1, 0, "user", "[INST]"), (1, 0, "user", None)]
    digests = digest_conversations(
        format_conversations(literal_table(spark, rows, TURNS_SCHEMA))
    )
    assert_rows(digests.drop("formatted_chars", "n_escaped"), brute_force_digests(rows))


def test_parts_round_trip_through_parquet_in_any_order(spark, tmp_path):
    rows = [
        (conv_id, turn, "assistant", f"{conv_id} {turn}")
        for conv_id in range(1, 9)
        for turn in range(conv_id)
    ]
    parts = format_conversations(
        literal_table(spark, rows, TURNS_SCHEMA), section_turns=3
    )
    parts.repartition(5).write.parquet(str(tmp_path / "parts"))
    digests = digest_conversations(spark.read.parquet(str(tmp_path / "parts")))
    assert_rows(digests.drop("formatted_chars", "n_escaped"), brute_force_digests(rows))


def test_preserves_other_columns(spark):
    turns = literal_table(spark, [(1, 0, "user", "a")], TURNS_SCHEMA)
    assert_preserves_other_columns(render_turns, turns)
    assert (
        format_conversations(turns.selectExpr("*", "1 AS part", "2 AS rendered"))
        .first()
        .part
        == 0
    )
