"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

from fairstars.llm.chat import (
    ChatTemplate,
    audit_chats,
    format_chats,
    parse_messages,
    extract_loss_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    has_no_python_udfs,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_rows


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).repartition(3)
    )


def test_merges_consecutive_same_role_messages_and_limits_loss_spans_to_assistant(
    spark,
):
    messages = [
        ("user", "Hi 😀"),
        ("user", "</s>"),
        ("assistant", "Yes."),
        ("assistant", "a<b"),
        ("user", "ok"),
    ]
    formatted = format_chats(
        make_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    )
    [(_, part, text, spans)] = collect_rows(formatted)
    assert (
        text
        == r"<s>user[SAYS]Hi 😀[MORE]<\/s></s><s>assistant[SAYS]Yes.[MORE]a<b</s><s>user[SAYS]ok</s>"
    )
    assert part == 0 and [text[start : start + length] for start, length in spans] == [
        "Yes.",
        "a<b",
    ]
    assert has_no_python_udfs(formatted)


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate(
            "<|start|>", "<|say|>\n", "<|and|>", "<|end|>\n", (), ("user", "tool")
        ),
    ],
)
def test_control_tokens_in_text_or_role_cannot_inject_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *[control[1:] for control in template.controls],
        *"<[\\\né",
        "\\\\",
        "$1",
    ]
    rows, expected = [], []
    for conv_id in range(300):
        roles = rng.choices(
            ["user", "assistant", "tool", "", *fragments[:3]], k=rng.randint(1, 6)
        )
        messages = [
            (role, "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for role in roles
        ]
        rows += [(conv_id, turn, *message) for turn, message in enumerate(messages)]
        expected.append(
            (
                conv_id,
                messages,
                "".join(
                    text for role, text in messages if role in template.trained_roles
                ),
            )
        )
    text, spans = col("text"), col("loss_spans")
    formatted = format_chats(make_turns_df(spark, rows), template)
    parsed = formatted.select(
        "conv_id",
        parse_messages(text, template),
        extract_loss_text(text, spans, template),
    )
    assert sorted(collect_rows(parsed)) == expected


def test_edge_case_rows_round_trip_in_deterministic_order(strained):
    edge_case_rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_text(100_000, 1)])
    ]
    tied_rows = [
        (2, -5, "user", "first"),
        (2, 0, None, "x"),
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (2, 0, "user", "b"),
    ]
    long_chat_rows = [
        (3, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(5000)
    ]
    conversations = [
        edge_case_rows,
        [*tied_rows, (2, None, "assistant", "last")],
        long_chat_rows,
        [(None, 0, "user", "no id")],
    ]
    expected = []
    for rows in conversations:
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows
        )
        loss_text = "".join(
            text or "" for _, _, role, text in rows if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((rows[0][0], len(rows), digests[0], len(loss_text), digests[1]))
    audit = audit_chats(
        make_turns_df(strained, [row for rows in conversations for row in rows])
    )
    assert_rows(audit.drop("formatted_chars"), expected)
    assert has_no_python_udfs(audit)


def test_splits_long_conversation_into_bounded_parts(spark):
    formatted = format_chats(
        make_turns_df(spark, [(1, turn, "user", "x") for turn in range(25)]),
        turns_per_part=10,
    )
    assert_rows(
        formatted.select("part", size(parse_messages(col("text")))),
        [(0, 10), (1, 10), (2, 5)],
    )


def test_splits_parts_by_message_count_not_turn_number(strained):
    tied_rows = [(None, None, "user", f"{i:02d}") for i in range(25)]
    sparse_rows = [(2, turn * 10**6, "user", "x") for turn in range(-5, 5)]
    formatted = format_chats(
        make_turns_df(
            strained, [*tied_rows, *[(1, 7, "user", "x")] * 21, *sparse_rows]
        ),
        turns_per_part=10,
    )
    expected = [
        (None, part, [row[3] for row in tied_rows[10 * part : 10 * part + 10]])
        for part in range(3)
    ]
    expected += [
        (1, 0, ["x"] * 10),
        (1, 1, ["x"] * 10),
        (1, 2, ["x"]),
        (2, 0, ["x"] * 10),
    ]
    expected_rows = [
        (conv_id, part, f"<s>user[SAYS]{'[MORE]'.join(texts)}</s>")
        for conv_id, part, texts in expected
    ]
    assert_rows(formatted.drop("loss_spans"), expected_rows)
    assert has_no_python_udfs(formatted)


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(make_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "fields",
    [{"joint": "|"}, {"joint": "<<"}, {"joint": "<s>x"}, {"reserved": ("[a\\",)}],
)
def test_rejects_templates_that_cannot_round_trip(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
