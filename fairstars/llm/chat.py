"""Format conversations as training text with a loss mask and parse them back, using only Spark expressions.

With the default template, two user messages and the assistant's reply become::

    <s>user[SAYS]Hello.[MORE]Anyone there?</s><s>assistant[SAYS]Yes.</s>

A special token inside a message is escaped with a backslash after its first character, as in ``<\\/s>``, even if it
already has backslashes there. This prevents turn injection, leaves all other text unchanged and is fully reversible.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    isnotnull,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from fairstars.llm.support.expressions import bind, sanitize_text
from fairstars.llm.support.steps import materialize
from fairstars.operators.ordering import with_exclusive_prefix_sums
from fairstars.operators.skew import join_summary

MAX_TURN = 2**63 - 1
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, the model's other special tokens, and the roles included in the loss mask."""

    turn_start: str = "<s>"
    role_end: str = "[SAYS]"
    joint: str = "[MORE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        tokens = self.controls
        first_chars = {token[:1] for token in tokens}
        remaining_chars = "".join(token[1:] for token in tokens)
        if (
            min(map(len, tokens)) < 2
            or "\\" in "".join(tokens)
            or first_chars & set(remaining_chars)
        ):
            raise ValueError(
                "control strings must not hold a backslash, or any first character a second time"
            )
        if sum(token.startswith(prefix) for token in tokens for prefix in tokens) > len(
            tokens
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.joint, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"{re.escape(token[0])}(?=\\++{re.escape(token[1:])})"
            for token in self.controls
        )
        return when(
            text.contains("\\"), regexp_replace(text, rf"({pattern})\\", "$1")
        ).otherwise(text)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as rows of ``conv_id, part, text, loss_spans``.

    ``loss_spans`` gives the zero-based ``start`` and the ``length``, in code points, of each message of a trained role.
    Conversations are split into self-contained chunks (``part``) of up to ``turns_per_part`` messages, regardless of
    how turns are numbered. A very long conversation spans many rows and tasks, while a short one has only part 0.

    A null text or role is treated as empty, null turns sort last, and null is a valid ``conv_id``. Ties on turn are
    broken by role and text, and duplicate rows are kept as separate messages. Empty input produces empty output.
    """
    return _format(
        reduce(DataFrame.union, _split_conversations(turns, turns_per_part)), template
    )


def parse_messages(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each message, reversing the merging and escaping."""

    def parse_group(header_and_body: Column) -> Column:
        role = template.unescape(
            substr(header_and_body[0], lit(len(template.turn_start) + 1))
        )
        texts = split(header_and_body[1], re.escape(template.joint))
        return transform(
            texts,
            lambda escaped_text: struct(
                role.alias("role"), template.unescape(escaped_text).alias("text")
            ),
        )

    groups = array_remove(split(text, re.escape(template.turn_end)), "")
    return flatten(
        transform(
            groups,
            lambda group: bind(split(group, re.escape(template.role_end)), parse_group),
        )
    )


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    span_texts = transform(
        loss_spans, lambda span: substring(text, span["start"] + 1, span["length"])
    )
    return array_join(transform(span_texts, template.unescape), "")


def audit_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Round-trip conversations through the template and return sizes and digests for comparison with the source.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, newline, text and newline for each turn), the
    ``loss_chars`` and ``loss_sha256`` of the text covered by the loss mask, and ``formatted_chars``. Digests cannot be
    computed per chunk, so unlike ``format_chats``, the final step requires each conversation to fit in a single task.
    """
    audits = [
        _audit(_format(chunks, template), template)
        for chunks in _split_conversations(turns, TURNS_PER_PART)
    ]
    return reduce(DataFrame.union, audits)


def _split_conversations(turns: DataFrame, turns_per_part: int) -> list[DataFrame]:
    """Collect the sorted ``messages`` for each ``conv_id`` and ``part``.

    Returns a DataFrame of single-chunk conversations and, if there are any, a second one of multi-chunk conversations.
    Only the latter require a distributed sort to number their messages.
    """
    if turns_per_part < 1:
        raise ValueError(f"a part needs at least 1 turn, got {turns_per_part}")
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    turn = coalesce(col("turn").cast("long"), lit(MAX_TURN))
    message = struct(turn.alias("turn"), sanitize_text("role"), sanitize_text()).alias(
        "message"
    )
    sorted_messages = sort_array(collect_list("message")).alias("messages")

    def aggregate_single_chunk(messages: DataFrame) -> DataFrame:
        return messages.groupBy("conv_id").agg(
            lit(0).cast("long").alias("part"), sorted_messages
        )

    turn_counts = turns.groupBy(conversation_key).agg(count("*").alias("n_turns"))
    long_conversations = materialize(
        turn_counts.filter(col("n_turns") > turns_per_part)
    )
    if long_conversations.isEmpty():
        return [aggregate_single_chunk(turns.select("conv_id", message))]
    # Use the source partition id as a tiebreaker so the sort can distribute identical rows across partitions.
    messages = turns.select(
        "conv_id", conversation_key, message, spark_partition_id().alias("origin")
    )
    joined = join_summary(
        messages, long_conversations, ["conversation"], "n_turns", "left"
    )
    is_long = isnotnull("n_turns")
    numbered = with_exclusive_prefix_sums(
        joined.filter(is_long),
        ["conversation"],
        ["message", "origin"],
        {"place": lit(1)},
    )
    chunk_id = floor(col("place") / turns_per_part).alias("part")
    return [
        aggregate_single_chunk(joined.filter(~is_long)),
        numbered.groupBy("conv_id", chunk_id).agg(sorted_messages),
    ]


def _format(chunks: DataFrame, template: ChatTemplate) -> DataFrame:
    chunks = chunks.withColumn(
        "pieces", _apply_template(_merge_adjacent_messages(col("messages")), template)
    )
    text = array_join(
        transform(
            "pieces",
            lambda segment: concat(segment["lead"], segment["text"], segment["trail"]),
        ),
        "",
    )
    return chunks.select(
        "conv_id",
        "part",
        text.alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def _audit(chunks: DataFrame, template: ChatTemplate) -> DataFrame:
    messages = parse_messages(col("text"), template)
    lines = transform(
        messages,
        lambda message: concat_ws("\n", message["role"], message["text"], lit("")),
    )
    loss_text = extract_loss_text(col("text"), col("loss_spans"), template)
    conversations = chunks.groupBy("conv_id").agg(
        sort_array(
            collect_list(
                struct("part", lines.alias("lines"), loss_text.alias("trained"))
            )
        ).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    all_lines = flatten("parts.lines")
    all_loss_text = array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _merge_adjacent_messages(messages: Column) -> Column:
    """Group consecutive messages with the same role into structs of ``role`` and ``texts``."""

    def append_message(groups: Column, message: Column) -> Column:
        last_group = try_element_at(groups, lit(-1))
        is_same_role = last_group["role"] == message["role"]
        new_texts = array(message["text"])
        texts = when(is_same_role, concat(last_group["texts"], new_texts)).otherwise(
            new_texts
        )
        previous_groups = when(
            is_same_role, F.slice(groups, 1, size(groups) - 1)
        ).otherwise(groups)
        return concat(
            previous_groups,
            array(struct(message["role"].alias("role"), texts.alias("texts"))),
        )

    return aggregate(
        messages,
        array().cast("array<struct<role string, texts array<string>>>"),
        append_message,
    )


def _apply_template(groups: Column, template: ChatTemplate) -> Column:
    """Build one segment per message: escaped ``text``, ``lead`` and ``trail`` delimiters, and a ``trained`` flag."""

    def build_segments(group: Column) -> Column:
        header = concat(
            lit(template.turn_start),
            template.escape(group["role"]),
            lit(template.role_end),
        )
        return transform(
            group["texts"],
            lambda text, index: struct(
                when(index == 0, header).otherwise(template.joint).alias("lead"),
                template.escape(text).alias("text"),
                when(index == size(group["texts"]) - 1, template.turn_end)
                .otherwise("")
                .alias("trail"),
                group["role"].isin(*template.trained_roles).alias("trained"),
            ),
        )

    return flatten(transform(groups, build_segments))


def _loss_spans(segments: Column) -> Column:
    def make_accumulator(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["offset"] + F.length(segment["lead"])
        length = F.length(segment["text"])
        extended_spans = concat(
            acc["spans"], array(struct(start.alias("start"), length.alias("length")))
        )
        spans = when(segment["trained"], extended_spans).otherwise(acc["spans"])
        return make_accumulator(start + length + F.length(segment["trail"]), spans)

    return aggregate(
        segments,
        make_accumulator(lit(0), array().cast("array<struct<start int, length int>>")),
        add_segment,
    )["spans"]
