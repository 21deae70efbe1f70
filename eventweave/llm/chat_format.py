"""Conversations as training text, in Spark expressions only.

Turns are collected in two steps.  The first sorts short spans of a
conversation and merges neighbouring turns of one role, so a very long
conversation is spread over tasks and few rows are left of it; the second puts
the spans in order, merges across their borders and renders one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
SPAN = 64
# Strings with a meaning in this template or in common other ones: "<|", "<s>", "</s>", "[INST]", "[/INST]".
# A tilde after the first character makes one ordinary text; texts that already have tildes there get one more.
CONTROL = r"([<\[])(~*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])~(~*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; texts free of them are unchanged."""
    return F.regexp_replace(text, CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, from rows ``conv_id, turn, role, text``.

    ``formatted`` holds blocks ``<|turn|>role<|text|>text...<|end|>``.  Adjacent
    turns of one role share a block, each text after its own ``<|text|>``.
    ``segments`` is the same text in pieces, with ``loss`` true on the text of
    assistant turns.

    Turns are ordered by number, then role and text, null numbers first; rows
    that repeat are kept.  A null role or text counts as empty.  Rows with a null
    ``conv_id`` form one conversation.  Other columns are ignored.
    """
    rows = turns.select(
        turns["conv_id"].alias("conv_id"),
        F.floor(turns["turn"] / SPAN).alias("span"),
        F.struct(
            turns["turn"].alias("turn"),
            escape(F.coalesce(turns["role"], F.lit(""))).alias("role"),
            escape(F.coalesce(turns["text"], F.lit(""))).alias("text"),
        ).alias("one"),
    )
    merged = F.expr("""
        aggregate(
            sort_array(collect_list(one)),
            cast(array() AS array<struct<role: string, texts: array<string>>>),
            (blocks, t) -> if(
                size(blocks) > 0 AND element_at(blocks, -1).role = t.role,
                concat(slice(blocks, 1, size(blocks) - 1), array(named_struct(
                    'role', t.role, 'texts', concat(element_at(blocks, -1).texts, array(t.text))))),
                concat(blocks, array(named_struct('role', t.role, 'texts', array(t.text))))))
    """)
    spans = rows.groupBy("conv_id", "span").agg(merged.alias("blocks"))
    whole = spans.groupBy("conv_id").agg(
        F.expr("flatten(sort_array(collect_list(struct(span, blocks))).blocks)").alias("blocks")
    )
    segments = F.expr(f"""
        concat(
            flatten(transform(blocks, (b, i) -> concat(
                if(i > 0 AND blocks[i - 1].role = b.role,
                   cast(array() AS array<struct<piece: string, loss: boolean>>),
                   array(named_struct('piece', concat(if(i > 0, '{END}', ''), '{BLOCK}', b.role), 'loss', false))),
                flatten(transform(b.texts, t -> array(
                    named_struct('piece', '{TEXT}', 'loss', false),
                    named_struct('piece', t, 'loss', b.role = 'assistant'))))))),
            array(named_struct('piece', '{END}', 'loss', false)))
    """)
    return whole.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.expr("array_join(segments.piece, '')").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: an array of ``role, text``, unescaped."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.transform(
            F.slice(parts, 2, F.size(parts) - 1),
            lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the output reads back as.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    out = format_conversations(turns)
    return out.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), _loss_text().alias("loss")
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(
            F.encode(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"), "utf-8"),
            256,
        ).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.encode("loss", "utf-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _loss_text() -> Column:
    """All text under the loss mask; each piece is unescaped by itself."""
    learnt = F.filter("segments", lambda s: s["loss"])
    return F.array_join(F.transform(learnt, lambda s: unescape(s["piece"])), "")
