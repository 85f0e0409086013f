"""Chat formatting: conversations as single training texts with a loss mask, in Spark expressions only.

A conversation's turns are collected, sorted and cut where the role changes; the texts of one run of turns
are joined into one message:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Texts may contain the control strings themselves.  Inside a text every ``<|`` becomes ``<\\|`` (and ``<\\|``
becomes ``<\\\\|``, and so on), so no text can end its message or start another, and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles end at a line break, so one inside a role is written ``<n``."""
    return F.replace(F.regexp_replace(escape(role), r"<(\\*)n", r"<\\$1n"), F.lit("\n"), F.lit("<n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(F.replace(role, F.lit("<n"), F.lit("\n")), r"<\\(\\*)n", r"<$1n"))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", loss_role: str = LOSS_ROLE) -> DataFrame:
    """``(conv_col, segments, formatted)`` with one row per conversation.

    ``segments`` are ``(text, loss)`` parts in order; ``formatted`` is their concatenation, and the loss mask
    covers the parts with ``loss`` true: the texts of ``loss_role``, without any markup.  Turns are ordered by
    turn, then role, then text, nulls first.  Null roles and texts count as empty, repeated rows as further
    turns, and a null conversation id as a conversation of its own.  Other columns are not read.  An empty
    table gives an empty result.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                   F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chats = (turns.select(F.col(conv_col).alias("conv"), row.alias("row")).groupBy("conv")
             .agg(F.sort_array(F.collect_list("row")).alias("rows")))
    # First positions of the runs of turns with the same role, and the position behind the last turn.
    changes = F.filter(F.sequence(F.lit(1), F.size("rows")),
                       lambda i: (i == 1) | (F.get("rows", i - 1)["role"] != F.get("rows", i - 2)["role"]))
    chats = chats.withColumn("starts", F.concat(changes, F.array(F.size("rows") + 1)))
    runs = F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1),
                       lambda start, k: F.slice("rows", start, F.get("starts", k + 1) - start))
    segments = F.flatten(F.transform(runs, lambda run: _message(run, loss_role)))
    chats = chats.select(F.col("conv").alias(conv_col), segments.alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def _message(run: Column, loss_role: str) -> Column:
    """The segments of one message made of the turns of ``run``."""
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    texts = F.flatten(F.transform(run, lambda t, k: F.array(
        segment(F.when(k == 0, F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"))).otherwise(BREAK), no),
        segment(escape(t["text"]), t["role"] == loss_role))))
    return F.concat(texts, F.array(segment(F.lit(END), no)))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``."""
    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        texts = F.split(F.substr(message, F.length(role) + 2), r"<\|im_sep\|>")
        return F.transform(texts, lambda text: F.struct(
            unescape_role(F.substr(role, F.lit(len(START) + 1))).alias("role"), unescape(text).alias("text")))

    messages = F.split(formatted, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the formatted conversations, taken from the output after reading it back."""
    chats = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
