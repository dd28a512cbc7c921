"""Turn conversations into training examples, one for each assistant reply.

An example holds all turns before the reply as context and trains on that reply
alone. Turns are marked with control strings; the same strings inside a text get
a backslash, one more than they had, so the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without the opening of a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One example per assistant reply: ``example`` (position of the reply), ``text``, ``loss_start``, ``loss_end``.

    The loss covers the code points of the reply's own text, end exclusive. A
    conversation whose last turn is no reply ends with one more row, whose loss
    is empty, so that no turn is lost; ``last`` marks each conversation's last
    row. Turns are ordered by number, ties by role and text; repeated rows stay.
    Null roles and texts count as empty, and turns without a conversation id
    form one conversation.
    """
    said = F.coalesce(F.col(role), F.lit(""))
    head = F.concat(F.lit(START), F.url_encode(said), F.lit("\n"))
    marked = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(F.col(turn).alias("turn"), said.alias("role"), F.length(head).alias("head"),
                 F.concat(head, escape(F.coalesce(F.col(text), F.lit(""))), F.lit(END)).alias("piece")).alias("marked"))
    whole = marked.groupBy("conversation").agg(F.array_sort(F.collect_list("marked")).alias("turns"))
    upto = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == F.size("turns")))
    cut = whole.select("conversation", "turns", F.explode(upto).alias("example"))
    reply = F.get("turns", F.col("example") - 1)
    joined = cut.select(
        "conversation", "example", F.array_join(F.slice("turns.piece", F.lit(1), F.col("example")), "").alias("text"),
        (F.col("example") == F.size("turns")).alias("last"), (reply["role"] == "assistant").alias("trained"),
        (F.length(reply["piece"]) - reply["head"]).alias("tail"))
    length = F.length("text")
    return joined.select(
        F.col("conversation").alias(conversation), "example", "text", "last",
        F.when(F.col("trained"), length - F.col("tail")).otherwise(length).alias("loss_start"),
        F.when(F.col("trained"), length - len(END)).otherwise(length).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of role and text."""
    def turn(part: Column) -> Column:
        at = F.instr(part, "\n")
        return F.struct(F.url_decode(F.substring(part, F.lit(1), at - 1)).alias("role"),
                        unescape(F.substring(part, at + 1, F.length(part) - at - len(END))).alias("text"))

    return F.transform(F.filter(F.split(text, r"<\|im_start\|>"), lambda p: p != ""), turn)


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples hold: turns and trained texts, counted and hashed."""
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select(
        conversation, F.length("text").alias("chars"), F.struct("example", loss.alias("loss")).alias("trained"),
        F.when(F.col("last"), F.col("text")).alias("whole"))
    per = read.groupBy(conversation).agg(
        F.sum("chars").alias("formatted_chars"), F.max("whole").alias("whole"),
        F.array_join(F.array_sort(F.collect_list("trained"))["loss"], "").alias("loss"))
    turns = read_turns(F.col("whole"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return per.select(
        conversation, F.size(turns).cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
