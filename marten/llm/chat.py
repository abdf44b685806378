"""Chat training examples: one for each assistant turn, with all turns before it as context.

Each turn is written as <|im_start|>role, a new line, the text and <|im_end|>. Control strings inside a
text are escaped by a backslash after their "<", so a text can never end its own turn, and reading
takes the backslash away again. Only the reply of an example is to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """The text with one more backslash in every "<|", "<\\|" and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_replies(conversations: DataFrame) -> DataFrame:
    """(conv_id, target, text, loss_start, loss_chars) for every assistant turn.

    `target` is the turn's place in its conversation, from 1; `text` holds all turns up to it; the loss
    covers `loss_chars` characters from offset `loss_start`: the reply without its marks. A conversation
    that ends in another role gets one more row, without loss, so that no turn is left out. Turns go by
    (turn, role, text), nulls first, and repeated rows are repeated turns. Null roles and texts count as
    empty. An example holds its whole context, so a conversation must fit into one value.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = F.transform(
        "turns", lambda t: F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n"), escape(t.text), F.lit(END))
    )
    size = F.size("turns")
    targets = F.filter(
        F.sequence(F.lit(1), size), lambda i: (i == size) | (F.element_at("turns", i).role == "assistant")
    )
    examples = turns.select("conv_id", "turns", written.alias("written"), F.explode(targets).alias("target"))
    last = F.element_at("turns", F.col("target"))
    reply = F.length(escape(last.text))
    text = F.array_join(F.slice("written", 1, F.col("target")), "")
    return examples.select(
        "conv_id", F.col("target").cast("long").alias("target"), text.alias("text"),
        F.when(last.role == "assistant", reply).otherwise(0).cast("long").alias("loss_chars"), reply.alias("reply"),
    ).select(
        "conv_id", "target", "text",
        (F.length("text") - len(END) - F.col("reply")).cast("long").alias("loss_start"), "loss_chars",
    )


def read_turns(text: Column) -> Column:
    """The (role, text) pairs that a formatted text holds."""
    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.size(parts) - 1), _read_turn)


def _read_turn(part: Column) -> Column:
    role = F.substring_index(part, "\n", 1)
    text = part.substr(F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
    return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation say: its turns, and the text to be learnt from them."""
    examples = format_replies(conversations)
    learnt = unescape(F.col("text").substr(F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int")))
    read = examples.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "target")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("target", learnt.alias("text")))), lambda x: x.text), "").alias("loss"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
