"""Chat conversations as training examples: one for every assistant reply.

Each reply becomes an example of its own, with all turns before it as context, and only the
reply's text is trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make control strings harmless: ``<|`` gets a backslash between its characters, and one more if it has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def expand_replies(conversations: DataFrame) -> DataFrame:
    """Training examples of ``conversations(conv_id, turn, role, text)``: ``conv_id, example, text, loss_start, loss_end``.

    ``text`` holds the turns up to the reply as ``<|im_start|>role``, a newline, the escaped
    text and ``<|im_end|>``; the code points from ``loss_start`` to before ``loss_end`` are the
    reply's text.  Turns behind the last reply come in one more example without a trainable
    part, so that no turn is lost.  Turns are ordered by number, role and text, a null number
    first; repeated rows are turns of their own; null roles and texts are empty.  A
    conversation is put together in one task, as its examples have to be.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|n|>")
    turns = conversations.select("conv_id", F.struct(
        "turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    parts = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(f"{END}\n")))
    ends = F.expr("filter(sequence(1, size(turns)), k -> turns[k - 1].role = 'assistant' or k = size(turns))")
    examples = turns.withColumn("parts", parts).select("conv_id", "turns", "parts", F.posexplode(ends).alias("example", "k"))
    text = F.array_join(F.slice("parts", 1, F.col("k")), "")
    last = F.col("turns")[F.col("k") - 1]
    loss_end = F.length("text") - len(END) - 1
    return examples.select("conv_id", "example", text.alias("text"), last.alias("last")).select(
        "conv_id", "example", "text",
        (loss_end - F.when(F.col("last.role") == "assistant", F.length("last.text")).otherwise(0)).alias("loss_start"),
        loss_end.alias("loss_end"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Read each conversation back from its examples: its turns, its trainable text, and the characters of all examples."""
    loss = unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    read = expand_replies(conversations).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", loss.alias("text")))).alias("losses"))
    turns = F.filter(F.split("whole", r"<\|im_start\|>"), lambda part: part != "")
    turns = F.transform(turns, lambda part: F.regexp_replace(part, r"<\|im_end\|>\n$", "\n"))
    plain = F.expr(r"""transform(turns, part -> concat(
        regexp_replace(regexp_replace(substring_index(part, '\n', 1), '<[|]n[|]>', '\n'), '<(\\\\*)\\\\[|]', '<$1|'),
        regexp_replace(substring(part, locate('\n', part)), '<(\\\\*)\\\\[|]', '<$1|')))""")
    return read.withColumn("turns", turns).withColumn("loss", F.array_join("losses.text", "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
