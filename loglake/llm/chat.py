"""Format conversations as training examples, by prefix-target expansion.

Each assistant turn becomes an example of its own: all turns up to it as text, of which only its reply is trained on.
Turns that follow the last reply form a closing example without a trained part, so that the last example of every
conversation holds all of it.

A turn reads ``<|im_start|>role``, a line end, its text and ``<|im_end|>``, and a line end. Control strings inside a
text lose their meaning: wherever ``<``, any number of backslashes and ``|`` meet, one more backslash is put in, and
taken out again on reading. Line ends in a role become ``<|line|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
TRAINED = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each example: the conversation, ``example`` from 1, ``text``, ``loss_start``, ``loss_length``, ``last``.

    The trained part is given in characters from 0; its length is 0 in a closing example. ``last`` marks the example
    that holds the whole conversation. Turns are ordered by turn, null first, then by role and text; rows that repeat
    a turn are all kept. A null role or text is empty. Rows with a null conversation form one. Other columns are not
    looked at. As an example holds all turns before it, a conversation is put together in one row.
    """
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    whole = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            t["role"].alias("role"),
            F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n")).alias("head"),
            escaped(t["text"]).alias("text"),
        ),
    )
    numbered = whole.select("conversation", parts.alias("parts")).select(
        "conversation", "parts", F.posexplode(F.col("parts.role")).alias("at", "role")
    )
    last = F.col("at") == F.size("parts") - 1
    before = F.array_join(
        F.transform(F.slice("parts", F.lit(1), F.col("at")), lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), ""
    )
    trained = F.col("role") == TRAINED
    ready = numbered.where(trained | last).select(
        "conversation", "at", last.alias("last"), trained.alias("trained"), before.alias("before"), F.get("parts", F.col("at")).alias("own")
    )
    return ready.select(
        F.col("conversation").alias(conversation),
        (F.col("at") + 1).alias("example"),
        F.concat("before", "own.head", "own.text", F.lit(END + "\n")).alias("text"),
        F.length(F.concat("before", "own.head")).alias("loss_start"),
        F.when(F.col("trained"), F.length("own.text")).otherwise(0).alias("loss_length"),
        "last",
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text: an array of role and text."""
    turns = F.split(text, END.replace("|", r"\|") + "\n")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(
            unescaped(F.replace(F.substring(head, len(START) + 1, 2**31 - 1), F.lit(LINE), F.lit("\n"))).alias("role"),
            unescaped(F.substr(part, F.length(head) + 2)).alias("text"),
        )

    return F.transform(turns, turn)


def trained_text(example: DataFrame) -> Column:
    """The trained part of an example, as it was said."""
    return unescaped(F.substr(example["text"], example["loss_start"] + 1, example["loss_length"]))


def example_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation, all read back from its examples: ``n_turns`` and ``turns_sha256`` of its turns (role,
    line end, text, line end), ``loss_chars`` and ``loss_sha256`` of its trained texts in order, and ``formatted_chars``."""
    read = examples.select(
        conversation,
        "example",
        F.length("text").cast("bigint").alias("chars"),
        trained_text(examples).alias("trained"),
        F.when(F.col("last"), read_turns(F.col("text"))).alias("turns"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digested = read.select(conversation, "example", "chars", "trained", F.size("turns").alias("size"), F.sha2(said, 256).alias("digest"))
    trained = F.array_join(F.transform(F.sort_array("trained"), lambda e: e["trained"]), "")
    return (
        digested.groupBy(conversation)
        .agg(
            F.max("size").cast("bigint").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            F.collect_list(F.struct("example", "trained")).alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            conversation, "n_turns", "turns_sha256", F.length(trained).cast("bigint").alias("loss_chars"),
            F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars",
        )
    )
