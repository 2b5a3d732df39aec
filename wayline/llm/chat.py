"""Chat formatting: one training text per conversation, with a loss mask.

A compiled template renders the turns of a conversation in order and marks the
characters that the assistant wrote.  Control strings inside roles and texts are escaped,
so nobody can forge a turn, and ``read_turns`` gets every turn back unchanged.

Rows of one conversation are ordered by turn, null turns first; rows with equal turns by
role and text.  Null roles and texts count as empty.  A conversation is one training
text, so its rows meet in one task, which holds one conversation at a time.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.templates import compile_template
from wayline.llm.texts import map_rows, type_of

TURN, END = "<|turn|>", "<|end|>\n"
TURNS_TEMPLATE = (
    "{% for turn in turns %}" + TURN + "{{ turn.role | escape_line }}\n"
    "{% if turn.role == 'assistant' %}"
    "{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}" + END + "{% endfor %}")

# Escapes of the characters and control strings that a text may not hold as they are.
ESCAPES = {"\\": "\\\\", "<|": "\\l", "\n": "\\n"}
PLAIN = {escaped: plain for plain, escaped in ESCAPES.items()}


def escape(text: str) -> str:
    return re.sub(r"\\|<\|", lambda found: ESCAPES[found[0]], text)


def escape_line(text: str) -> str:
    return escape(text).replace("\n", ESCAPES["\n"])


def unescape(text: str) -> str:
    return re.sub(r"\\[\\ln]", lambda found: PLAIN[found[0]], text)


FILTERS = {"escape": escape, "escape_line": escape_line, "trim": str.strip}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text rendered with ``TURNS_TEMPLATE``."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        role, _, text = part.removesuffix(END).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def format_conversations(
    rows: DataFrame,
    template: str = TURNS_TEMPLATE,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``conv_id, formatted, loss_starts, loss_ends``: the rendered conversation and the
    character ranges (end exclusive) that count for the loss."""
    rows = rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                       F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    compile_template(template, FILTERS)  # a faulty template fails here, not in a task

    def render(source):
        draw = compile_template(template, FILTERS)
        for conv_id, turns in groupby(source, lambda row: row[0]):
            text, marks = draw({"turns": [
                {"role": role or "", "text": text or ""} for _, _, role, text in turns]})
            yield conv_id, text, [a for a, _ in marks], [b for _, b in marks]

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_rows(ordered, render, f"conv_id {type_of(rows, 'conv_id')}, formatted string, "
                                     "loss_starts array<int>, loss_ends array<int>", batch_rows=100)


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and check them by what can be read back from the output:
    turns, and the text under the loss mask, as counts and digests."""
    formatted = format_conversations(conversations)

    def read(source):
        for conv_id, text, starts, ends in source:
            turns = read_turns(text)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            learned = "".join(unescape(text[a:b]) for a, b in zip(starts, ends, strict=True))
            yield (conv_id, len(turns), digest(said), len(learned), digest(learned), len(text))

    return map_rows(formatted, read, f"conv_id {type_of(formatted, 'conv_id')}, n_turns long, "
                    "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
