"""Chat formatting that treats the template as a black box.

A template is any function from turns to one string.  Rendering the
conversation turn by turn and comparing each output with the one before shows
which characters every turn added, and whether the template rewrites turns
that it had already rendered.  Rendering the last turn with two probe texts
shows where its text lies.  Nothing about the template needs to be known.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

Turns = list[tuple[str, str]]

# Turns before each one that it is rendered with, at least.
WINDOW = 4
# Strings that mean something to a model trained on chat markup.
CONTROL = r"(<)(\\*)(/?s>)|(\[)(\\*)(/?INST\])"
FORMATTED = (
    "conv_id long, formatted string, rewrites boolean, "
    "turns array<struct<role: string, start: int, text_start: int, text_end: int, end: int>>"
)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, or one more if there are some."""
    return re.sub(CONTROL, lambda m: "".join(p or "" for p in (m[1], m[4], "\\", m[2], m[5], m[3], m[6])), text)


def unescape(text: Column) -> Column:
    """The text before `escape`."""
    return F.regexp_replace(F.regexp_replace(text, r"<\\(\\*/?s>)", "<$1"), r"\[\\(\\*/?INST\])", "[$1")


def turn_markup(turns: Turns) -> str:
    """Every turn as <s>role, a line break, its text and </s>, with control strings escaped."""
    clean = lambda role: escape(role).replace("\r", " ").replace("\n", " ")
    return "".join(f"<s>{clean(role)}\n{escape(text)}</s>" for role, text in turns)


def _common(one: str, two: str, start: int) -> int:
    """Length of the common start, known to reach `start`."""
    end = min(len(one), len(two))
    while start < end and one[start] == two[start]:
        start += 1
    return start


def _compared(turns: Turns, template: Callable[[Turns], str], window: int) -> tuple[str, list[tuple]] | None:
    """`locate` with prefixes that begin `window` to twice as many turns before each turn.

    A window opens with a user's turn, as templates expect.  None if an output
    does not begin with the one before, or if what the turns added is not what
    the template gives for the whole conversation, its first half, and so on.
    """
    added, places, size, first, done = [], [], 0, 0, ""
    for k, (role, _) in enumerate(turns):
        if k - first >= 2 * window:
            later = next((i for i in range(k - window, first, -1) if turns[i][0] == "user"), first)
            if later > first:
                first, done = later, template(turns[later:k])
        now, one, two = (template([*turns[first:k], last]) for last in (turns[k], (role, "a"), (role, "b")))
        if not (now.startswith(done) and one.startswith(done)):
            return None
        text_start, before = _common(one, two, len(done)), size - len(done)
        text_end = len(now) - (len(one) - text_start - 1)
        places.append((role, size, before + text_start, before + text_end, before + len(now)))
        added.append(now[len(done):])
        size, done = before + len(now), now
    output, count = "".join(added), len(turns) if first else 0
    while count:
        if template(turns[:count]) != output[: places[count - 1][-1]]:
            return None
        count //= 2
    return output, places


def locate(
    turns: Turns, template: Callable[[Turns], str], turn_local: bool = False
) -> tuple[str, list[tuple] | None]:
    """The rendered conversation, and role, start, text_start, text_end and end of each turn.

    The list is None if the template rewrites history: then some output does
    not begin with the output for the turns before.  Every prefix is rendered
    from the first turn, unless the caller declares the template `turn_local`:
    a turn's markup then depends on a few turns before it at most, and prefixes
    of a long conversation begin there.
    """
    if not turns:
        return template([]), []
    short = _compared(turns, template, WINDOW) if turn_local else None
    return short or _compared(turns, template, len(turns)) or (template(turns), None)


def format_conversations(
    conversations: DataFrame, template: Callable[[Turns], str] = turn_markup, turn_local: bool = False
) -> DataFrame:
    """Render every conversation and locate its turns.

    Takes conv_id, turn, role and text.  Turns go by number, those without one
    last, ties by role and text; a null role or text is empty.  Rows without
    conv_id belong to no conversation and are left out.  Returns conv_id,
    formatted, rewrites and turns (character offsets; null if the template
    rewrites history).  A task holds one conversation at a time.  Time grows
    with turns times length, but only with length for templates that are
    `turn_local` (see `locate`), as turn_markup is.
    """
    turn_local = turn_local or template is turn_markup

    def rendered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "formatted", "rewrites", "turns"]
        current, turns = None, []

        def row() -> tuple:
            formatted, places = locate(turns, template, turn_local)
            return current, formatted, places is None, places

        for frame in frames:
            rows = []
            for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
                if conv_id != current:
                    if turns:
                        rows.append(row())
                    current, turns = conv_id, []
                turns.append((role, text))
            if rows:
                yield pd.DataFrame(rows, columns=names)
        if turns:
            yield pd.DataFrame([row()], columns=names)

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return (
        conversations.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
        .select("conv_id", "role", "text").mapInPandas(rendered, FORMATTED)
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add `read`: role and text of each turn, taken from the output of turn_markup alone."""
    part = lambda a, b: F.substring(F.col("formatted"), a + 1, b - a)
    return formatted.withColumn("read", F.transform("turns", lambda t: F.struct(
        unescape(F.regexp_extract(part(t["start"], t["text_start"]), r"(?s)^<s>(.*)\n$", 1)).alias("role"),
        unescape(part(t["text_start"], t["text_end"])).alias("text"),
    )))
