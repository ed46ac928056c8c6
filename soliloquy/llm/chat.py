"""Chat formatting: a state machine over roles, text segments and a loss mask.

A template says how each role's turns open and close, which role may follow which, and whose
text is learned.  Control strings inside texts are escaped reversibly, so a text can never end
its own turn.  Everything is DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``turns``: role -> (opening, closing).  ``follows``: state -> roles that may come next; the
    state is the last role, "" at first.  A conversation may end after a role in ``ends``.  Any
    other role is written out between ``named`` and closed by its last string."""

    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"),
    })
    named: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    ends: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        return sorted({*self.named, *(mark for pair in self.turns.values() for mark in pair)})


LLAMA_STYLE = Template()


def escape(text: Column, template: Template) -> Column:
    """Double backslashes, then put one after the first character of each control string."""
    starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({starts})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _valid(roles: Column, template: Template) -> Column:
    """Run the state machine; "!" is the state that no turn leaves."""
    def step(state: Column, role: Column) -> Column:
        allowed = None
        for last, following in template.follows.items():
            here = (state == last) & role.isin(*following)
            allowed = here if allowed is None else allowed | here
        return F.when(allowed, role).otherwise(F.lit("!"))

    return F.aggregate(roles, F.lit(""), step).isin(*template.ends)


def _segments(turn: Column, template: Template) -> Column:
    """array<struct<text, loss>> of one turn: opening, text, closing."""
    segment = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    text, (start, stop, close) = escape(turn["text"], template), template.named
    made = None
    for role, (opening, closing) in template.turns.items():
        parts = F.array(segment(F.lit(opening)), segment(text, role in template.learned), segment(F.lit(closing)))
        made = F.when(turn["role"] == role, parts) if made is None else made.when(turn["role"] == role, parts)
    head = F.concat(F.lit(start), escape(turn["role"], template), F.lit(stop))
    return made.otherwise(F.array(segment(head), segment(text), segment(F.lit(close))))


def format_conversations(turns: DataFrame, template: Template = LLAMA_STYLE) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, valid (the turn order
    is allowed), formatted, and segments, array<struct<text, loss>>, that make it up.

    Null texts and roles count as empty.  Equal turn numbers are ordered by role and text, null ones come first.
    Invalid conversations are formatted too, so the caller decides about them.  Rows with a null conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    made = gathered.select(
        "conv_id", _valid(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
    )
    return made.select("conv_id", "valid", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column, template: Template = LLAMA_STYLE) -> Column:
    """array<struct<role, text>>: the turns of a formatted conversation, unescaped."""
    closings = {closing: (role, opening) for role, (opening, closing) in template.turns.items()}
    start, stop, close = template.named
    ends = "|".join(re.escape(c) for c in [*closings, close])
    parts = F.filter(F.split(formatted, f"(?<={ends})"), lambda part: part != "")

    def read(part: Column) -> Column:
        turn = lambda role, text: F.struct(role.alias("role"), unescape(text).alias("text"))
        inner = lambda opening, closing: F.substring(part, F.lit(len(opening) + 1), F.length(part) - len(opening) - len(closing))
        rest = inner(start, close)
        at = F.instr(rest, stop)
        made = F.when(part.endswith(close), turn(unescape(F.substring(rest, F.lit(1), at - 1)), F.substring(rest, at + len(stop), F.length(rest))))
        for closing, (role, opening) in closings.items():
            made = made.when(part.endswith(closing), turn(F.lit(role), inner(opening, closing)))
        return made

    return F.transform(parts, read)


def conversation_digests(turns: DataFrame, template: Template = LLAMA_STYLE) -> DataFrame:
    """Format conversations and read them back: what a training job would see of each.

    Returns conv_id, valid, n_turns, turns_sha256 (of role, line end, text, line end per turn),
    loss_chars and loss_sha256 (of all text under the loss mask, unescaped), formatted_chars.
    """
    said = F.array_join(F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = format_conversations(turns, template).select(
        "conv_id", "valid", said.alias("said"), F.size(read_turns(F.col("formatted"), template)).cast("long").alias("n_turns"),
        learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", "valid", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
