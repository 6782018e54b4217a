"""Chat formatting: conversations as training text with a loss mask.

A declarative template says which markers stand around the turns of each role
and whether the model is trained on them. A finite-state machine over the roles
checks the order of turns. Markers that occur inside a text are escaped, so
nothing a person wrote can open or close a turn, and the output can be read
back exactly.

One conversation becomes one text, so its turns meet in one row; conversations
are spread over all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Markers around a turn's text. ``loss`` marks text the model is trained on."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Markers by role, and the order in which roles may take turns.

    ``order`` names, for each state, the roles that may come next and the state
    they lead to. Roles without markers of their own are written out between the
    first two ``other`` markers, with their text up to the third.
    """

    roles: dict[str, Turn]
    order: dict[str, dict[str, str]]
    other: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    escape: str = "\\"
    markers: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        markers = tuple(dict.fromkeys(m for t in self.roles.values() for m in (t.opening, t.closing))) + self.other
        for one in markers:
            for two in markers:
                if any(two.startswith(one[i:]) for i in range(1, len(one))) or (one != two and one in two):
                    raise ValueError(f"markers {one} and {two} can overlap, so texts could not be told from markup")
        object.__setattr__(self, "markers", markers)

    def escaped(self, text: str) -> str:
        """``text`` without any marker: each gets one more escape sign after its first character."""
        return self._inside("").sub(lambda m: m[0][0] + self.escape + m[0][1:], text)

    def unescaped(self, text: str) -> str:
        return self._inside(re.escape(self.escape)).sub(lambda m: m[0][0] + m[0][2:], text)

    def _inside(self, first: str) -> re.Pattern:
        more = f"{first}{re.escape(self.escape)}*"
        return re.compile("|".join(re.escape(m[0]) + more + re.escape(m[1:]) for m in self.markers))


FORMATTED = "formatted string, segments array<struct<start:int,end:int,loss:boolean>>, misplaced int"
READ_BACK = "turns array<struct<role:string,text:string>>, trained string"

TEMPLATE = Template(
    roles={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    order={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
)


def first_misplaced(roles: list[str], template: Template = TEMPLATE) -> int | None:
    """Position of the first turn that may not follow the one before, from 0; None if all may."""
    state = "start"
    for place, role in enumerate(roles):
        if role not in template.order[state]:
            return place
        state = template.order[state][role]
    return None


def write_turns(turns: list[tuple[str, str]], template: Template = TEMPLATE) -> list[tuple[str, bool]]:
    """Segments of ``(text, loss flag)`` that make up the formatted conversation."""
    segments = []
    for role, text in turns:
        if role in template.roles:
            marks = template.roles[role]
            segments += [(marks.opening, False), (template.escaped(text), marks.loss), (marks.closing, False)]
        else:
            before, between, after = template.other
            segments.append((before + template.escaped(role) + between + template.escaped(text) + after, False))
    return segments


def read_turns(formatted: str, template: Template = TEMPLATE) -> list[tuple[str, str]]:
    """The ``(role, text)`` pairs that were formatted."""
    role_of = {t.opening: role for role, t in template.roles.items()}
    before, between, _ = template.other
    turns, parts = [], re.split("(" + "|".join(map(re.escape, template.markers)) + ")", formatted)
    for marker, text in zip(parts[1::2], parts[2::2]):
        if marker in role_of:
            turns.append((role_of[marker], template.unescaped(text)))
        elif marker == before:
            role = template.unescaped(text)
        elif marker == between:
            turns.append((role, template.unescaped(text)))
    return turns


def _format(conversations: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in conversations:
        rows = []
        for turns in batch:
            pairs = [(t["role"] or "", t["text"] or "") for t in turns]
            spans, at, segments = [], 0, write_turns(pairs)
            for text, loss in segments:
                spans.append({"start": at, "end": at + len(text), "loss": loss})
                at += len(text)
            rows.append(("".join(text for text, _ in segments), spans, first_misplaced([role for role, _ in pairs])))
        out = pd.DataFrame(rows, columns=["formatted", "segments", "misplaced"])
        yield out.astype({"misplaced": "Int32"})


def _read_back(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for formatted, segments in columns:
        rows = []
        for text, spans in zip(formatted, segments):
            turns = [{"role": role, "text": said} for role, said in read_turns(text)]
            trained = "".join(TEMPLATE.unescaped(text[s["start"] : s["end"]]) for s in spans if s["loss"])
            rows.append((turns, trained))
        yield pd.DataFrame(rows, columns=["turns", "trained"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments, misplaced``.

    ``turns`` has ``conv_id, turn, role, text``. Segments give start and end in
    ``formatted`` in code points, and whether the model is trained on them.
    ``misplaced`` is the first turn out of order, from 0, or NULL; such
    conversations are formatted all the same.

    A NULL role or text is empty. Turns with a NULL number come first, and ties
    are ordered by role and text; repeated rows are turns of their own. Rows
    without a ``conv_id`` form one conversation. Other columns are not read, and
    an empty table gives an empty result.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        # Expanded as rows, so that every conversation is formatted once whatever is read of it.
        "conv_id", F.inline(F.array(F.pandas_udf(_format, FORMATTED)("turns")))
    )


def format_report(turns: DataFrame) -> DataFrame:
    """What can be read back from the formatted conversations: number and digest
    of turns, length and digest of the text under the loss mask."""
    read_back = F.pandas_udf(_read_back, READ_BACK)
    back = format_conversations(turns).withColumn("back", read_back("formatted", "segments"))
    line = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("back.trained").cast("long").alias("loss_chars"),
        F.sha2("back.trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "misplaced",
    )
