"""Formatted chats read back exactly; all turns are made up, markup in them included."""

from __future__ import annotations

import hashlib
import random

import pytest

from contrail.llm.chat import TEMPLATE, Template, Turn, first_misplaced, format_report, read_turns, write_turns

rng = random.Random(6)
PIECES = [*TEMPLATE.markers, "\\", "<", "[", "/", "s>", "]", "INST", "<\\s>", "<\\\\s>", "é🙂", "\n", " "]


def made_up_text():
    return "".join(rng.choices(PIECES, k=rng.randint(0, 12)))


def test_round_trip():
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", "", "tool", made_up_text()]), made_up_text()) for _ in range(5)]
        segments = write_turns(turns)
        assert read_turns("".join(text for text, _ in segments)) == turns
        trained = [TEMPLATE.unescaped(text) for text, loss in segments if loss]
        assert trained == [text for role, text in turns if role == "assistant"]


def test_order_of_turns():
    assert first_misplaced(["system", "user", "assistant", "user"]) is None
    assert first_misplaced(["user", "user"]) == 1
    assert first_misplaced(["assistant"]) == 0
    assert first_misplaced(["user", "assistant", "system"]) == 2


def test_overlapping_markers_are_refused():
    with pytest.raises(ValueError):
        Template(roles={"user": Turn("<a><", "<b>")}, order={})


def test_report(spark):
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (None, None, "user", "")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in format_report(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (2, sha("user\n\nassistant\nyes </s>\n"))
    assert (got[1].loss_chars, got[1].loss_sha256, got[1].misplaced) == (8, sha("yes </s>"), None)
    assert (got[2].turns_sha256, got[2].loss_sha256, got[2].misplaced) == (sha("\nx\n\nx\n"), sha(""), 0)
    assert got[None].n_turns == 1
    assert format_report(df.limit(0)).count() == 0
