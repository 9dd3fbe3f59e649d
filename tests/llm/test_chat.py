"""Formatted conversations against the turns they were made of. All turns are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from visitlens.llm.chat import PART_TURNS, ChatTemplate, Role, format_chats, read_chats
from visitlens.llm.queries import chat_digests

# `part` and `segments` are names that the operator uses itself.
SCHEMA = "conv_id long, turn long, role string, text string, part string, segments int"
PIECES = ["[INST]", "[/INST]", "</s>", "[SYS]", "[/SYS]", "[ROLE]", "[SAYS]", "[/ROLE]", "\\", "[", "<", "/s>", "INST]", "$0", "\n", "é", "😀", "a ", ""]


def chats(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def read(df):
    """Turns, learnt text and misplaced turns by conversation."""
    out = {}
    for r in sorted(read_chats(format_chats(df)).collect(), key=lambda r: (r.conv_id, r.part is not None, r.part)):
        turns, learnt, misplaced = out.get(r.conv_id, ([], "", 0))
        out[r.conv_id] = (turns + [tuple(t) for t in r.turns], learnt + r.learnt, misplaced + r.misplaced)
    return out


def test_texts_full_of_marks_come_back(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["system", "user", "assistant", "tool", "[SAYS]\\", None]), "".join(rng.choices(PIECES, k=rng.randrange(9)))) for c in range(150) for t in range(rng.randrange(1, 7))]
    got = read(chats(spark, rows))
    for c in {r[0] for r in rows}:
        turns = [(role or "", text) for i, _, role, text in rows if i == c]
        assert got[c][:2] == (turns, "".join(text for role, text in turns if role == "assistant"))


def test_turns_out_of_order_are_counted(spark):
    roles = {1: "system user assistant user", 2: "assistant user", 3: "user user assistant assistant", 4: "user system", 5: "tool"}
    rows = [(c, t, role, "x") for c, text in roles.items() for t, role in enumerate(text.split())]
    assert {c: r[2] for c, r in read(chats(spark, rows)).items()} == {1: 0, 2: 1, 3: 2, 4: 1, 5: 1}


def test_long_conversations_keep_their_order_over_parts(spark):
    n = 2 * PART_TURNS + 7
    rows = [(1, t, "assistant" if t % 2 else "user", str(t)) for t in range(n)]
    random.Random(1).shuffle(rows)
    df = chats(spark, rows)
    assert format_chats(df).count() == 3
    turns, learnt, misplaced = read(df)[1]
    assert [t[1] for t in turns] == [str(t) for t in range(n)] and misplaced == 0
    assert learnt == "".join(str(t) for t in range(1, n, 2))
    gap = df.where(F.col("turn") != PART_TURNS)
    assert read(gap)[1][2] == 1


def test_nulls_repeats_and_empty_tables(spark):
    got = read(chats(spark, [(1, None, "user", "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 0, "assistant", "")]))
    assert got == {1: ([("user", "first"), ("user", ""), ("user", "")], "", 2), 2: ([("assistant", "")], "", 1)}
    assert chat_digests(chats(spark, [])).count() == 0


def test_templates_that_could_not_be_read_back_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate({"user": Role("<u>", "<u>", ("",))})
    with pytest.raises(ValueError):
        ChatTemplate({"user": Role("<u>", "x<", ("",))})
