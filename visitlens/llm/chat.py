"""Conversations as training text.

A template declares for each role the marks around its turns, the roles it
may follow, and whether a model learns to write its text. The roles are the
states of a machine that reads a conversation turn by turn: a turn that may
not follow the one before it is counted as misplaced, and formatted all the
same. Inside a text, marks of the template get a backslash, so that nothing
that a user writes can end a turn, and every text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A conversation is formatted in parts of this range of turn numbers, so that
# a very long one is spread over many tasks.
PART_TURNS = 256


@dataclass(frozen=True)
class Role:
    """How the turns of one role are written."""

    before: str
    after: str
    # The roles whose turns this one may follow; "" stands for the start.
    follows: tuple[str, ...]
    learnt: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The roles of a chat format, and how turns of any other role are written."""

    roles: dict[str, Role] = field(
        default_factory=lambda: {
            "system": Role("[SYS]", "[/SYS]", ("",)),
            "user": Role("[INST]", "[/INST]", ("", "system", "assistant")),
            "assistant": Role("", "</s>", ("user",), learnt=True),
        }
    )
    # Other roles: their name stands between the first two marks. They are
    # misplaced wherever they stand.
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        marks, ends = self.marks, [*(r.after for r in self.roles.values()), self.other[2]]
        if len(set(marks)) < len(marks) or not all(ends) or not all(self.other):
            raise ValueError("every mark must differ, and every turn needs one at its end")
        if any(c in m[1:] for m in marks for c in {"\\", *(x[0] for x in marks)}) or "\\" in {m[0] for m in marks}:
            raise ValueError("a mark must not hold a backslash, nor another mark's first character after its own")

    @property
    def marks(self) -> list[str]:
        return [m for m in (*(x for r in self.roles.values() for x in (r.before, r.after)), *self.other) if m]

    def escaped(self, text: Column) -> Column:
        """The text with a backslash inside each mark and before each backslash."""
        starts = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.marks)
        return F.regexp_replace(text, rf"\\|{starts}", r"$0\\")

    @staticmethod
    def plain(text: Column) -> Column:
        """What `escaped` was given."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def by_role(self, role: Column, choose, otherwise: Column) -> Column:
        """`choose(Role)` for the declared role that a column names."""
        return reduce(lambda rest, name: F.when(role == name, choose(self.roles[name])).otherwise(rest), self.roles, otherwise)

    def allowed(self, role: Column, before: Column) -> Column:
        """Whether a turn of `role` may follow one of the role `before`; null is the start."""
        return self.by_role(role, lambda r: F.coalesce(before, F.lit("")).isin(*r.follows), F.lit(False))

    def segments(self, role: Column, text: Column) -> Column:
        """The pieces of one turn, each with whether a model learns to write it."""
        piece = lambda value, learnt: F.struct(value.alias("text"), learnt.alias("learnt"))
        off = F.lit(False)
        opening = F.concat(F.lit(self.other[0]), self.escaped(role), F.lit(self.other[1]))
        return F.array(
            piece(self.by_role(role, lambda r: F.lit(r.before), opening), off),
            piece(self.escaped(text), self.by_role(role, lambda r: F.lit(r.learnt), off)),
            piece(self.by_role(role, lambda r: F.lit(r.after), F.lit(self.other[2])), off),
        )


CHAT = ChatTemplate()


def format_chats(chats: DataFrame, template: ChatTemplate = CHAT, id_column: str = "conv_id") -> DataFrame:
    """Conversations, given as rows of id, turn, role and text, as text segments.

    One row per conversation and part: the id, part, segments (text, learnt)
    and misplaced, the number of turns out of order. The parts of a
    conversation in ascending order, and in them the segments joined, are the
    whole formatted text. Turns are ordered by number, those without one
    first; turns that share a number are ordered by role and text. A null
    role or text is empty. Repeated rows are turns of their own.
    """
    turns = chats.select(
        F.col(id_column).alias("id"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.floor(F.col("turn") / PART_TURNS).alias("part"),
    )
    written = F.sort_array(F.collect_list(F.struct("turn", "role", template.segments(F.col("role"), F.col("text")).alias("segments"))))
    inner = F.filter("turns", lambda t, i: (i > 0) & ~template.allowed(t["role"], F.get("turns", i - 1)["role"]))
    parts = turns.groupBy("id", "part").agg(written.alias("turns")).select(
        "id", "part", F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"), F.size(inner).alias("inner")
    )
    # A part's first turn follows the last one of the part before.
    edges = turns.groupBy("id", "part").agg(F.min(F.struct("turn", "role")).alias("first"), F.max(F.struct("turn", "role")).alias("last"))
    before = F.lag("last.role").over(Window.partitionBy("id").orderBy("part"))
    wrong = edges.withColumn("before", before).where(~template.allowed(F.col("first.role"), F.col("before"))).select(F.col("id").alias("w_id"), F.col("part").alias("w_part"))
    same = F.col("id").eqNullSafe(F.col("w_id")) & F.col("part").eqNullSafe(F.col("w_part"))
    joined = parts.join(wrong.withColumn("wrong", F.lit(1)), same, "left")
    return joined.select(F.col("id").alias(id_column), "part", "segments", (F.col("inner") + F.coalesce("wrong", F.lit(0))).cast("long").alias("misplaced"))


def read_chats(parts: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Reads formatted parts back from their text and the flags on it.

    Adds formatted (the text), turns (role and text of each) and learnt (all
    text that a model learns to write) to the rows of `format_chats`.
    """
    closing = "|".join(re.escape(m) for m in (*(r.after for r in template.roles.values()), template.other[2]))
    says = template.other[1]

    def turn(piece: Column) -> Column:
        rest = F.substr(piece, F.lit(len(template.other[0]) + 1), F.char_length(piece) - len(template.other[0] + template.other[2]))
        middle = F.instr(rest, says)
        read = F.struct(
            template.plain(F.substr(rest, F.lit(1), middle - 1)).alias("role"), template.plain(F.substr(rest, middle + len(says))).alias("text")
        )
        for name, r in template.roles.items():
            text = F.substr(piece, F.lit(len(r.before) + 1), F.char_length(piece) - len(r.before + r.after))
            read = F.when(F.endswith(piece, F.lit(r.after)), F.struct(F.lit(name).alias("role"), template.plain(text).alias("text"))).otherwise(read)
        return read

    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learnt = F.transform(F.filter("segments", lambda s: s["learnt"]), lambda s: template.plain(s["text"]))
    pieces = F.regexp_extract_all(F.col("formatted"), F.lit(f"(?s).*?(?:{closing})"), F.lit(0))
    return parts.withColumn("formatted", text).withColumns({"turns": F.transform(pieces, turn), "learnt": F.array_join(learnt, "")})
