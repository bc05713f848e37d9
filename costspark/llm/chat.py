"""Chat formatting: conversations as training text with loss flags, from a declarative template.

Everything is a DataFrame expression: a finite-state machine over the roles checks the turn order,
and each turn becomes text segments of which only some count for the loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around roles and texts, the roles learned from, and which role may follow which.

    Every marker starts with ``opener``; inside texts the opener is split by a backslash, so no text
    can look like a marker.
    """

    opener: str = "<|"
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.opener) < 2 or "\\" in self.opener or not all(x.startswith(self.opener) for x in (self.turn, self.text, self.end)):
            raise ValueError("markers must start with an opener of two or more characters without a backslash")

    def escape(self, text: Column) -> Column:
        """One more backslash after the first character of each opener, split or not."""
        return F.regexp_replace(text, f"{re.escape(self.opener[0])}(\\\\*){re.escape(self.opener[1:])}",
                                f"\\{self.opener[0]}\\\\$1" + "".join(f"\\{c}" for c in self.opener[1:]))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"{re.escape(self.opener[0])}\\\\(\\\\*){re.escape(self.opener[1:])}",
                                f"\\{self.opener[0]}$1" + "".join(f"\\{c}" for c in self.opener[1:]))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation: n_turns, ``valid``, ``segments`` with loss flags, and ``formatted``.

    ``turns`` has turn, role and text.  Turns are ordered by number, null first; turns with the same
    number are all kept, by role and text.  A null role or text counts as empty.  ``valid`` is whether
    the state machine accepts the roles; other conversations are formatted all the same.
    """
    chats = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    allowed = F.create_map(*[x for state, roles in template.follows.items() for x in (F.lit(state), F.array(*map(F.lit, roles)))])
    state = F.aggregate(
        F.col("turns.role"), F.struct(F.lit("").alias("role"), F.lit(True).alias("valid")),
        lambda s, role: F.struct(role.alias("role"), (s["valid"] & F.coalesce(
            F.array_contains(F.element_at(allowed, s["role"]), role), F.lit(False))).alias("valid")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn), template.escape(t["role"]), F.lit(template.text)), F.lit(False)),
        segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)))))
    return (chats.withColumn("_state", state)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    (F.col("_state.valid") & F.col("_state.role").isin(*template.last)).alias("valid"), segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_chats(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.split(formatted, re.escape(template.end), -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last end marker

    def turn(part: Column) -> Column:
        halves = F.split(part, re.escape(template.text), 2)
        return F.struct(template.unescape(F.substr(halves[0], F.lit(len(template.turn) + 1))).alias("role"),
                        template.unescape(halves[1]).alias("text"))

    return F.transform(turns, turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, its turns counted and digested as read back from the formatted text, and a digest of the learned text."""
    chats = format_chats(turns, template)
    lines = F.transform(read_chats(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    return (chats.select("conv_id", F.size(lines).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), learned.alias("_learned"),
                         F.length("formatted").cast("long").alias("formatted_chars"), "valid")
            .select("conv_id", "n_turns", "turns_sha256", F.length("_learned").cast("long").alias("loss_chars"),
                    F.sha2("_learned", 256).alias("loss_sha256"), "formatted_chars", "valid"))
