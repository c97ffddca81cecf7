"""Chat formatting: role state machine, declarative template, loss flags, reversible escapes."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are trained on, and which role may follow which.

    ``reserved`` lists further control strings that a text must not carry
    unescaped.  Control strings start with a character that they do not repeat.
    """

    turn_open: str = "<|turn|>"
    role_close: str = "<|text|>"
    turn_close: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    follows: dict = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    escape: str = "~"

    def escaped(self, text: Column) -> Column:
        """Break control strings so that none is left; ``plain`` restores the text.

        The escape character becomes escape + 0, and a control string gets
        escape + 1 after its first character.
        """
        controls = (self.turn_open, self.role_close, self.turn_close, *self.reserved)
        parts = "|".join(f"(?<={re.escape(c[0])}){re.escape(c[1:])}" for c in controls)
        safe = F.replace(text, F.lit(self.escape), F.lit(self.escape + "0"))
        return F.regexp_replace(safe, f"({parts})", self.escape + "1$1")

    def plain(self, text: Column) -> Column:
        """Undo ``escaped``."""
        broken = F.replace(text, F.lit(self.escape + "1"), F.lit(""))
        return F.replace(broken, F.lit(self.escape + "0"), F.lit(self.escape))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``valid``, ``segments`` and ``formatted``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Each segment is a piece of the output with its loss flag, and
    ``formatted`` joins them.  ``valid`` says whether the roles follow the
    template's order; conversations in another order are formatted too, so
    the caller decides.  A NULL text or role counts as empty, a NULL conv_id
    is a conversation of its own, and repeated turns are kept, ordered by
    turn, role and text.  A conversation is one output row, so its size is
    bounded by what one record may hold.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    steps = [F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after]
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.when(
        F.array_contains(F.array(*steps), F.concat(s, F.lit(">"), t["role"])), t["role"]).otherwise("invalid"))

    def segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("content"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_open), template.escaped(t["role"]), F.lit(template.role_close)),
                F.lit(False)),
        segment(template.escaped(t["text"]), t["role"].isin(*template.trained_roles)),
        segment(F.lit(template.turn_close), F.lit(False)))))
    out = chats.select("conv_id", state.isin(*template.final).alias("valid"), segments.alias("segments"))
    return out.withColumn("formatted", F.array_join("segments.content", ""))


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read the output of ``format_chats`` back: adds ``turns`` (role, text) and ``loss_text``."""
    pieces = F.split("formatted", re.escape(template.turn_open))
    turns = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda x: F.struct(
        template.plain(F.substring_index(x, template.role_close, 1)).alias("role"),
        template.plain(F.substring_index(F.substring_index(x, template.role_close, -1),
                                         template.turn_close, 1)).alias("text")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.plain(s["content"]))
    return formatted.withColumns({"turns": turns, "loss_text": F.array_join(trained, "")})


def digests(read: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what ``read_chats`` returned, one row per conversation."""
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
