"""Chat conversations as training text with a loss mask.

A declarative template gives each role its control strings and says whether
its text is learned. A finite-state machine over the roles judges the order
of turns. The output is a list of text segments with a loss flag each. Control
strings that occur inside a text are escaped, and ``read_turns`` gets every
turn back from the formatted text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Roles without control strings of their own (null too) name themselves between these.
OTHER = ("[TURN ", "]", "[/TURN]")
START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class Template:
    """Control strings by role, the learned roles and the order of turns.

    ``follows`` maps a role to those that may precede it; ``start`` stands for
    the beginning. No control string may contain a backslash or, after its
    first character, the first character of another."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "system": (START,), "user": (START, "system", "assistant"), "assistant": ("user",)})

    def __post_init__(self):
        firsts = {m[0] for m in self.controls}
        if any("\\" in m or firsts & set(m[1:]) for m in self.controls):
            raise ValueError("control strings must not overlap or hold a backslash")

    @property
    def controls(self) -> list[str]:
        return [*[m for pair in self.marks.values() for m in pair], OTHER[0], OTHER[2]]

    def _broken_up(self, between: str) -> str:
        """Pattern of the first character of each control string whose rest may follow backslashes."""
        return "|".join(f"({re.escape(m[0])}){between}(?=\\\\*{re.escape(m[1:])})" for m in self.controls)

    def escape(self, text: Column) -> Column:
        """Puts a backslash after the first character of each control string,
        and of each that a backslash already broke up."""
        return F.regexp_replace(text, self._broken_up(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        kept = "".join(f"${i + 1}" for i in range(len(self.controls)))
        return F.regexp_replace(text, self._broken_up(r"\\"), kept)


def _marks(template: Template, role: Column) -> tuple[Column, Column]:
    before = F.concat(F.lit(OTHER[0]), F.url_encode(role), F.lit(OTHER[1]))
    after = F.lit(OTHER[2])
    for name, (opened, closed) in template.marks.items():
        before = F.when(role == name, F.lit(opened)).otherwise(before)
        after = F.when(role == name, F.lit(closed)).otherwise(after)
    return before, after


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id`` of ``turns (conv_id, turn, role, text)``:
    ``segments`` (text and loss flag, in order) and ``order``.

    ``order`` is ``complete`` if the turns follow the template and end with a
    learned role, ``open`` if they follow it but end earlier, else ``broken``;
    such conversations are formatted too, for the caller to keep or drop. Null
    texts and roles count as empty. Rows with an equal ``turn`` all stay,
    ordered by role and text, after rows without a ``turn``. A conversation's
    text is one value, so its turns meet in one row."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    before, after = _marks(template, role)
    learned = role.isin(*template.learned)
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.array(segment(before, F.lit(False)), segment(template.escape(text), learned),
                    segment(after, F.lit(False)))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), parts.alias("parts")).alias("row"))
    moves = F.create_map(*[F.lit(x) for role, earlier in template.follows.items()
                           for e in earlier for x in (f"{e} {role}", role)])
    last = lambda roles: F.aggregate(
        roles, F.lit(START), lambda state, r: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(" "), r)), F.lit(BROKEN)))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("conv_id", F.flatten("rows.parts").alias("segments"), last(F.col("rows.role")).alias("state"))
            .select("conv_id", "segments",
                    F.when(F.col("state") == BROKEN, BROKEN)
                    .when(F.col("state").isin(*template.learned), "complete").otherwise("open").alias("order")))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, as it was before formatting."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescape(s["text"])), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made from."""
    opened = [re.escape(o) for o, _ in template.marks.values()]
    closed = [re.escape(c) for _, c in template.marks.values()]
    name = re.escape(OTHER[0]) + r"[^\]]*" + re.escape(OTHER[1])
    turn = f"(?s)(?:{'|'.join([*opened, name])}).*?(?:{'|'.join([*closed, re.escape(OTHER[2])])})"

    def parse(t: Column) -> Column:
        inner = lambda start, end: F.substring(t, start + 1, F.length(t) - start - F.lit(end))
        head = F.regexp_extract(t, f"^{name}", 0)
        role = F.url_decode(F.substring(head, F.lit(len(OTHER[0]) + 1), F.length(head) - len(OTHER[0] + OTHER[1])))
        text = inner(F.length(head), len(OTHER[2]))
        for known, (o, c) in template.marks.items():
            role = F.when(t.startswith(o), F.lit(known)).otherwise(role)
            text = F.when(t.startswith(o), inner(F.lit(len(o)), len(c))).otherwise(text)
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(turn), F.lit(0)), parse)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, writes them, and describes what the written
    output holds: its turns, its learned text and its length."""
    from filmtally.llm.files import written

    out = written(turns.sparkSession, format_conversations(turns), "conversations")
    read = out.select("conv_id", "order", formatted_text(F.col("segments")).alias("formatted"),
                      learned_text(F.col("segments")).alias("learned"))
    read = read.withColumn("turns", read_turns(F.col("formatted")))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "order")
