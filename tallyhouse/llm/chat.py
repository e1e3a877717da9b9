"""Chat logs to training text, with built-in functions only.

A log holds events, not messages: an answer is streamed in pieces, a question is edited, an answer
is thrown away and generated again. Its columns are:

- ``conv_id``, ``turn`` and ``message_id``: the message, and its place in its conversation.
- ``seq``: the order of the events.
- ``kind``: ``delta`` appends ``text`` to the message. ``message``, ``edit`` and ``regenerate``
  start it afresh with ``text``. ``delete`` removes it until it is started again.
- ``role``: the speaker, on at least one event of the message. The last one given stands.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.operators.skew import find_hot_keys

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_MESSAGE_KEY = ("conv_id", "turn", "message_id")
_EVENTS_PER_CHUNK = 4096
_MAX_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``opening``, role, ``divider``, text, ``closing`` and a line feed.

    These markers and the ``reserved`` strings never appear inside a written role or text, so no
    speaker can forge a turn. A backslash is put after their first character, and after every
    backslash, which :meth:`unescape` undoes exactly.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("### ", "<|")

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in self._markers + self.reserved
        ):
            raise ValueError(
                "a control string needs two characters, and none may be a backslash"
            )
        if any(one[0] in other[1:] for one in self._markers for other in self._markers):
            raise ValueError("a marker's first character may not occur inside a marker")

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing

    def escape(self, text: Column) -> Column:
        """``text`` with every control string broken up."""
        controls = self._markers + self.reserved
        starts = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        return regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The text that was escaped."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The ``(role, text)`` turns that a formatted text was written from."""

        def read(turn: Column) -> Column:
            fields = split(
                substr(turn, lit(len(self.opening) + 1)), re.escape(self.divider)
            )
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        turns = split(formatted, re.escape(self.closing + "\n"))
        return transform(array_remove(turns, ""), read)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """The original texts under ``(start, end)`` spans of a formatted text."""

        def read(span: Column) -> Column:
            return self.unescape(
                substr(formatted, span.start + 1, span.end - span.start)
            )

        return transform(spans, read)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Fold an event log into its final messages, and write them out with ``template``.

    Returns ``(conv_id, part, n_turns, text, loss_spans)``. A part covers ``turns_per_part`` turn
    numbers, so most conversations are one row and an endless one never is; its text is that of its
    parts in order. ``loss_spans`` holds the ``(start, end)`` in code points of every text spoken by
    one of ``loss_roles``.

    An ordinary conversation is shuffled once. A hot one goes through the same steps, but is dealt
    out by stretch of events, by message and by part.

    Equal events count once, and those of an unknown or null kind are ignored. A null text or role
    is empty, a null ``seq`` comes first and a null ``turn`` last. Ties are ordered by kind, role
    and text. Null ids group together. Other columns are ignored, and no events give no rows.
    """
    events = events.select(*_MESSAGE_KEY, "seq", "kind", "role", "text")
    events = events.filter(col("kind").isin(*EVENT_KINDS))

    def format_log(log: DataFrame) -> DataFrame:
        return _render(_resolve_messages(log), template, loss_roles, turns_per_part)

    hot = find_hot_keys(events, ["conv_id"])
    ordinary = format_log(events.filter(~hot.contain).repartition("conv_id"))
    return (
        ordinary.unionByName(format_log(events.filter(hot.contain)))
        if hot.rows
        else ordinary
    )


def _resolve_messages(events: DataFrame) -> DataFrame:
    stretches = _compact_events(events, expr(f"seq div {_EVENTS_PER_CHUNK}"))
    return _compact_events(stretches).filter("kind != 'delete'")


def _compact_events(events: DataFrame, *stretch: Column) -> DataFrame:
    """Replace a message's events, or each stretch of them, with one event of the same effect."""
    last_restart = (
        "array_max(transform(log, (event, at) -> if(event.kind = 'delta', 0, at)))"
    )
    return (
        events.groupBy(*_MESSAGE_KEY, *stretch)
        .agg(expr("sort_array(collect_set(struct(seq, kind, role, text))) AS log"))
        .withColumn("restart", expr(last_restart))
        .selectExpr(
            *_MESSAGE_KEY,
            "log[0].seq AS seq",
            "log[restart].kind AS kind",
            "try_element_at(array_compact(log.role), -1) AS role",
            "array_join(slice(log.text, restart + 1, size(log)), '') AS text",
        )
    )


def _render(
    messages: DataFrame,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    turns_per_part: int,
) -> DataFrame:
    role = template.escape(expr("coalesce(role, '')"))
    turns = messages.withColumns(
        {
            "part": expr(f"coalesce(turn div {turns_per_part:d}, {_MAX_PART})"),
            "head": concat(lit(template.opening), role, lit(template.divider)),
            "body": template.escape(col("text")),
        }
    ).withColumn("written", concat("head", "body", lit(template.closing + "\n")))

    in_part = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    so_far = F.sum(length("written")).over(
        in_part.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = expr("struct(start, start + length(body) AS end)")
    return (
        turns.withColumn(
            "start", (so_far - length("written") + length("head")).cast("int")
        )
        .withColumn("span", when(col("role").isin(*loss_roles), span))
        .groupBy("conv_id", "part")
        .agg(
            expr("count(*) AS n_turns"),
            expr(
                "array_join(sort_array(collect_list((start, written))).written, '') AS text"
            ),
            expr("sort_array(collect_list(span)) AS loss_spans"),
        )
    )
