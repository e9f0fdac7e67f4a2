"""Chat training texts from event logs of conversations.

A log holds what a chat service recorded: messages being opened, streamed
pieces of text, edits and regenerations. Replaying a conversation in order gives
its final messages, which are then written with turn marks and a loss mask over
what the assistant said.

Events (conv_id, seq, message, kind, role, text), in the order of seq:
``open`` starts a message of a role, ``delta`` adds text to it, ``edit``
replaces its text, ``regenerate`` drops its text before new pieces come.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
OUTPUT_ROWS = 500

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Keeps control strings out of a text: each ``<``, backslashes, ``|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of it that the loss covers."""
    parts, spans, size = [], [], 0
    for role, text in messages:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        size += sum(map(len, parts[-3:]))
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_loss(formatted: str, spans: list[tuple[int, int]]) -> str:
    """All text under the loss mask, one message after the other."""
    return "".join(unescape(formatted[a:b]) for a, b in spans)


class Conversation:
    """The messages of one conversation while its events are replayed."""

    def __init__(self) -> None:
        self.messages: dict[str | None, tuple[list[str], list[str]]] = {}

    def apply(self, message: str | None, kind: str, role: str | None, text: str | None) -> None:
        roles, parts = self.messages.setdefault(message, ([""], []))
        if kind == "open":
            roles[0] = role or ""
        if kind in ("edit", "regenerate"):
            parts.clear()
        parts.append(text or "")

    def finish(self) -> list[tuple[str, str]]:
        return [(roles[0], "".join(parts)) for roles, parts in self.messages.values()]


def format_log(events: DataFrame) -> DataFrame:
    """conv_id, formatted and loss (spans of code points) of each conversation.

    Messages keep the order in which their first event came. An event that was
    delivered twice counts once. Null roles and texts are empty; a null conv_id
    is a conversation of its own. The events of a partition are replayed as a
    stream: a task holds the final messages of one conversation, not its log.
    """
    columns = ["conv_id", "seq", "message", "kind", "role", "text"]
    # Numbers travel as text: pandas would turn a column of them with a null into floats, which merges large ids.
    log = (events.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
           .select(*[F.col(c).cast("string") for c in columns]))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, last, talk, found = None, None, None, []
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for event in batch.itertuples(index=False, name=None):
                if talk is None or event[0] != key:
                    if talk:
                        found.append((key, *render(talk.finish())))
                    key, talk = event[0], Conversation()
                if event != last:
                    talk.apply(*event[2:])
                last = event
            if len(found) >= OUTPUT_ROWS:
                yield _frame(found)
                found = []
        if talk:
            found.append((key, *render(talk.finish())))
        yield _frame(found)

    return log.mapInPandas(replay, "conv_id long, formatted string, loss array<struct<start:long,end:long>>")


def _frame(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame({"conv_id": pd.array([None if x[0] is None else int(x[0]) for x in found], "Int64"), "formatted": [x[1] for x in found],
                         "loss": [[{"start": a, "end": b} for a, b in x[2]] for x in found]})
