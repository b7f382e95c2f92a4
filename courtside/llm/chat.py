"""Chat formatting: rebuild conversations from their event log and render them for training.

A log row is an event of one message: ``message`` starts it with a text, ``delta`` appends a
streamed piece, ``edit`` replaces the text so far and ``regenerate`` clears it for the deltas
that follow.  Events are partitioned by ranges of conversation and turn and sorted by sequence,
so one pass folds them with a single message in memory, and a conversation that holds a large
share of all events is dealt to many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows

START, END = "<|im_start|>", "<|im_end|>\n"

#: Rendered characters after which a conversation goes on in its next part.
PART_CHARS = 100_000

TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

FORMATTED = (
    "conv_id bigint, part bigint, formatted string, "
    "loss array<struct<start: int, end: int>>"
)


def escape(text: str) -> str:
    """Break up every control string opener: ``<|`` gets a backslash, ``<\\|`` one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def escape_role(role: str) -> str:
    """A role as one line without a bar, so that it can neither end itself nor open a turn."""
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace("|", "\\p")


def unescape_role(role: str) -> str:
    """The inverse of ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), role)


def fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """Sorted events (conv_id, turn, kind, role, text) to final messages (conv_id, role, text)."""
    key, role, pieces = None, "", None
    for conv_id, turn, kind, event_role, text in events:
        starts = kind == "message" or pieces is None or key != (conv_id, turn)
        if starts:
            if pieces is not None:
                yield key[0], role, "".join(pieces)
            key, role, pieces = (conv_id, turn), event_role, []
        if kind in ("edit", "regenerate"):
            pieces = []
        if kind != "regenerate":
            pieces.append(text)
    if pieces is not None:
        yield key[0], role, "".join(pieces)


def render(messages: Iterator[tuple], part_chars: int) -> Iterator[tuple]:
    """Messages to parts of whole turns, with the character spans that training learns from.

    Parts are numbered on from the task's place among the ranges.
    """
    conv_id, part, size, pieces, loss = None, TaskContext.get().partitionId() << 32, 0, [], []
    for message_conv, role, text in messages:
        if pieces and (message_conv != conv_id or size >= part_chars):
            yield conv_id, part, "".join(pieces), loss
            part, size, pieces, loss = part + 1, 0, [], []
        conv_id = message_conv
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == "assistant":
            at = size + len(head)
            loss.append({"start": at, "end": at + len(body)})
        pieces += (head, body, END)
        size += len(head) + len(body) + len(END)
    if pieces:
        yield conv_id, part, "".join(pieces), loss


def format_conversations(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Render the final state of every conversation of an event log.

    Takes ``conv_id, turn, seq, kind, role, text`` and returns ``conv_id, part, formatted,
    loss``: a conversation is the concatenation of its parts in the order of ``part``, nearly
    always one, and ``loss`` has the spans of the assistant's texts within the part.

    A null role or text is empty, a null kind is ``message``.  Null turns come first.  Events
    with equal turn and sequence go by role and text, and a repeated ``message`` row is a turn
    of its own.  Rows without ``conv_id`` form one conversation.  No events give no rows.
    """
    return map_rows(
        events.repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
        .select(
            "conv_id",
            "turn",
            F.coalesce("kind", F.lit("message")).alias("kind"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ),
        lambda rows: render(fold(rows), part_chars),
        FORMATTED,
        batch_rows=64,
    )


def digest(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Formatted parts, in order, read back into one row of counts and hashes each conversation."""

    def row() -> tuple:
        return conv_id, turns, said.hexdigest(), learned, mask.hexdigest(), chars

    conv_id, turns = None, 0
    for part_conv, _, formatted, loss in parts:
        if not turns or part_conv != conv_id:
            if turns:
                yield row()
            conv_id, turns, learned, chars = part_conv, 0, 0, 0
            said, mask = hashlib.sha256(), hashlib.sha256()
        chars += len(formatted)
        for role, text in TURN.findall(formatted):
            turns += 1
            said.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        for span in loss:
            text = unescape(formatted[span["start"] : span["end"]])
            learned += len(text)
            mask.update(text.encode())
    if turns:
        yield row()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of whole turns and describe what its formatted text says, read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over role, line feed, text, line feed of
    each turn, ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, and
    ``formatted_chars``.  A hash needs its text in order, so one task reads all parts of a
    conversation, a few at a time.
    """
    events = conversations.select(
        "conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )
    return map_rows(
        format_conversations(events).repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint",
    )
