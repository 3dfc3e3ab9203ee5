"""Chat logs as training text.

A log holds events: a message is sent, text is streamed to it, edited, or
generated anew.  Logs are partitioned by conversation and sorted by turn and
sequence, so that one pass folds the events of each turn into its final message.
Messages are then rendered with a template whose marks cannot occur inside them:
texts that contain a control string have it broken up by a backslash, which
reading undoes.  Loss spans name the characters that a model should learn to
write: the assistant's texts.

A task holds one message and one row of output at a time, however long a
conversation is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn: role, line break, text.
START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that tokenizers read as control tokens, with any number of backslashes after their first character.
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|</?SYS>>|\|[^\s<>|]*\|>)")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

#: Characters of one row of output; a longer conversation goes on in further rows, at a turn.
ROW_CHARS = 8_000_000
_BATCH_CHARS = 4_000_000

EVENTS = ["conv_id", "turn", "sequence", "event", "role", "text"]
_FORMATTED = "conv_id long, part int, last boolean, text string, loss array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda found: found[1] + found[2][1:] + found[3], text)


def render(role: str, text: str) -> tuple[str, str]:
    """What precedes the text of a turn, and the text itself, escaped."""
    # A role is written like a JSON string, so it has no line breaks.
    return f"{START}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n", escape(text)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    for role, text in _TURN.findall(formatted):
        yield json.loads(f'"{unescape(role)}"'), unescape(text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def fold(events: Iterable[tuple]) -> Iterator[tuple[int, str, str]]:
    """Conversation, role and final text of each message, from sorted events.

    ``message`` (or null) opens a message with a role and text, ``delta`` adds to its
    text, ``edit`` replaces it and ``regenerate`` empties it for the deltas to come.
    A turn that begins with another event opens a message too.
    """
    turn, role, texts = None, "", None
    for conversation, number, _, event, by, text in events:
        text = text or ""
        if texts is None or turn != (conversation, number) or event in (None, "message"):
            if texts is not None:
                yield turn[0], role, "".join(texts)
            turn, role, texts = (conversation, number), by or "", [text]
        elif event == "delta":
            texts.append(text)
        elif event in ("edit", "regenerate"):
            texts = [text]
        else:
            raise ValueError(f"unknown event {event!r}")
    if texts is not None:
        yield turn[0], role, "".join(texts)


def _assemble(messages: Iterable[tuple[int, str, str]], row_chars: int) -> Iterator[tuple]:
    """Formatted conversations: id, part, whether it is the last, text and loss spans."""
    open_, part, pieces, length, loss = None, 0, [], 0, []
    for conversation, role, text in messages:
        if pieces and (conversation != open_ or length >= row_chars):
            last = conversation != open_
            yield open_, part, last, "".join(pieces), loss
            part, pieces, length, loss = 0 if last else part + 1, [], 0, []
        open_ = conversation
        head, body = render(role, text)
        pieces += [head, body, END]
        if role == "assistant":
            loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
        length += len(head) + len(body) + len(END)
    if pieces:
        yield open_, part, True, "".join(pieces), loss


def format_conversations(events: DataFrame, row_chars: int = ROW_CHARS) -> DataFrame:
    """One row for each conversation of a log: ``conv_id``, ``part``, ``last``, ``text`` and ``loss``.

    ``events`` has the columns ``EVENTS``; others are ignored.  Null texts and roles
    are empty, and null turns and conversations come first.  Events that agree in
    turn and sequence follow each other by role and text, and each ``message`` is a
    turn of its own, repeated ones too.  ``loss`` lists the spans of assistant texts
    in ``text``.  Conversations over ``row_chars`` characters go on in further rows.
    An empty log gives no rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in _assemble(fold(_rows(batches)), row_chars):
            rows.append(row)
            chars += len(row[3])
            if chars >= _BATCH_CHARS:
                yield _batch(rows)
                rows, chars = [], 0
        yield _batch(rows)

    by_turn = events.select(*EVENTS).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "sequence", "role", "text")
    return by_turn.mapInArrow(work, _FORMATTED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    types = [("conv_id", pa.int64()), ("part", pa.int32()), ("last", pa.bool_()), ("text", pa.string()), ("loss", pa.list_(span))]
    return pa.RecordBatch.from_pylist([dict(zip((name for name, _ in types), row)) for row in rows], pa.schema(types))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    started = False
    for batch in batches:
        found = []
        for conversation, _, last, text, loss in _rows([batch]):
            if not started:
                started, turns, learned, n_turns, loss_chars, chars = True, sha256(), sha256(), 0, 0, 0
            for role, said in parse(text):
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in loss:
                said = unescape(text[span["start"] : span["end"]])
                learned.update(said.encode())
                loss_chars += len(said)
            chars += len(text)
            if last:
                found.append(dict(zip(names, (conversation, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))))
                started = False
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_pylist(found, pa.schema(list(zip(names, types))))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the rows of :func:`format_conversations` say, parsed by the template's marks alone.

    One row for each conversation: turns, digests of all turns (role, line break,
    text, line break) and of the text under the loss spans, and lengths.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    whole = (F.col("part") == 0) & F.col("last")
    # Only conversations of several rows have to be brought together.
    others = formatted.where(~whole).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return formatted.where(whole).mapInArrow(_summaries, schema).unionByName(others.mapInArrow(_summaries, schema))
