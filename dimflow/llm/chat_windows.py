"""Training windows of conversations: formatted text under a token budget, with a loss mask.

Turns are read in order with a running sum of their tokens, counted in the
vocabulary of :mod:`dimflow.llm.byte_bpe`. No token crosses the border of two
turns, so the sum is the window's number of tokens. A window takes
turns while the budget lasts; the next one starts again with the system turn
and the last few turns, up to a limited number of tokens. Those repeated turns
are context only: the loss mask covers every assistant turn exactly once.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break. Control strings inside texts, also those of
other common templates, get a backslash after their first character, and
strings that already look escaped get one more, so reading back is exact.

Defined cases: null texts and roles are empty; turns with equal numbers, and
repeated rows, stay in order of role and text; a turn longer than the budget
has a window of its own and is never cut; a conversation id may be null.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm import byte_bpe

BUDGET = 2048
HISTORY = 512  # tokens of repeated turns, besides the system turn

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_RESTS = "|".join(sorted({re.escape(c[1:]) for c in CONTROL}, key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)

WINDOWS = "conv_id long, window long, text string, repeated_turns int, turns int, tokens long, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as written, and where its text begins and ends in it."""
    head = START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
    body = escape(text)
    return head + body + END + "\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted window."""
    return [(unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(text))
            for role, text in _TURN.findall(formatted)]


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Counts the tokens of a formatted turn; control strings are ordinary text."""
    encoding = byte_bpe._encoding(ranks)
    return lambda text: len(byte_bpe.encode(encoding, text))


class _Conversation:
    """Windows of one conversation whose turns arrive one by one; holds no more than a window and its history."""

    def __init__(self, conv_id: int | None, budget: int, history: int, tokens_in: Callable[[str], int]):
        self.conv_id, self.budget, self.history, self.tokens_in = conv_id, budget, history, tokens_in
        self.system: tuple | None = None
        self.system_size = 0
        self.turns: list[tuple] = []  # formatted text, text start, text end, role, sum of tokens before it
        self.repeated, self.window, self.total = 0, 0, 0

    def _size(self) -> int:
        """Tokens of the open window, from the running sums."""
        if not self.turns:
            return 0
        kept_system = self.turns[0] is self.system and len(self.turns) > 1
        first = self.turns[1] if kept_system else self.turns[0]
        return self.total - first[4] + (self.system_size if kept_system else 0)

    def add(self, role: str, text: str) -> Iterator[tuple]:
        formatted = format_turn(role, text)
        size = self.tokens_in(formatted[0])
        if len(self.turns) > self.repeated and self._size() + size > self.budget:
            yield self.close()
            room = min(self.history, self.budget - size - self.system_size)
            # Whole turns from the end whose tokens, by the running sums, fit into the room.
            tail = [t for t in self.turns if t is not self.system and self.total - t[4] <= room]
            self.turns = ([self.system] if self.system else []) + tail
            self.repeated, self.window = len(self.turns), self.window + 1
        turn = (*formatted, role, self.total)
        self.total += size
        if role == "system" and self.system is None and self.total == size:
            self.system, self.system_size = turn, size
        self.turns.append(turn)

    def close(self) -> tuple:
        at, loss = 0, []
        for i, (text, start, end, role, _) in enumerate(self.turns):
            if i >= self.repeated and role == "assistant":
                loss.append({"start": at + start, "end": at + end})
            at += len(text)
        return (self.conv_id, self.window, "".join(t[0] for t in self.turns), self.repeated, len(self.turns), self._size(), loss)


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, ranks: bytes | None = None) -> DataFrame:
    """Windows of ``turns(conv_id, turn, role, text)``, with columns as in ``WINDOWS``.

    ``text`` is the formatted window, ``loss`` the places of the text to learn
    from, and the first ``repeated_turns`` of its ``turns`` are context. ``ranks``
    is the vocabulary that tokens are counted in, by default that of
    :func:`dimflow.llm.byte_bpe.read_ranks`.
    """
    shared = turns.sparkSession.sparkContext.broadcast(byte_bpe.read_ranks() if ranks is None else ranks)
    names = [f.split()[0] for f in WINDOWS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64(),
             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one, rows, tokens_in = None, [], token_counter(shared.value)
        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if open_one is None or open_one.conv_id != conv_id:
                    if open_one:
                        rows.append(open_one.close())
                    open_one = _Conversation(conv_id, budget, history, tokens_in)
                rows.extend(open_one.add(role or "", text or ""))
            if rows:
                yield batch_of(rows)
                rows = []
        if open_one:
            yield batch_of([open_one.close()])

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(run, WINDOWS))


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read from their formatted text, with columns as in ``SUMMARY``.

    ``turns_sha256`` covers role, line break, text and line break of every turn
    that is not repeated; ``loss_sha256`` all text under the loss mask.
    """
    names = [f.split()[0] for f in SUMMARY.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []

        def finish() -> None:
            conv_id, n, turns, chars, loss, total = current
            out.append((conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), total))

        for batch in batches:
            for conv_id, text, repeated, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv_id:
                    if current:
                        finish()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text)[repeated:]:
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    target = unescape(text[span["start"]:span["end"]])
                    current[3] += len(target)
                    current[4].update(target.encode())
                current[5] += len(text)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*out))], names)
                out.clear()
        if current:
            finish()
            yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*out))], names)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .select("conv_id", "text", "repeated_turns", "loss").mapInArrow(run, SUMMARY))
