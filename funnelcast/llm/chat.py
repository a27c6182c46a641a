"""Conversations as training text with a loss mask, assembled column by column."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(TURN_START) + r"(.*?)\n(.*?)" + re.escape(TURN_END) + r"\n", re.DOTALL)
_ESCAPED = re.compile(r"<(\\*)\\\|")
_PART = "conv_id {kind}, part long, n_turns long, text string, loss array<struct<start:long,length:long>>"


def escape(texts: pa.Array) -> pa.Array:
    """Put a backslash into every ``<|``, and one more where there are some, so that no control string is left."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    """A role must also stay on its line."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(columns: list[pa.Array | bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows' pieces one after the other in a single buffer, and where in it every piece starts.

    A column holds each row's own string, or one byte string for all. All lengths are known before anything
    is copied, so each column is scattered to its places in one step.
    """
    sizes, sources = np.zeros((n, len(columns)), np.int64), []
    for k, column in enumerate(columns):
        if isinstance(column, bytes):
            sizes[:, k] = len(column)
            sources.append(np.tile(np.frombuffer(column, np.uint8), n))
            continue
        column = column.cast(pa.large_string())
        _, ends, data = column.buffers()
        at = np.frombuffer(ends, np.int64, n + 1, column.offset * 8)
        sizes[:, k] = np.diff(at)
        sources.append(np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8))
    starts = np.concatenate([[0], np.cumsum(sizes.ravel())])
    out = np.empty(starts[-1], np.uint8)
    for k, source in enumerate(sources):
        length = sizes[:, k]
        before = np.cumsum(length) - length
        out[np.repeat(starts[:-1].reshape(n, -1)[:, k] - before, length) + np.arange(len(source))] = source
    return out, starts


def format_chats(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Every conversation's turns in order, marked by role, with the stretches that a model learns from.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss``: start and length, in characters of
    ``text``, of each text by ``learned_role``. A conversation is one row, or if it is long, several whose
    ``part`` counts from 0 and whose texts follow each other, so that no task holds a whole one. Rows lie in
    this order in each partition.

    Control strings inside texts and roles are escaped; ``read_chats`` restores them. A null text or role
    counts as empty. Turns with the same number are ordered by role and text, null numbers come first, and
    repeated rows are repeated turns. Rows without a conversation id make up one conversation.
    """
    kind = turns.schema[conversation_col].dataType.simpleString()
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, -1
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids, role = batch.column(0), batch.column(2)
            out, starts = assemble(
                [TURN_START.encode(), _escape_role(role), b"\n", escape(batch.column(3)), TURN_END.encode() + b"\n"], n
            )
            chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])[starts]
            names = ids.to_pylist()
            first = [k for k in range(n) if k == 0 or names[k] != names[k - 1]]
            learned = np.array(pc.equal(role, learned_role).to_pylist(), bool)
            parts, loss = [], []
            for a, b in zip(first, [*first[1:], n], strict=True):
                part = part + 1 if part >= 0 and names[a] == last else 0
                last = names[a]
                parts.append(part)
                turn = a + np.flatnonzero(learned[a:b])
                begin, end = chars[5 * turn + 3], chars[5 * turn + 4]
                loss.append([{"start": int(x - chars[5 * a]), "length": int(y - x)} for x, y in zip(begin, end, strict=True)])
            ends = starts[5 * np.array([*first, n])]
            texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(out)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(first)),
                    pa.array(parts, pa.int64()),
                    pa.array(np.diff([*first, n])),
                    texts,
                    pa.array(loss, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                ],
                ["conv_id", "part", "n_turns", "text", "loss"],
            )

    return ordered.select("conv_id", "turn", "role", "text").mapInArrow(build, _PART.format(kind=kind))


def read_chats(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted text."""
    return [(_unescape_role(role), unescape(words)) for role, words in _TURN.findall(text)]


def chat_digests(parts: DataFrame) -> DataFrame:
    """What a reader of ``format_chats`` gets back, as one row of digests for each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line feed, text, line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask, unescaped) and ``formatted_chars``.
    Expects the rows in the order in which ``format_chats`` leaves them.
    """
    kind = parts.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if current:
                        done.append(current)
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_chats(row["text"]):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    learned = unescape(row["text"][span["start"] : span["start"] + span["length"]])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(row["text"])
            yield _digest_rows(done)
            done = []
        if current:
            yield _digest_rows([current])

    def _digest_rows(done: list) -> pa.RecordBatch:
        columns = [[c.hexdigest() if hasattr(c, "hexdigest") else c for c in column] for column in zip(*done, strict=True)] or [[]] * 6
        types = [parts_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    from pyspark.sql.pandas.types import to_arrow_type

    parts_type = to_arrow_type(parts.schema["conv_id"].dataType)
    return parts.mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
