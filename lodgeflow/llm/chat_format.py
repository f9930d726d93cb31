"""Conversations as training text: turn marks, escaped contents and the loss mask.

A turn is ``[TURN]role\\ntext[/TURN]\\n``.  Where a text holds a control string itself, a backslash
goes behind its first character (one more where there are some already), so the marks
can't be forged and the original comes back exactly.  The loss mask covers assistant texts.

Formatting is columnar: per batch, the lengths of all segments give the offsets of the output,
and headers and contents are scattered into one buffer allocated for the whole batch, a slice at a
time, so that the indices of a very long text never take much more room than the text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "[TURN]", "\n", "[/TURN]\n"
# What follows the first character of a control string: our turn marks and other common ones.
CONTROL = r"(/?(?:TURN\]|INST\]|SYS\]|s>)|\|(?:im_start|im_end|endoftext|startoftext)\|>)"
ESCAPE, UNESCAPE = rf"([\[<])(\\*){CONTROL}", rf"([\[<])\\(\\*){CONTROL}"
ESCAPED = re.compile(UNESCAPE)
TURN = re.compile(r"\[TURN\](.*?)\n(.*?)\[/TURN\]\n", re.DOTALL)
LEARNT_ROLE = "assistant"
# Bytes scattered at a time.
SLICE_BYTES = 1 << 20

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SCHEMA = "part long, n_turns long, formatted string, loss array<struct<start:long,end:long>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """A role may hold anything but its end mark, a line break, which becomes ``\\n``."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(columns: list[pa.Array | str]) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the bytes of these strings one after the other: the buffer, and where each segment starts.

    A plain string stands for a column of copies of it.  The last start is the buffer's length.
    """
    rows = next(len(c) for c in columns if not isinstance(c, str))
    sources, lengths, firsts = [], np.empty((rows, len(columns)), np.int64), []
    for k, column in enumerate(columns):
        if isinstance(column, str):
            source = np.frombuffer(column.encode(), np.uint8)
            lengths[:, k], first = len(source), np.zeros(rows, np.int64)
        else:
            column = column.cast(pa.large_string())
            _, offsets, data = column.buffers()
            offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
            source = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
            lengths[:, k], first = np.diff(offsets), offsets[:-1]
        sources.append(source)
        firsts.append(first)
    starts = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(starts[-1], np.uint8)
    to = starts[:-1].reshape(lengths.shape)
    for k, (source, first) in enumerate(zip(sources, firsts, strict=True)):
        ends = np.cumsum(lengths[:, k])
        begins = ends - lengths[:, k]
        for low in range(0, int(ends[-1]), SLICE_BYTES):
            high = min(low + SLICE_BYTES, int(ends[-1]))
            own = slice(np.searchsorted(ends, low, "right"), np.searchsorted(begins, high, "left"))
            share = np.minimum(ends[own], high) - np.maximum(begins[own], low)
            at = np.arange(low, high)
            out[at + np.repeat((to[:, k] - begins)[own], share)] = source[at + np.repeat((first - begins)[own], share)]
    return out, starts


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Formatted conversations: the id, ``part``, ``n_turns``, ``formatted`` and the ``loss`` spans in UTF-8 bytes.

    Turns follow by turn number, null first, then by role and text; a null role or text is empty.  A
    conversation is usually one row.  One that is longer than an Arrow batch goes on in further
    rows, adjacent and in order in one partition, so a conversation of any length streams through.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches):
        last, part = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, roles, texts = (batch.column(k) for k in (0, 2, 3))
            data, starts = assemble([OPEN, escape_role(roles), BETWEEN, escape(texts), CLOSE])
            values = ids.to_pylist()
            cuts = [0, *(k for k in range(1, len(values)) if values[k] != values[k - 1]), len(values)]
            learnt = np.flatnonzero(pc.equal(roles, LEARNT_ROLE).to_numpy(zero_copy_only=False))
            loss, parts = [], []
            for a, b in zip(cuts, cuts[1:]):
                part = part + 1 if last is not None and last == (values[a],) else 0
                last = (values[a],)
                parts.append(part)
                base = starts[5 * a]
                own = learnt[np.searchsorted(learnt, a):np.searchsorted(learnt, b)]
                loss.append([{"start": s, "end": e} for s, e in zip((starts[5 * own + 3] - base).tolist(),
                                                                  (starts[5 * own + 4] - base).tolist(), strict=True)])
            offsets = starts[5 * np.array(cuts)]
            text = pa.LargeStringArray.from_buffers(len(parts), pa.py_buffer(offsets), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(cuts[:-1])), pa.array(parts, pa.int64()), pa.array(np.diff(cuts)),
                 text.cast(pa.string()), pa.array(loss, SPANS)],
                names=["conv_id", "part", "n_turns", "formatted", "loss"])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind}, {SCHEMA}")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: ``n_turns``, ``turns_sha256`` over role, line
    break, text and line break of each turn, ``loss_chars`` and ``loss_sha256`` over what the mask covers,
    and ``formatted_chars``.

    Takes ``format_conversations``' result as it comes; the parts of a conversation pass in order.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        state = None

        def row():
            return [state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]

        for batch in batches:
            rows = []
            for conv_id, part, _, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    if state:
                        rows.append(row())
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in parse_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{content}\n".encode("utf-8", "replace"))
                data = text.encode("utf-8", "replace")
                for span in loss:
                    content = unescape(data[span["start"]:span["end"]].decode("utf-8", "replace"))
                    state[3] += len(content)
                    state[4].update(content.encode("utf-8", "replace"))
                state[5] += len(text)
            yield made(rows, batch.schema.field("conv_id").type)
            id_type = batch.schema.field("conv_id").type
        if state:
            yield made([row()], id_type)

    def made(rows, id_type):
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=fields)

    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
