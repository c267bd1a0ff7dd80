"""Chat formatting by columnar byte assembly.

A turn is written as ``<|im_start|>ROLE``, a line feed, its text, ``<|im_end|>``
and a line feed. All turns of a batch are assembled at once: numpy computes the
segments' lengths, cumulative offsets and scatter indices, and copies headers
and contents into one preallocated buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

FORMATTED = "conv_id long, formatted string, n_turns long, loss_spans array<struct<start:long,end:long>>"

_ESCAPED = re.compile(r"<(\\*)\\\|")


def escape_column(texts: pa.Array) -> pa.Array:
    """Texts in which no control string can begin: each ``<|`` gets a backslash between.

    Backslashes that already stand there get one more, so ``unescape`` restores
    every text.
    """
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")


def unescape(text: str) -> str:
    """The text that ``escape_column`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Roles on one line: backslashes doubled, line feeds as ``\\n``, then escaped like texts."""
    lines = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return escape_column(lines)


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each value's start, with the end of the last."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def assemble(parts: list[pa.Array | str]) -> tuple[np.ndarray, np.ndarray]:
    """Row-wise concatenation of string columns and constants.

    Returns the bytes of all rows and the starts of all segments, row by row,
    with the end of the last.
    """
    rows = next(len(p) for p in parts if not isinstance(p, str))
    lengths = np.zeros((rows, len(parts)), np.int64)
    sources = []
    for i, part in enumerate(parts):
        if isinstance(part, str):
            data = np.frombuffer(part.encode(), np.uint8)
            lengths[:, i] = len(data)
            sources.append((data, None))
        else:
            data, offsets = _bytes_of(part)
            lengths[:, i] = np.diff(offsets)
            sources.append((data, offsets))
    starts = np.zeros(lengths.size + 1, np.int64)
    np.cumsum(lengths.ravel(), out=starts[1:])
    out = np.empty(starts[-1], np.uint8)
    places = starts[:-1].reshape(lengths.shape)
    for i, (data, offsets) in enumerate(sources):
        if offsets is None:
            out[places[:, i, None] + np.arange(len(data))] = data
        else:
            data = data[offsets[0]:offsets[-1]]
            shift = places[:, i] - (offsets[:-1] - offsets[0])
            out[np.repeat(shift, lengths[:, i]) + np.arange(len(data))] = data
    return out, starts


def _format(turns: pa.Table) -> pa.RecordBatch:
    """One row per conversation from whole conversations in order."""
    conv = turns.column("conv_id").to_numpy()
    role, text = (turns.column(c).combine_chunks() for c in ("role", "text"))
    data, starts = assemble([START, _escape_roles(role), "\n", escape_column(text), END + "\n"])
    first = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
    bounds = np.r_[first, len(conv)]
    offsets = starts[::5][bounds]
    own = np.repeat(offsets[:-1], np.diff(bounds))
    learned = pc.equal(role, "assistant").to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array((starts[3::5] - own)[learned]),
                                        pa.array((starts[4::5] - own)[learned])], names=["start", "end"])
    span_offsets = np.r_[0, np.cumsum(learned)][bounds].astype(np.int32)
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
    return pa.RecordBatch.from_arrays(
        [pa.array(conv[first]), formatted.cast(pa.string()), pa.array(np.diff(bounds)),
         pa.ListArray.from_arrays(pa.array(span_offsets), spans)],
        names=["conv_id", "formatted", "n_turns", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation from ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, role and text, nulls first; repeated rows stay.
    Null roles and texts count as empty, rows without conv_id are left out.
    ``loss_spans`` holds the byte ranges of the formatted text (in UTF-8) that
    a model learns from: the texts of assistant turns. Other columns are not
    read; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # a conversation goes on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            conv = batch.column("conv_id").to_numpy()
            last = int(np.flatnonzero(conv == conv[-1])[0])
            if last or (waiting and waiting[0].column("conv_id")[-1].as_py() != conv[0]):
                yield _format(pa.Table.from_batches([*waiting, batch.slice(0, last)] if last else waiting))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield _format(pa.Table.from_batches(waiting))

    ordered = (turns.where("conv_id is not null")
               .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, text = turn[:-len(END) - 1].split("\n", 1)
        turns.append((_unescape_role(role), unescape(text)))
    return turns


def read_learned(formatted: str, spans: list) -> list[str]:
    """The texts under the loss mask of a formatted conversation."""
    data = formatted.encode()
    return [unescape(data[s["start"]:s["end"]].decode()) for s in spans]
