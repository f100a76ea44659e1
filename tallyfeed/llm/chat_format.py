"""Chat formatting by columnar byte assembly.

A conversation becomes one text.  Each turn is written as

    <|role|>
    text<|end|>

with a line break after each marker.  Control strings inside texts, of this template and of
common others, get a backslash after their first character, and one more where backslashes
are there already, so that they can be told from markers and read back exactly.

A batch of turns is laid out with array arithmetic: lengths of all segments, their offsets by
cumulative sums, and indices that scatter headers, contents and ends into one buffer, which
becomes the Arrow column as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.llm.text_arrays import per_row

#: Control strings by first character and rest: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(\||/?s>|<SYS>>|</SYS>>|/?INST\])"
_ESCAPE = (r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3")
_UNESCAPE = (r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3")
_END = b"<|end|>\n"
LEARNED_ROLE = "assistant"

_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, *_ESCAPE)


def unescape(text: str) -> str:
    return re.sub(_UNESCAPE[0], _UNESCAPE[1], text)


def _escape_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("|", "\\I")


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda match: "|" if match[1] == "I" else match[1], role)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data or b"", np.uint8), offsets


def _scatter(out: np.ndarray, to: np.ndarray, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy the runs ``source[start:start + length]`` to their places in ``out``."""
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(to, lengths) + within] = source[np.repeat(starts, lengths) + within]


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format turns (``conv_id``, ``role``, ``text``) that lie in order, whole conversations together."""
    roles = pc.dictionary_encode(pc.fill_null(turns["role"].combine_chunks(), ""))
    names = roles.dictionary.to_pylist()
    heads = pa.array([f"<|{_escape_role(name)}|>\n" for name in names], pa.string())
    which = roles.indices.to_numpy()
    head_data, head_at = _bytes_of(heads)
    data, at = _bytes_of(escape(turns["text"].combine_chunks()))

    head_lengths, lengths = np.diff(head_at)[which], np.diff(at)
    ends = np.cumsum(head_lengths + lengths + len(_END))
    starts = ends - head_lengths - lengths - len(_END)
    out = np.empty(ends[-1], np.uint8)
    _scatter(out, starts, head_data, head_at[which], head_lengths)
    _scatter(out, starts + head_lengths, data, at[:-1], lengths)
    _scatter(out, ends - len(_END), np.frombuffer(_END, np.uint8), np.zeros(len(ends), np.int64),
             np.full(len(ends), len(_END)))

    ids = turns["conv_id"].combine_chunks()
    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    missing = pc.is_null(ids).to_numpy(zero_copy_only=False)
    first = np.concatenate([[True], ~(same | (missing[1:] & missing[:-1]))])
    bounds = np.append(starts[first], ends[-1])
    # Learned spans in characters, counted from the start of their conversation.
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    base = characters[starts[first]][np.cumsum(first) - 1]
    learned = np.array([name == LEARNED_ROLE for name in names])[which]
    spans = np.stack([characters[starts + head_lengths] - base, characters[ends - len(_END)] - base], axis=1)[learned]
    per_conversation = np.concatenate([[0], np.cumsum(per_row(learned, np.append(np.flatnonzero(first), len(first))))])
    formatted = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(out))
    return pa.RecordBatch.from_arrays(
        [ids.filter(pa.array(first)), formatted.cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(2 * per_conversation, pa.int32()), pa.array(spans.ravel()))],
        ["conv_id", "formatted", "learned"])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted batches; the last conversation of a batch waits for the next one."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch["conv_id"][-1]
        own = pc.is_null(batch["conv_id"]) if not last.is_valid else pc.fill_null(pc.equal(batch["conv_id"], last), False)
        start = pc.index(own, True).as_py()
        if start or (waiting and waiting[0]["conv_id"][-1].as_py() != last.as_py()):
            done = pa.Table.from_batches([*waiting, batch[:start]])
            waiting = []
            if done.num_rows:
                yield assemble(done)
        waiting.append(batch[start:])
    if waiting:
        yield assemble(pa.Table.from_batches(waiting))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learned``.

    ``learned`` is a flat list of start and end characters: what a model is trained on, the
    texts of assistant turns.  Turns are ordered by ``turn``, equal ones by role and text, and
    null turns come first.  Null roles and texts count as empty.  Rows without a conv_id form
    one conversation with a null id.  A conversation is one value, so its texts must fit in one.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = turns.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(_conversations, "conv_id bigint, formatted string, learned array<bigint>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


_DIGESTS = T.StructType([
    T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType())])


@F.arrow_udf(_DIGESTS)
def _digests(formatted: pa.Array, learned: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(formatted.to_pylist(), learned.to_pylist()):
        turns = read_turns(text)
        loss = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2]))
        rows.append({"n_turns": len(turns),
                     "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                     "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest()})
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break
    per turn), ``loss_chars`` and ``loss_sha256`` (of the learned texts) and ``formatted_chars``.
    """
    read = formatted.select("conv_id", _digests("formatted", "learned").alias("d"), F.length("formatted").alias("n"))
    return read.select("conv_id", "d.*", F.col("n").cast("bigint").alias("formatted_chars"))
