"""SentencePiece models run by the tokenizers library.

The model file is parsed, and its vocabulary, scores or merges, normaliser, metaspace marker
and byte fallback are rebuilt as a tokenizer of the ``tokenizers`` library, which encodes
batches on several threads.  The ids of every text are compared with those of the original
library, which are used where the two differ.

Models whose pieces never reach past a space, as is usual, allow a shortcut: a text is cut
into words with their leading spaces or markers, a new word is encoded and compared once and
remembered, and the ids are put together by array indexing.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.work import list_array, per_text

#: Threads that encode a batch, beside each other in every task.
THREADS = 2
#: Strings given to the libraries at once.  What they return takes many times the memory of the ids.
STRINGS_AT_ONCE = 2048
#: A task forgets all words beyond so many.
REMEMBERED_WORDS = 1_000_000
_MARKER = "▁"

_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2


def _markers(data: np.ndarray) -> np.ndarray:
    """True for the three bytes of each metaspace marker."""
    first, second, third = _MARKER.encode()
    at = np.flatnonzero((data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third))
    found = np.zeros(len(data), bool)
    found[at] = found[at + 1] = found[at + 2] = True
    return found


class PieceTokenizer:
    """A tokenizer rebuilt from the bytes of a SentencePiece model."""

    def __init__(self, model_file: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto
        from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

        model = ModelProto()
        model.ParseFromString(model_file)
        trainer, rules = model.trainer_spec, model.normalizer_spec
        self.original = SentencePieceProcessor(model_proto=model_file)
        self.pieces = [piece.piece for piece in model.pieces]
        ids = {piece: i for i, piece in enumerate(self.pieces)}
        if trainer.model_type == _UNIGRAM:
            core = models.Unigram([(piece.piece, piece.score) for piece in model.pieces], trainer.unk_id, trainer.byte_fallback)
        elif trainer.model_type == _BPE:
            # A pair is merged the sooner, the higher the score of what it makes.
            merges = [(-piece.score, ids[piece.piece], ids[left], ids[right], left, right)
                      for piece in model.pieces if piece.type == _NORMAL for i in range(1, len(piece.piece))
                      if (left := piece.piece[:i]) in ids and (right := piece.piece[i:]) in ids]
            core = models.BPE(vocab=ids, merges=[pair[-2:] for pair in sorted(merges)], fuse_unk=True,
                              unk_token=self.pieces[trainer.unk_id], byte_fallback=trainer.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        self.tokenizer = Tokenizer(core)

        steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
        if rules.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.prefix = rules.add_dummy_prefix
        #: Texts can be cut before each run of spaces and markers.
        self.by_word = not steps and not any(_MARKER in piece.lstrip(_MARKER) for piece in self.pieces) \
            and not any(piece.type == _USER_DEFINED for piece in model.pieces)
        if self.prefix and not self.by_word:
            steps.append(normalizers.Prepend(_MARKER))
        self.tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", _MARKER)])
        if self.by_word:
            self.tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{_MARKER}+[^{_MARKER}]*|[^{_MARKER}]+"), "isolated")

        self._forget()
        surfaces = [self._surface(piece) for piece in model.pieces]
        self.piece_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.piece_ends = np.cumsum([0, *map(len, surfaces)])

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == _BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == _CONTROL:
            return b""
        return (" ⁇ " if piece.type == _UNKNOWN else piece.piece.replace(_MARKER, " ")).encode()

    def _forget(self) -> None:
        """Start without known words: sorted hashes, their numbers, and ids and agreement by number."""
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.same = np.zeros(0, bool)

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [_flat([x.ids for x in self.tokenizer.encode_batch_fast(strings[i:i + STRINGS_AT_ONCE], add_special_tokens=False)])
                 for i in range(0, len(strings), STRINGS_AT_ONCE)]
        return _joined(parts)

    def _original_words(self, strings: list[str]) -> list[list[int]]:
        """The original library's ids of words with their leading spaces."""
        if not self.prefix:
            return self.original.encode(strings)
        # The library puts a space before a text itself, but not before an empty one.
        found = self.original.encode([string[1:] or "a " for string in strings])
        return [ids if len(string) > 1 else ids[len(self.original.encode("a")):] for string, ids in zip(strings, found)]

    def _encode_words(self, words: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, the bounds of each, and whether the original library gives the same."""
        data = words.texts.data
        hashes, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[place] != hashes
        new |= place == len(self.known)
        starts, ends = words.starts[sample[new]], words.ends[sample[new]]
        parts, same = [], [self.same]
        for i in range(0, len(starts), STRINGS_AT_ONCE):
            some = slice(i, i + STRINGS_AT_ONCE)
            strings = [data[a:b].tobytes().decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())]
            (ids, bounds), wanted = self._encode_strings(strings), self._original_words(strings)
            same.append(np.array([mine.tolist() == original for mine, original in zip(np.split(ids, bounds[1:-1]), wanted)], bool))
            parts.append((ids, bounds) if same[-1].all() else _flat(wanted))
        ids, bounds = _joined(parts)
        self.same = np.concatenate(same)
        numbers = len(self.ends) - 1 + np.arange(len(starts))
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + bounds[1:]])
        self.numbers = np.insert(self.numbers, place[new], numbers)
        self.known = np.insert(self.known, place[new], hashes[new])
        used = self.numbers[np.searchsorted(self.known, hashes)][which]
        return *_gather(self.ids, self.ends, used), self.same[used]

    def encode(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, the bounds of each, and whether the original library was found to give the same."""
        data, bounds = texts.data, texts.bounds
        if self.by_word:
            filled = np.diff(bounds) > 0
            if self.prefix:
                data = np.insert(data, bounds[:-1][filled], 32)
                bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
            # To a model, a marker in the text is a space.
            space = (data == 32) | _markers(data)
            opens = space.copy()
            opens[1:] &= ~space[:-1]
            opens[bounds[:-1][filled]] = True
            starts = np.flatnonzero(opens)
            ends = np.append(starts[1:], len(data))
            units = ta.Words(ta.Texts(0, data, bounds), starts, ends, np.searchsorted(starts, bounds))
            ids, at, same = self._encode_words(units)
            return ids, at[units.bounds], ta.per_row(~same, units.bounds) == 0
        ids, at = self._encode_strings([data[a:b].tobytes().decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
        return ids, at, np.zeros(len(texts), bool)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, and the bounds of each; the space put before a text is gone."""
        data, at = _gather(self.piece_bytes, self.piece_ends, ids)
        ends = at[bounds]
        if self.prefix:
            first = ends[:-1][np.diff(ends) > 0]
            first = first[data[first] == 32]
            data = np.delete(data, first)
            ends = ends - np.searchsorted(first, ends)
        return data, ends


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists, one after the other, and the bounds of each."""
    return np.array(list(chain.from_iterable(lists)), np.int32), np.cumsum([0, *map(len, lists)])


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and bounds of consecutive parts as one."""
    sizes = [np.diff(bounds) for _, bounds in parts]
    return np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)]), np.cumsum(np.concatenate([[0], *sizes]).astype(np.int64))


def _gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` with the given numbers, one after the other, and their bounds."""
    lengths = np.diff(bounds)[which]
    at = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(at[-1]) + np.repeat(bounds[which] - at[:-1], lengths)], at


@lru_cache(maxsize=2)
def _built(model_file: bytes) -> PieceTokenizer:
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
    return PieceTokenizer(model_file)


def _encode(texts: ta.Texts, model_file: bytes) -> list:
    tokenizer = _built(model_file)
    ids, bounds, same = tokenizer.encode(texts)
    # Words do not settle texts that hold the marker, nor models whose texts cannot be cut into words.
    whole = texts.count(_markers(texts.data)) > 0 if tokenizer.by_word else np.ones(len(texts), bool)
    parts = np.split(ids, bounds[1:-1])
    for row in np.flatnonzero(whole):
        original = tokenizer.original.encode(texts.data[texts.bounds[row]:texts.bounds[row + 1]].tobytes().decode())
        same[row] = original == parts[row].tolist()
        parts[row] = np.array(original, ids.dtype)
    if whole.any():
        ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    data, ends = tokenizer.decode(ids, bounds)
    back = np.zeros(len(texts), bool)
    for row in range(len(texts)):
        text = texts.data[texts.bounds[row]:texts.bounds[row + 1]].tobytes()
        back[row] = data[ends[row]:ends[row + 1]].tobytes() == text
    return [np.diff(bounds), list_array(ids, bounds), back, same]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """All columns of ``documents``, and the struct ``encoded``.

    Its fields: ``n_tokens``, ``tokens`` (the ids), ``round_trip``, true if decoding gives the text
    back byte for byte, and ``as_original``, whether the ids equalled the SentencePiece library's; if
    not, the library's are used.  Models that normalise, and texts that hold the metaspace marker
    itself, can differ there.  Null and empty texts have no tokens.  A column ``encoded`` of the
    input is replaced.  ``model_path`` is read once, here; tasks get its content.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    encoded = per_text(lambda texts: _encode(texts, model.value), "n_tokens bigint, tokens array<int>, round_trip boolean, as_original boolean")
    return documents.withColumn("encoded", encoded("text"))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from the ``tokens`` of ``encoded``."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(T.StringType())
    def decode(tokens: pa.Array) -> pa.Array:
        ids = tokens.flatten().to_numpy().astype(np.int64)
        lengths = np.array([len(x) if x.is_valid else 0 for x in tokens], np.int64)
        data, ends = _built(model.value).decode(ids, np.concatenate([[0], np.cumsum(lengths)]))
        return pa.array([data[a:b].tobytes().decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return encoded.select("doc_id", decode("encoded.tokens").alias("text"))
