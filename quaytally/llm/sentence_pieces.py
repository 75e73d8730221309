"""Encode and decode text with a SentencePiece BPE model.

A sequence of pieces is a valid BPE encoding if and only if re-encoding each adjacent pair in
isolation yields the same pair. Every prefix of a text therefore has exactly one possible last
piece: the one that ends there and is compatible with the preceding piece. An Aho-Corasick automaton
finds the candidates ending at each position, a dynamic programming (DP) table stores the compatible
one, and backtracking recovers the ids. This runs in linear time. The sentencepiece library is only
used to parse the model and normalize the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from quaytally.llm.batches import encode_by_word, make_slice_udf
from quaytally.llm.columns import named, text_of, with_struct_fields

SPACE = "▁"
_MAX_CACHE_ENTRIES = 400_000
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    docs: DataFrame, model_file: str, *, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Add `ids_col` with each text's token ids, matching sentencepiece without BOS or EOS ids.

    Null or empty text produces an empty array. Rows are encoded independently, without truncation,
    and an existing `ids_col` is overwritten. `model_file` is a local path on the driver.
    """
    model = _read_model(model_file)
    encode_udf = make_slice_udf(lambda: PieceEncoder(model).encode, "array<int>")
    return docs.withColumn(ids_col, encode_udf(text_of(text_col)))


def decode_pieces(
    encoded_df: DataFrame,
    model_file: str,
    *,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add `text_col` with the decoded text of each id array, matching sentencepiece.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode as the
    unknown piece. An existing `text_col` is overwritten.
    """
    model = _read_model(model_file)
    decode_udf = make_slice_udf(lambda: PieceDecoder(model).decode, "string")
    return encoded_df.withColumn(text_col, decode_udf(named(ids_col)))


def round_trip(
    docs: DataFrame, model_file: str, *, text_col: str = "text"
) -> DataFrame:
    """Add `ids` (as in `encode_pieces`) and their `decoded` text to show where a model is lossy.

    Both steps run in one Python worker. Chaining the two functions would use two workers per task.
    """
    model = _read_model(model_file)

    def make_batch_fn():
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)
        return lambda batches: (
            [(ids, decoder.text_of(ids)) for ids in encoded]
            for encoded in encoder.encode(batches)
        )

    round_trip_udf = make_slice_udf(make_batch_fn, "ids array<int>, decoded string")
    return with_struct_fields(docs, round_trip_udf(text_of(text_col)))


class PieceEncoder:
    """Encodes text to token ids using a DP table of the last piece of each prefix."""

    def __init__(self, model: bytes):
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        for piece_id, entry in enumerate(_parse_model(model).pieces):
            packed = piece_id.to_bytes(4, "little")
            if entry.type == entry.NORMAL:
                self._scores[entry.piece], self._ids[entry.piece] = entry.score, packed
            elif entry.type == entry.BYTE:
                self._byte_ids[int(entry.piece[1:-1], 16)] = packed
            elif entry.type == entry.UNKNOWN:
                self._unknown = piece_id
        self._automaton = ahocorasick.Automaton()
        for piece in {*self._scores, *"".join(self._scores)}:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        # Words can be encoded independently as long as no piece spans a word boundary.
        self._by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self._scores)
        self._compatible = _BoundedCache(self._stay_apart)
        self._histories = _BoundedCache(self._merge_history)

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[list[np.ndarray]]:
        """Yield the token ids for each batch of texts."""
        for packed in encode_by_word(map(self._split, batches), self._encode_words):
            yield [self._unpack(ids) for ids in packed.to_pylist()]

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Normalize texts and, if encoding by word, split before each run of `SPACE` markers.

        Normalized text contains no ASCII spaces, so they are safe to use as the delimiter.
        """
        normed = map(self._normalize, texts.to_pylist())
        if self._by_word:
            normed = (
                t.replace(SPACE, f" {SPACE}").replace(f"{SPACE} ", SPACE)
                for t in normed
            )
        return pc.split_pattern(pa.array(normed, pa.string()), " ")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode sorted words, reusing DP entries for the prefix shared with the previous word."""
        # last_piece[i] is the last piece of word[:i]. It is empty for the empty prefix and after
        # a character that does not occur in any piece.
        last_piece = [""]
        prev_word = ""
        compatible = self._compatible
        encoded = []
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            last_piece[prefix_len + 1 :] = [""] * (len(word) - prefix_len)
            for pos, piece in self._automaton.iter(word):
                if pos >= prefix_len and not last_piece[pos + 1]:
                    if compatible[last_piece[pos + 1 - len(piece)], piece]:
                        last_piece[pos + 1] = piece
            encoded.append(self._read_backwards(word, last_piece))
            prev_word = word
        return encoded

    def _read_backwards(self, word: str, last_piece: list[str]) -> bytes:
        ids, end = [], len(word)
        while end:
            piece = last_piece[end] or word[end - 1]
            ids.append(self._ids.get(piece) or self._spell(piece))
            end -= len(piece)
        return b"".join(ids[::-1])

    def _unpack(self, packed: bytes) -> np.ndarray:
        """Unpack token ids from bytes, collapsing consecutive unknown ids into one."""
        ids = np.frombuffer(packed, "<i4")
        if self._byte_ids:
            return ids
        is_unknown = ids == self._unknown
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def _spell(self, character: str) -> bytes:
        if not self._byte_ids:
            return self._unknown.to_bytes(4, "little")
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same two pieces.

        Replays the merges within both pieces in score order, leftmost first on ties, and returns
        False as soon as a merge across the boundary would take priority.
        """
        left, right = pair
        if not left or not self._histories[right]:
            return bool(self._histories[right])
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step in building `piece`.

        Returns an empty list if BPE merges cannot produce the piece from its characters.
        """
        symbols, history = list(piece), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history if len(symbols) == 1 else []
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class PieceDecoder:
    """Decodes token ids to text."""

    def __init__(self, model: bytes):
        proto = _parse_model(model)
        self._pieces = proto.pieces
        self._strips_all = proto.normalizer_spec.remove_extra_whitespaces
        self._strips = proto.normalizer_spec.add_dummy_prefix or self._strips_all
        self._surfaces = np.full(len(proto.pieces), b"", object)
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == entry.NORMAL:
                self._surfaces[piece_id] = entry.piece.replace(SPACE, " ").encode()
            elif entry.type == entry.BYTE:
                self._surfaces[piece_id] = bytes([int(entry.piece[1:-1], 16)])
            elif entry.type == entry.UNKNOWN:
                self._surfaces[piece_id] = proto.trainer_spec.unk_surface.encode()
                self._unknown = piece_id

    def decode(self, batches: Iterable[pa.ListArray]) -> Iterator[list[str]]:
        """Yield the decoded texts for each batch of id lists."""
        for id_lists in batches:
            yield [
                (
                    self.text_of(ids.values.fill_null(-1).to_numpy())
                    if ids.is_valid
                    else ""
                )
                for ids in id_lists
            ]

    def text_of(self, ids: np.ndarray) -> str:
        """Decode one id sequence, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        surfaces = self._surfaces[ids].tolist()
        for pos, piece_id in enumerate(ids if self._strips else ()):
            has_leading_space = self._pieces[piece_id].piece.startswith(SPACE)
            surfaces[pos] = surfaces[pos][has_leading_space:]
            if surfaces[pos] or (has_leading_space and not self._strips_all):
                break
        data = b"".join(surfaces)
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)


class _BoundedCache(dict):
    """Memoizes a function and evicts all entries when the size limit is reached."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value
        return value


def _parse_model(model: bytes):
    return sentencepiece_model_pb2.ModelProto.FromString(model)


def _read_model(model_file: str) -> bytes:
    model = Path(model_file).read_bytes()
    proto = _parse_model(model)
    unsupported = any(
        entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in proto.pieces
    )
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE or unsupported:
        raise ValueError(
            f"{model_file} is no BPE model, or has user-defined or unused pieces."
        )
    return model
