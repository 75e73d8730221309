"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from quaytally.llm.batches import encode_by_word, make_slice_udf
from quaytally.llm.columns import named, text_of

ID_BYTES = 4
_END_OF_CYRILLIC = 0x500
# ASCII punctuation, excluding the apostrophe and the opening brackets used by special tokens.
_CLOSING_MARKS = re.escape('!"#$%&()*+,-./:;=>?@\\]^_`{|}~')
_ENDING_CACHE_SIZE = 4096
_PROBE_TEXT = " One, two\t3\n\nfour's  (five) \r\x0b\x0c SIX?! seven_ "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into chunks of at most `max_tokens`.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32, the layout that training data loaders memory-map).
    `tokenizer_file` is the path to a Hugging Face tokenizers JSON file on the driver.

    Null or empty text produces one chunk containing only `end_id`, and long texts are never
    truncated. Every row is tokenized, including duplicates and rows with a null id. Other columns
    are dropped.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = _ids_to_bytes([end_id])
    bytes_per_chunk = max_tokens * ID_BYTES

    def chunk_ids(ids: bytes) -> list[bytes]:
        ids += eos_bytes
        return [
            ids[pos : pos + bytes_per_chunk]
            for pos in range(0, len(ids), bytes_per_chunk)
        ]

    def make_batch_fn():
        encoder = _Encoder(tokenizer_json)
        return lambda batches: (
            list(map(chunk_ids, batch)) for batch in encoder.encode(batches)
        )

    chunks = make_slice_udf(make_batch_fn, "array<binary>")(text_of(text_col))
    return (
        docs.select(named(id_col).alias("doc_id"), chunks.alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * max_tokens).alias("start"),
            (length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


class _Encoder:
    """Encodes text using two fast paths, each enabled only if it matches the tokenizer on a probe.

    If the tokenizer discards whitespace, each distinct word is encoded once. If it also normalizes
    letters independently and splits them from punctuation, alphabetic words go directly to the
    model. This skips normalization and pre-tokenization, two thirds of the library's runtime.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._ending = lru_cache(_ENDING_CACHE_SIZE)(self._whole)
        self._letters = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            if len(self._units(f"a{letter}a")) == 1:
                self._letters[ord(letter)] = "".join(self._units(letter))
        letters = "".join(map(chr, self._letters))
        # Words never contain a space; it is only there to keep the character class non-empty.
        self._plain = re.compile(f"([{letters} ]+)([{_CLOSING_MARKS}]*)").fullmatch
        added = (
            f"a{token}" for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_words = [*_PROBE_TEXT.split(), f"{letters}.", *added]
        if self._words(probe_words) != list(map(self._whole, probe_words)):
            self._plain = lambda word: None
        self._by_word = self._whole(_PROBE_TEXT) == b"".join(
            self._words(_PROBE_TEXT.split())
        )
        if self._by_word and hasattr(self._model, "_resize_cache"):
            # Words are already deduplicated, so the library's cache would only add overhead.
            self._model._resize_cache(0)

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[list[bytes]]:
        if not self._by_word:
            return (
                [self._whole(text) for text in texts.to_pylist()] for texts in batches
            )
        encoded = encode_by_word(map(pc.ascii_split_whitespace, batches), self._words)
        return (ids.to_pylist() for ids in encoded)

    def _whole(self, text: str) -> bytes:
        return _ids_to_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _words(self, words: list[str]) -> list[bytes]:
        """Encode sorted words, reusing ids when neighbours differ only in trailing punctuation."""
        encoded, stem, stem_ids = [], None, b""
        for word in words:
            match = self._plain(word)
            if match and match[1] != stem:
                stem = match[1]
                tokens = self._model.tokenize(stem.translate(self._letters))
                stem_ids = _ids_to_bytes([token.id for token in tokens])
            encoded.append(
                stem_ids + self._ending(match[2]) if match else self._whole(word)
            )
        return encoded

    def _units(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the strings passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [unit for unit, _ in splitter.pre_tokenize_str(text)]
        )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
