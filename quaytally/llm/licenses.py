"""Detect license notices and SPDX identifier tags in full texts with a single Aho-Corasick pass."""

from __future__ import annotations

import re
from collections.abc import Mapping

import ahocorasick
from pyspark.sql import DataFrame

from quaytally.llm.batches import make_slice_udf
from quaytally.llm.columns import text_of, with_struct_fields
from quaytally.llm.license_expressions import (
    UNKNOWN,
    evaluate_expression,
    get_restriction_level,
)

# Maps common license notice phrases to license labels.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "apache license": "apache",
    "apache license version 2.0": "apache-2.0",
    "boost software license": "bsl-1.0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by-nc": "cc-by-nc",
    "cc by-nc-nd": "cc-by-nc-nd",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc0 1.0": "cc0-1.0",
    "creative commons attribution": "cc-by",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted, free of charge": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"
MALFORMED = "malformed"

_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
)
_SCAN_SCHEMA = """n_words long, matches array<struct<word: long, phrase: string, labels: array<string>>>,
    labels array<string>, score double"""


def scan_licenses(
    docs: DataFrame, *, notices: Mapping[str, str] = NOTICES, text_col: str = "text"
) -> DataFrame:
    """Scan each full text and add `n_words`, `matches`, sorted distinct `labels`, and `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII lowercased, so
    phrases match across punctuation and line breaks. Each match holds the zero-based index of its
    first `word`, the `phrase` and its `labels`. Matches are in text order and include overlaps.
    For an SPDX tag, the labels are the licenses in its expression, or `malformed`.

    `score` is the highest restriction level found, from 0 (no match, or public domain) to 1 (all
    rights reserved), ignoring phrases nested in a longer match. Null or empty texts have no
    matches. Rows are scanned independently in linear time. Existing columns with the same names
    are overwritten.
    """

    def init_scanner():
        scanner = _LicenseScanner(notices)
        return lambda batches: (
            list(map(scanner.scan, texts.to_pylist())) for texts in batches
        )

    return with_struct_fields(
        docs,
        make_slice_udf(init_scanner, _SCAN_SCHEMA)(text_of(text_col).cast("binary")),
    )


class _LicenseScanner:
    """Scans UTF-8 bytes for licenses, treating every non-ASCII byte as part of a word."""

    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            words = _words(phrase.encode())
            self._automaton.add_word(
                _join_and_pad(words), (b" ".join(words).decode(), len(words), label)
            )
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        words = _words(text)
        normalized = _join_and_pad(words)
        raw_matches = []
        prev_end = 0
        stop = 0
        tag_parser = None
        for end, (phrase, length, label) in self._automaton.iter(normalized):
            stop = stop + normalized.count(" ", prev_end, end)
            prev_end = end
            if label:
                labels, level = {label}, get_restriction_level(label)
            else:
                tag_parser = tag_parser or _SpdxTagParser(text)
                labels, level = tag_parser.expression_after(stop - 1)
            raw_matches.append((stop - length, -stop, phrase, sorted(labels), level))
        matches, score, max_stop = [], 0.0, 0
        for word_index, negative_stop, phrase, labels, level in sorted(raw_matches):
            matches.append((word_index, phrase, labels))
            if -negative_stop > max_stop:
                score = max(score, level)
                max_stop = -negative_stop
        return (
            len(words),
            matches,
            sorted({x for *_, labels in matches for x in labels}),
            score,
        )


class _SpdxTagParser:
    """Parses the expression after an SPDX tag, using the text with its punctuation intact."""

    def __init__(self, text: bytes):
        self._text = text.lower().decode("latin-1")
        self._word_ends = [
            match.end() for match in _WORD_PATTERN.finditer(text.lower())
        ]

    def expression_after(self, word_index: int) -> tuple[set[str], float]:
        start = self._word_ends[word_index]
        start += self._text.startswith(":", start)
        return evaluate_expression(self._text, start) or ({MALFORMED}, UNKNOWN)


def _words(text: bytes) -> list[bytes]:
    return text.lower().translate(_NON_WORD_TO_SPACE).split()


def _join_and_pad(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")
