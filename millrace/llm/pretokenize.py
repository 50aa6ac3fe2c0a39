"""Pre-tokenization: split text into pieces that a byte-level tokenizer encodes independently.

The splits match ``SPLIT_PATTERN`` but are computed with vectorized operations on character classes.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
from tokenizers import Regex, normalizers

from millrace.llm.arrays import concat_ranges

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CONTRACTIONS = [
    part.encode() for part in SPLIT_PATTERN.split("|") if part.startswith("'")
]
_WHITESPACE_CLASS = 3
_CHAR_CLASS_PATTERNS = {1: r"\p{L}", 2: r"\p{N}", _WHITESPACE_CLASS: r"\s"}


def _classify_characters(characters: str) -> np.ndarray:
    """Return each character's class (0 for other), using the ``tokenizers`` Unicode tables."""
    classes = np.zeros(len(characters), np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        unmatched = set(
            normalizers.Replace(Regex(pattern + "+"), "").normalize_str(characters)
        )
        classes[[character not in unmatched for character in characters]] = char_class
    return classes


def _classify_bytes(data: np.ndarray, raw: bytes) -> np.ndarray:
    """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
    ascii_classes = _classify_characters(bytes(range(128)).decode()).tobytes()
    classes = np.frombuffer(
        bytearray(raw.translate(ascii_classes + bytes(128))), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    codepoints = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup = np.zeros(codepoints.max(initial=0) + 1, np.uint8)
    lookup[unique_codepoints] = _classify_characters(
        "".join(map(chr, unique_codepoints))
    )
    classes[non_ascii] = np.repeat(
        lookup[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
    )
    return classes


def _special_token_spans(
    raw: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    present = sorted(
        (token for token in special_tokens if token in raw), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present)))
    bounds = zip(offsets, offsets[1:]) if present else ()
    spans = [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(raw, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def piece_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the piece boundary offsets for the texts in ``data``. A special token is one piece."""
    raw = data.tobytes()
    classes = _classify_bytes(data, raw)
    spans = _special_token_spans(raw, offsets, special_tokens)
    # Matches and lookaheads never cross a text or special-token boundary.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spans] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a plain space, attach
    # it to the following piece.
    is_whitespace = classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], start=1):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[data[matches + i] == byte]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    is_start[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
    return np.flatnonzero(is_start)
