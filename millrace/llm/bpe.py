"""Byte-level BPE tokenization using backtracking instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes. The encoder therefore takes the longest matching token, checks it against the
previous token, and backtracks to shorter tokens at a dead end. Only one valid sequence reaches any
position, so each position is ruled out at most once and encoding runs in linear time.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size

from millrace.llm.arrays import (
    block_slices,
    list_array,
    sizes_to_offsets,
    struct_array,
    unpack_lists,
)
from millrace.llm.pretokenize import piece_offsets
from millrace.llm.tables import repartition_small_input, with_struct_fields
from millrace.llm.text import to_binary_array, batch_slices, text_bytes

# Encoder cache limits: entries per cache, and the size in bytes of a cached piece.
_CACHE_MAX_ENTRIES = 2**19
_CACHE_MAX_KEY_BYTES = 48


def _unicode_to_byte_map() -> dict[int, int]:
    """Map the code points used in vocabulary files to bytes.

    Printable bytes represent themselves, and the rest use code points starting at 256.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=256))


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        and not (spec["model"].get("dropout") or spec["model"].get("ignore_merges"))
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: concatenated token bytes, their offsets, and the merge rules.

    ``merges`` has one ``(left, right, token)`` row per merge, in rank order. ``specials`` holds the
    special tokens, which are matched as whole strings wherever they occur.
    """

    data: bytes
    offsets: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a byte-level BPE tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_decoder = _unicode_to_byte_map()
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        bytes_by_id = {
            vocab[token]: token.translate(byte_decoder).encode("latin-1", "replace")
            for token in vocab
        }
        bytes_by_id |= {token_id: data for data, token_id in specials.items()}
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        )
        return cls(
            b"".join(tokens), sizes_to_offsets(list(map(len, tokens))), merges, specials
        )

    def tokens(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        return to_binary_array(self.data, self.offsets)


class Encoder:
    """Backtracking BPE encoder built on an Aho-Corasick automaton and merge lookup tables."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens().to_pylist()
        merges = vocabulary.merges.tolist()
        self._sizes = [len(token) for token in tokens]
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = [(-1, token, token) for token in range(len(tokens))]
        for rank, (left, right, token) in enumerate(merges):
            self._origins[token] = (rank, left, right)
        self._automaton = ahocorasick.Automaton()
        for token, data in enumerate(tokens):
            if len(data) == 1 or self._origins[token][0] >= 0:
                self._automaton.add_word(data.decode("latin-1"), (len(data) - 1, token))
        self._automaton.make_automaton()
        self._shorter = [
            self._longest_beginning(data[:-1].decode("latin-1")) for data in tokens
        ]
        self._compatible: list[dict[int, bool]] = [{} for _ in tokens]
        self._pairs_known = 0
        self._specials = vocabulary.specials
        self._packed = {
            data: array("i", [token_id]).tobytes()
            for data, token_id in self._specials.items()
        }

    def _longest_beginning(self, text: str) -> int:
        while text and text not in self._automaton:
            text = text[:-1]
        return self._automaton.get(text)[1] if text else -1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenated bytes of two tokens as the same two tokens.

        Their merges are undone in reverse order. The subtokens on either side of the boundary must
        never form a pair that would have merged before the merge just undone.
        """
        rank_limit = len(self._rank_of_pair)
        while self._rank_of_pair.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the BPE token ids for one pre-tokenized piece."""
        sizes = self._sizes
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        longest_match = [-1] * (len(piece) + 1)
        is_dead_end = bytearray(len(piece) + 1)
        for end, (distance_to_start, token) in self._automaton.iter(
            piece.decode("latin-1")
        ):
            longest_match[end - distance_to_start] = token
        tokens, pos, token = [], 0, longest_match[0]
        while pos < len(piece):
            if token < 0:
                is_dead_end[pos] = True
                pos -= sizes[tokens[-1]]
                token = prefix_tokens[tokens.pop()]
                continue
            is_valid = not is_dead_end[pos + sizes[token]]
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache[tokens[-1]].get(token)) is None
            ):
                is_valid = self._stay_apart(tokens[-1], token)
                if self._pairs_known < _CACHE_MAX_ENTRIES:
                    pair_cache[tokens[-1]][token] = is_valid
                    self._pairs_known += 1
            if is_valid:
                tokens.append(token)
                pos += sizes[token]
                token = longest_match[pos]
            else:
                token = prefix_tokens[token]
        return tokens

    def _pack(self, piece: bytes) -> bytes:
        packed = array("i", self.encode_piece(piece)).tobytes()
        if (
            len(piece) <= _CACHE_MAX_KEY_BYTES
            and len(self._packed) < _CACHE_MAX_ENTRIES
        ):
            self._packed[piece] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece only once."""
        data, offsets = text_bytes(texts)
        piece_boundaries = piece_offsets(data, offsets, self._specials)
        pieces = to_binary_array(data, piece_boundaries).dictionary_encode()
        get_cached = self._packed.get
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [get_cached(piece) or self._pack(piece) for piece in distinct_pieces],
            pa.binary(),
        )
        id_bytes, byte_offsets = text_bytes(packed.take(pieces.indices))
        return list_array(
            byte_offsets[np.searchsorted(piece_boundaries, offsets)] // 4,
            id_bytes.view(np.int32),
        )


def decode_lists(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text, skipping unknown ids and replacing invalid UTF-8."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    tokens = vocabulary.tokens()
    data, byte_offsets = text_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    texts = to_binary_array(data, byte_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def decoded_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. Null decodes to an empty string."""

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        batches = [
            decode_lists(id_lists[rows], vocabulary)
            for rows in block_slices(len(id_lists), 512)
        ]
        return pa.concat_arrays(batches)

    return decode(ids)


def _encode_column(
    docs: DataFrame,
    vocabulary: Vocabulary,
    postprocess: Callable[[pa.ListArray], pa.Array],
    return_type: str,
) -> Column:
    """Tokenize the ``text`` column and apply ``postprocess`` to the token ids."""
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": vars(vocabulary)}
    )

    @arrow_udf(return_type)
    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so cache the encoder and its tables there.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                Vocabulary(**broadcast_state.value["vocabulary"])
            )
        encoder = broadcast_state.value["encoder"]
        return pa.concat_arrays(
            [postprocess(encoder.encode(texts[rows])) for rows in batch_slices(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not rerun it for every expression that uses it.
    return encode.asNondeterministic()(make_valid_utf8("text"))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text, without inserting extra tokens.

    Null and empty texts have no tokens, and invalid UTF-8 is treated as replacement characters.
    Rows are encoded independently. Columns with the same names are overwritten; others are kept.
    """
    ids = _encode_column(docs, vocabulary, lambda id_lists: id_lists, "array<int>")
    encoded_df = repartition_small_input(docs).withColumn("token_ids", ids)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    Ids are packed as little-endian unsigned 32-bit integers, the format that trainers read. Edge
    cases are handled as in ``encode_documents``.
    """

    def pack_and_decode(id_lists: pa.ListArray) -> pa.StructArray:
        ids, offsets = unpack_lists(id_lists)
        packed = to_binary_array(ids.astype("<u4"), 4 * offsets).cast(pa.binary())
        decoded = decode_lists(id_lists, vocabulary)
        return struct_array(
            n_tokens=np.diff(offsets), packed_ids=packed, decoded=decoded
        )

    schema = "n_tokens long, packed_ids binary, decoded string"
    round_trip_df = repartition_small_input(docs).withColumn(
        "decoded", _encode_column(docs, vocabulary, pack_and_decode, schema)
    )
    return with_struct_fields(
        round_trip_df, col("decoded"), ["n_tokens", "packed_ids", "decoded"]
    )
