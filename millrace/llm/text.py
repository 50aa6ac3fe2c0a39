"""Convert text to byte buffers and word tokens in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from millrace.llm.arrays import sizes_to_offsets

# Words are delimited by ASCII whitespace: tab through carriage return, and space.
BLANKS = b"\t\n\x0b\x0c\r "
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 * 2**20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data``, without copying it, as an Arrow binary array delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _slices_by_size(sizes: np.ndarray, batch_bytes: int) -> Iterator[slice]:
    offsets = sizes_to_offsets(sizes)
    targets = np.linspace(
        0, offsets[-1], offsets[-1] // batch_bytes + 1, endpoint=False
    )
    bounds = np.unique([*np.searchsorted(offsets, targets), len(sizes)]).tolist()
    return map(slice, bounds, bounds[1:])


def batch_slices(texts: pa.Array, batch_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of similar byte size, each at most ``batch_bytes`` plus one text."""
    return _slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def batch_indices_by_length(
    texts: pa.Array, batch_bytes: int = SLICE_BYTES
) -> list[np.ndarray]:
    """Batch row indices in order of text length, so each batch can be processed in lockstep."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    order = np.argsort(sizes, kind="stable")
    return [order[rows] for rows in _slices_by_size(sizes[order], batch_bytes)]


def byte_mask_table(members: bytes) -> bytes:
    """Build a translation table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


class Words:
    """Dictionary-encoded, ASCII-lowercased word tokens for a batch of texts.

    ``vocabulary`` holds the distinct words as binary, ``codes`` each word's vocabulary index,
    ``offsets`` the bounds of each text within ``codes``, and ``starts`` each word's byte offset
    in the concatenated texts.
    """

    def __init__(self, texts: pa.Array, separators: bytes = BLANKS):
        data, self.byte_offsets = text_bytes(texts)
        raw = data.tobytes()
        is_separator = np.frombuffer(raw.translate(byte_mask_table(separators)), bool)
        is_start, is_end = ~is_separator, ~is_separator
        is_start[1:] &= is_separator[:-1]
        is_end[:-1] &= is_separator[1:]
        bounds = self.byte_offsets[
            (self.byte_offsets > 0) & (self.byte_offsets < len(data))
        ]
        is_start[bounds], is_end[bounds - 1] = (
            ~is_separator[bounds],
            ~is_separator[bounds - 1],
        )
        self.starts = np.flatnonzero(is_start)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        sizes = np.flatnonzero(is_end) + 1 - self.starts
        word_bytes = raw.translate(bytes(range(256)).lower(), separators)
        encoded = to_binary_array(
            word_bytes, sizes_to_offsets(sizes)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            self.codes
        ]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    batch_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to text batches of about ``batch_bytes``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        sub_batches = batch_indices_by_length(texts, batch_bytes)
        results = pa.concat_arrays(
            [func(texts.take(indices)) for indices in sub_batches]
        )
        return results.take(np.argsort(np.concatenate(sub_batches)))

    return arrow_udf(process_batch, return_type)
