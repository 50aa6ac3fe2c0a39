"""Exact substring deduplication of a corpus using suffix arrays.

A global suffix array would shuffle many times the corpus size. Instead, suffixes are bucketed so
that equal prefixes are co-located (``anchors``), and adjacent suffixes share their bytes in one
chunk. A bucket with a single chunk has no duplicates, so its text is never shuffled. The remaining
buckets are sorted (``deep_shallow``), which makes equal prefixes adjacent.

Duplicate word passages are found the same way, after encoding each word as its hash.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from millrace.functions.columns import quote_identifiers
from millrace.llm.anchors import anchor_position_count, split_anchored_chunks
from millrace.llm.arrays import block_slices, sizes_to_offsets, concat_ranges
from millrace.llm.deep_shallow import KEY_BYTES, sort_suffixes
from millrace.llm.tables import repartition_small_input, stored_result
from millrace.llm.text import Words, batch_slices, text_bytes
from millrace.operators.lookup import lookup_join
from millrace.session import materialize

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_CHUNK_LOCATION_COLUMNS = ["bucket", "start", "windows", "lead", "copies"]
# Maximum number of sub-chunks per chunk each time an oversized bucket is split.
_FAN_OUT = 8


@dataclass(frozen=True)
class _TextUnit:
    """The unit of lengths and spans. ``spell`` encodes texts using ``width`` bytes per unit."""

    spell: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    width: int


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of 64-bit word hashes and the offsets of each text in it."""
    hashes = [np.zeros(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for rows in batch_slices(texts):
        words = Words(texts[rows])
        hashes.append(words.hashes())
        counts[rows] = np.diff(words.offsets)
    data = np.concatenate(hashes)
    return data.view(np.uint8), sizes_to_offsets(counts) * data.itemsize


_BYTE = _TextUnit(text_bytes, 1)
_WORD = _TextUnit(_hashed_words, 8)


def _document_key() -> Column:
    """Build a join key from the id and text hash. Rows with equal keys have equal results."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("content")
    )


def _locate_chunks(texts: DataFrame, unit: _TextUnit, length: int) -> DataFrame:
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_iter = split_anchored_chunks(*unit.spell(batch["text"]), length)
            while blocks := list(itertools.islice(block_iter, 64)):
                chunks = {
                    name: np.concatenate([b[name] for b in blocks])
                    for name in blocks[0]
                }
                doc_keys = batch["owner"].take(chunks.pop("text"))
                yield pa.RecordBatch.from_pydict({"owner": doc_keys, **chunks})

    location_ddl = ", ".join(f"{name} long" for name in _CHUNK_LOCATION_COLUMNS)
    return texts.mapInArrow(
        locate, f"owner struct<id: long, content: long>, {location_ddl}"
    )


def _extract_chunks(
    texts: DataFrame, locations: DataFrame, unit: _TextUnit, length: int
) -> DataFrame:
    """Extract the bytes (``piece``) and hash (``digest``) of the chunk at each location."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = unit.spell(batch["text"])
            doc_indices = batch["places"].value_parent_indices().to_numpy()
            location_batch = pa.RecordBatch.from_struct_array(batch["places"].flatten())
            starts = offsets[doc_indices] + location_batch["start"].to_numpy()
            ends = starts + location_batch["windows"].to_numpy() + length - 1
            for block in block_slices(len(doc_indices), 8192):
                bounds = zip(starts[block].tolist(), ends[block].tolist())
                chunks = [data[start:end].tobytes() for start, end in bounds]
                yield (
                    location_batch[block]
                    .append_column("owner", batch["owner"].take(doc_indices[block]))
                    .append_column("piece", pa.array(chunks))
                    .append_column(
                        "digest", pa.array(map(xxhash.xxh3_128_digest, chunks))
                    )
                )

    doc_locations = locations.groupBy("owner").agg(
        collect_set(struct(*_CHUNK_LOCATION_COLUMNS)).alias("places")
    )
    schema = (
        locations.select(*_CHUNK_LOCATION_COLUMNS, "owner").schema.toDDL()
        + ", piece binary, digest binary"
    )
    return (
        lookup_join(texts, doc_locations, ["owner"], "inner")
        .mapInArrow(extract, schema)
        .drop("windows")
    )


def _sort_buckets(chunks: DataFrame, length: int, num_groups: int) -> DataFrame:
    """Return ``(digest, low, high)`` ranges of duplicate windows, given distinct chunks."""

    def find_duplicate_ranges(group: pa.Table) -> pa.Table:
        data, offsets = text_bytes(group["piece"].combine_chunks())
        counts = np.diff(offsets) - length + 1
        suffixes = concat_ranges(offsets[:-1], counts)
        # Equal windows have the same bucket and the same distance to the anchor.
        bucket = np.unique(group["bucket"].to_numpy(), return_inverse=True)[1]
        anchors = bucket * length + offsets[:-1] + group["lead"].to_numpy()
        ordered, tied = sort_suffixes(
            data, suffixes, np.repeat(anchors, counts) - suffixes, length
        )
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffixes] = np.repeat(group["copies"].to_numpy() > 1, counts)
        is_duplicate[ordered[tied]] = True
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        chunk_indices = np.searchsorted(offsets, boundaries[::2], "right") - 1
        low, high = boundaries.reshape(-1, 2).T - offsets[chunk_indices]
        return pa.table(
            {"digest": group["digest"].take(chunk_indices), "low": low, "high": high}
        )

    partitioned = chunks.withColumn("part", pmod("bucket", lit(num_groups)))
    return partitioned.groupBy("part").applyInArrow(
        find_duplicate_ranges, "digest binary, low long, high long"
    )


def _split_chunks(chunks: DataFrame, length: int, band_size: int) -> DataFrame:
    """Split chunks into sub-chunks of at most ``band_size`` windows, with the parent as ``owner``.

    Windows are banded by their distance to the anchor. The windows in a band share more bytes than
    those of the whole chunk, so hashing the shared bytes subdivides the bucket.
    """
    lead, band = col("lead"), col("band")
    last_lead = lead - (F.length("piece") - length)
    bands = explode(sequence(floor(last_lead / band_size), floor(lead / band_size)))
    max_lead = least(lead, (band + 1) * band_size - 1)
    min_lead = greatest(last_lead, band * band_size)
    shared_bytes = substring(
        "piece", lead - band * band_size + 1, length - band_size + 1
    )
    sub_chunk = substring("piece", lead - max_lead + 1, max_lead - min_lead + length)
    return chunks.withColumn("band", bands).select(
        col("digest").alias("owner"),
        xxhash64("bucket", band, shared_bytes).alias("bucket"),
        (lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        lit(1).cast("long").alias("copies"),
        sub_chunk.alias("piece"),
        unhex(sha2(sub_chunk, 256)).alias("digest"),
    )


def _repeated_windows(
    chunks: DataFrame, length: int, band_size: int, max_chunks: int
) -> DataFrame:
    """Return ``(owner, low, high)`` ranges of the start offsets of duplicate windows.

    Chunks are deduplicated before sorting. Buckets that still exceed ``max_chunks`` are split
    recursively; at a ``band_size`` of one, each bucket holds a single distinct window.
    """
    grouped = chunks.groupBy("digest", "bucket", "lead", "piece")
    distinct = materialize(grouped.agg(F.sum("copies").alias("copies")))
    bucket_sizes = distinct.groupBy("bucket").count()
    total_chunks, largest_size = (
        bucket_sizes.agg(F.sum("count"), F.max("count")).na.fill(0).first()
    )
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    num_groups = max(math.ceil(total_chunks / max_chunks), 8 * cores)
    if largest_size <= max_chunks or band_size == 1:
        ranges = _sort_buckets(distinct, length, num_groups)
    else:
        hot_buckets = materialize(
            bucket_sizes.filter(col("count") > max_chunks).select("bucket")
        )
        hot_chunks = distinct.join(hot_buckets, "bucket", "semi")
        band_size = math.ceil(band_size / _FAN_OUT)
        full_ranges = hot_chunks.filter("copies > 1").select(
            "digest", lit(0), F.length("piece") - length + 1
        )
        sub_chunks = materialize(_split_chunks(hot_chunks, length, band_size))
        ranges = _sort_buckets(
            distinct.join(hot_buckets, "bucket", "anti"), length, num_groups
        )
        ranges = ranges.union(full_ranges).union(
            _repeated_windows(sub_chunks, length, band_size, max_chunks)
        )
    matches = lookup_join(chunks, ranges, ["digest"], "inner")
    # A chunk with multiple copies is fully duplicated, so ``high`` equals its window count.
    high = col("start") + col("high") * col("copies")
    return matches.select(
        "owner", (col("start") + col("low")).alias("low"), high.alias("high")
    )


@stored_result
def _repeated_spans(
    docs: DataFrame, unit: _TextUnit, units: int, bucket_pieces: int
) -> DataFrame:
    """Return ``(owner, spans)`` for documents with a duplicate sequence of length ``units``."""
    length = units * unit.width
    texts = repartition_small_input(docs).select(_document_key().alias("owner"), "text")
    texts = texts.filter(octet_length("text") >= units)
    locations = materialize(_locate_chunks(texts, unit, length))
    candidate_buckets = (
        locations.groupBy("bucket")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = lookup_join(locations, candidate_buckets, ["bucket"], "inner")
    chunks = materialize(_extract_chunks(texts, candidates, unit, length))
    ranges = _repeated_windows(
        chunks, length, anchor_position_count(length), bucket_pieces
    ).distinct()
    # Ignore windows that are not aligned to a unit boundary.
    low = ceil(col("low") / unit.width)
    high = ceil(col("high") / unit.width)
    aligned = ranges.filter(low < high)
    spans = aligned.select("owner", low.alias("start"), (high + units - 1).alias("end"))
    doc_window = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("gap", col("start") > prev_max_end)
    merged = spans.withColumn("span", count_if("gap").over(doc_window)).groupBy(
        "owner", "span"
    )
    merged = merged.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("s")
    )
    return merged.groupBy("owner").agg(sort_array(collect_list("s")).alias("spans"))


def find_repeats(
    docs: DataFrame,
    length: int = 400,
    bucket_pieces: int = 2048,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans``: maximal byte ranges ``[start, end)`` covered by duplicate substrings.

    A substring of ``length`` UTF-8 bytes is a duplicate if it also occurs at another position, in
    the same or another row. Occurrences may overlap but never cross rows. Each task sorts about
    ``bucket_pieces`` chunks at a time, each shorter than twice ``length``.

    If ``passage_words`` is set, also add ``repeated_passages``: the maximal word ranges
    ``[start, end)`` covered by duplicate sequences of that many words, regardless of byte length.
    Words are compared as 64-bit hashes after ASCII lowercasing, ignoring whitespace between them.

    Null and short texts have no spans. Identical rows count as duplicates of each other. ``doc_id``
    may be null or non-unique. Input columns are preserved unless an output column replaces them.
    """
    if length < KEY_BYTES:
        raise ValueError(f"length must be at least {KEY_BYTES}")
    searches = {"removed_spans": (_BYTE, length)}
    if passage_words is not None:
        if passage_words < 1:
            raise ValueError("passage_words must be at least 1")
        searches["repeated_passages"] = (_WORD, passage_words)
    docs = docs.drop(*searches)
    result = docs.select(
        _document_key().alias("owner"),
        struct(*quote_identifiers(docs.columns)).alias("d"),
    )
    for name, (unit, units) in searches.items():
        spans = _repeated_spans(docs, unit, units, bucket_pieces).withColumnRenamed(
            "spans", name
        )
        result = lookup_join(result, spans, ["owner"], stored=True)
    empty_spans = array().cast(_SPANS_SCHEMA)
    return result.select(
        "d.*", *(coalesce(name, empty_spans).alias(name) for name in searches)
    )


def _remove_spans(
    text: Column, spans: Column, postprocess: Callable[[bytes], bytes]
) -> Column:
    """Return the bytes of ``text`` outside ``spans``, applying ``postprocess`` to each segment."""

    def remove(data: bytes, ranges: list[dict]) -> bytes:
        bounds = [
            0,
            *(pos for span in ranges for pos in (span["start"], span["end"])),
            len(data),
        ]
        return b"".join(
            postprocess(data[a:b]) for a, b in zip(bounds[::2], bounds[1::2])
        )

    @arrow_udf("binary")
    def remove_all(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [data and remove(data, ranges) for data, ranges in pairs], pa.binary()
        )

    data = coalesce(text, lit("")).cast("binary")
    return coalesce(remove_all(when(size(spans) > 0, data), spans), data)


def count_removed_bytes(spans: Column) -> Column:
    """Return the number of bytes covered by ``spans``."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def count_repeated_words(passages: Column) -> Column:
    """Return the number of words covered by ``passages``."""
    return count_removed_bytes(passages)


def kept_bytes(text: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``text`` outside ``spans``. Null text is treated as empty."""
    return _remove_spans(text, spans, bytes)


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by ``find_repeats`` and drop rows that become empty as a result.

    Characters split by a span boundary are also removed, so the text stays valid UTF-8. Rows with
    no spans are unchanged. ``n_chars``, if present, is updated to match the new text.
    """
    annotated = find_repeats(
        docs.withColumnRenamed("removed_spans", "_own_spans"), **options
    )
    spans = col("removed_spans")
    remaining = _remove_spans(
        col("text"), spans, lambda segment: segment.decode(errors="ignore").encode()
    )
    has_spans = size(spans) > 0
    annotated = annotated.filter(
        ~has_spans | (count_removed_bytes(spans) < octet_length("text"))
    )
    deduped = annotated.withColumn(
        "text", when(has_spans, remaining.cast("string")).otherwise(col("text"))
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", when(has_spans, F.length("text")).otherwise(deduped.n_chars)
        )
    return deduped.drop("removed_spans").withColumnRenamed(
        "_own_spans", "removed_spans"
    )
