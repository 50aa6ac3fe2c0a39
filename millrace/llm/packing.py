"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.arrays import list_array, sizes_to_offsets, unpack_lists
from millrace.llm.tables import stored_result
from millrace.session import materialize

_PIECE_COLUMNS = ["doc_id", "piece", "token_start", "n_tokens"]
_PACKED_SCHEMA = (
    "doc_id long, piece long, token_start long, n_tokens long, "
    "sequence_id long, sequence_offset long, sequence_tokens long, sequence_length long"
)
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids array<int>, "
    "pieces array<struct<doc_id: long, piece: long, token_start: long, n_tokens: long>>"
)


def sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096)
) -> dict[int, float]:
    """Return each length's cost: fixed overhead plus linear token and quadratic attention terms."""
    return {length: 64 + length + length**2 / 2**17 for length in lengths}


def best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return each item's bin id and offset in that bin. ``sizes`` must be in descending order.

    Each item goes into the open bin it fits most tightly. If none fits, a new bin is opened at the
    length with the lowest cost per expected token. Expected tokens are the item's own, plus those
    of the remaining items that fit alongside it and exceed the free capacity of the open bins.
    """
    negated_sizes = [-size for size in sizes]
    suffix_sums = [*itertools.accumulate(reversed(sizes), initial=0)][::-1]
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, bin_loads, total_free = [], [], [], 0

    def cost_per_token(length: int, i: int) -> tuple[float, int]:
        gap = length - sizes[i]
        fitting_tokens = suffix_sums[bisect.bisect_left(negated_sizes, -gap, i + 1)]
        return (
            costs[length] / (sizes[i] + min(gap, max(fitting_tokens - total_free, 0))),
            length,
        )

    for i, size in enumerate(sizes):
        best_idx = bisect.bisect_left(open_bins, (size, 0))
        if best_idx < len(open_bins):
            capacity, bin_id = open_bins.pop(best_idx)
        else:
            _, capacity = min(
                cost_per_token(length, i) for length in costs if length >= size
            )
            bin_id, total_free = len(bin_loads), total_free + capacity
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        total_free -= size
        if capacity > size:
            bisect.insort(open_bins, (capacity - size, bin_id))
    return bin_ids, offsets


def downsize_bins(bin_loads: np.ndarray, costs: Mapping[int, float]) -> np.ndarray:
    """Return the cheapest allowed length that fits each bin's contents."""
    lengths = np.array(sorted(costs, key=lambda length: (costs[length], length)))
    return lengths[(lengths >= bin_loads[:, None]).argmax(axis=1)]


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    return costs


def _split_and_shard(
    docs: DataFrame, max_length: int, shard_pieces: int
) -> tuple[DataFrame, int]:
    """Split ``docs(doc_id, n_tokens)`` and return the hash-sharded pieces and the shard count."""
    total = greatest(col("n_tokens").cast("long"), lit(0))
    sized = docs.withColumns({"doc_id": col("doc_id").cast("long"), "total": total})
    sized = materialize(
        sized.drop("n_tokens").withColumn("row", monotonically_increasing_id())
    )
    n_pieces = greatest(ceil(col("total") / max_length), lit(1))
    n_shards = math.ceil((sized.agg(F.sum(n_pieces)).first()[0] or 1) / shard_pieces)
    start = col("piece") * max_length
    pieces = sized.withColumn(
        "piece", explode(sequence(lit(0), n_pieces - 1))
    ).withColumns(
        {
            "token_start": start,
            "n_tokens": least(col("total") - start, lit(max_length)),
            "shard": pmod(xxhash64("row", "piece"), lit(n_shards)),
        }
    )
    return pieces.drop("total", "row"), n_shards


def _pack_shard(shard: pa.Table, n_shards: int, costs: Mapping[int, float]) -> pa.Table:
    """Assign a sequence id and offset to each piece in a shard."""
    shard = shard.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    sizes = shard["n_tokens"].to_numpy()
    bin_ids, offsets = map(np.array, best_fit(sizes.tolist(), costs))
    bin_loads = np.bincount(bin_ids, sizes).astype(np.int64)
    return pa.table(
        {name: shard[name] for name in shard.column_names if name != "shard"}
        | {
            "sequence_id": bin_ids * n_shards + shard["shard"][0].as_py(),
            "sequence_offset": offsets,
            "sequence_tokens": bin_loads[bin_ids],
            "sequence_length": downsize_bins(bin_loads, costs)[bin_ids],
        }
    )


def _assemble_sequences(packed: pa.Table, pad_id: int) -> pa.Table:
    """Concatenate the tokens of packed pieces into padded sequences."""
    packed = packed.sort_by(
        [("sequence_id", "ascending"), ("sequence_offset", "ascending")]
    )
    start_rows = np.flatnonzero(packed["sequence_offset"].to_numpy() == 0)
    token_counts = packed["sequence_tokens"].to_numpy()[start_rows]
    lengths = packed["sequence_length"].to_numpy()[start_rows]
    tokens, _ = unpack_lists(packed["token_ids"].combine_chunks())
    padded = np.insert(
        tokens, np.repeat(np.cumsum(token_counts), lengths - token_counts), pad_id
    )
    pieces = packed.select(_PIECE_COLUMNS).to_struct_array().combine_chunks()
    return pa.table(
        {
            "sequence_id": packed["sequence_id"].take(start_rows),
            "n_tokens": token_counts,
            "token_ids": list_array(sizes_to_offsets(lengths), padded),
            "pieces": list_array(np.append(start_rows, len(packed)), pieces),
        }
    )


@stored_result
def pack_documents(
    docs: DataFrame, costs: Mapping[int, float] | None = None, shard_pieces: int = 8192
) -> DataFrame:
    """Pack all tokens of ``docs(doc_id, n_tokens)`` into sequences, returning one row per piece.

    ``costs`` maps each allowed sequence length to its cost. Only documents over the maximum length
    are split, into full-length pieces and a remainder. Each row assigns ``n_tokens`` tokens
    starting at ``token_start`` to ``sequence_offset`` in sequence ``sequence_id``, which holds
    ``sequence_tokens`` tokens and is padded to ``sequence_length``. Pieces are hash-partitioned
    into shards of about ``shard_pieces`` pieces, which are packed independently.

    A document with a null or zero token count gets one empty piece with no sequence. Duplicate rows
    and null ids are packed normally. Ties in size are broken by id. Other columns are ignored.
    """
    costs = _validate_costs(costs)
    pieces, n_shards = _split_and_shard(
        docs.select("doc_id", "n_tokens"), max(costs), shard_pieces
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, n_shards, costs)

    packed = (
        pieces.where("n_tokens > 0").groupBy("shard").applyInArrow(pack, _PACKED_SCHEMA)
    )
    return packed.unionByName(
        pieces.where("n_tokens = 0").drop("shard"), allowMissingColumns=True
    )


@stored_result
def pack_tokens(
    docs: DataFrame,
    pad_id: int,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 2048,
) -> DataFrame:
    """Pack ``docs(doc_id, token_ids)`` like ``pack_documents``, returning one row per sequence.

    Each row's ``token_ids`` holds ``n_tokens`` tokens, right-padded with ``pad_id`` to an allowed
    length. ``pieces`` lists their sources in order, giving a trainer the attention boundaries.
    Each token is shuffled once, and a task holds about ``shard_pieces`` pieces.

    Documents with null or empty ``token_ids`` are dropped, and null tokens are skipped. Duplicate
    rows and null ids are packed normally. Other columns are ignored.
    """
    costs = _validate_costs(costs)
    ids = array_compact(col("token_ids").cast("array<int>")).alias("token_ids")
    sized = docs.select("doc_id", ids).withColumn("n_tokens", array_size("token_ids"))
    pieces, n_shards = _split_and_shard(sized, max(costs), shard_pieces)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCES_SCHEMA))

    def pack(shard: pa.Table) -> pa.Table:
        return _assemble_sequences(_pack_shard(shard, n_shards, costs), pad_id).cast(
            schema
        )

    piece_tokens = F.slice("token_ids", col("token_start") + 1, col("n_tokens"))
    non_empty_pieces = pieces.where("n_tokens > 0").withColumn(
        "token_ids", piece_tokens
    )
    return non_empty_pieces.groupBy("shard").applyInArrow(pack, _SEQUENCES_SCHEMA)
