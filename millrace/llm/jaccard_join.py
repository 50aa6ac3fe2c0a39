"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Unrelated texts are all at distance 1 from each other, so pivots alone cannot separate them. The
corpus is therefore first partitioned into regions by signature (``shingles.signatures``), such that
every matching pair shares a region. Matches are then found by splitting regions around pivots
(``voronoi``): in Spark while a region is too large for one task, and within the task after that.

Region members are rows of ``(region, doc_id, hub, shingles)``. The hub is a document known to be in
the same connected component, initially the member itself. Members sharing a hub are not compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from millrace.functions.columns import quote_identifiers
from millrace.llm import voronoi
from millrace.llm.arrays import (
    list_array,
    sizes_to_offsets,
    union_components,
    unpack_lists,
)
from millrace.llm.components import with_components
from millrace.llm.shingles import shingle_sets, signatures
from millrace.llm.tables import (
    hint_shuffle_hash,
    repartition_small_input,
    stored_result,
)
from millrace.llm.text import batch_slices
from millrace.operators.lookup import lookup_join
from millrace.session import materialize

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, spare int, signatures array<long>, "
    "shingles array<long>"
)
# Minimum weight of a set, in shingles. This bounds the number of sets per task.
_MIN_SET_WEIGHT = 1024


def _hash_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        sizes_to_offsets([len(arr) for arr in arrays]),
        np.concatenate(arrays).view(np.int64),
    )


def _build_sketches(
    docs: DataFrame, shingle_words: int, threshold: Fraction, with_sets: bool
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                sets = list(shingle_sets(batch["text"][rows], shingle_words))
                doc_signatures, spare = zip(
                    *(signatures(shingles, threshold) for shingles in sets)
                )
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles.tobytes())
                            for shingles in sets
                        ],
                        "spare": pa.array(spare, pa.int32()),
                        "signatures": _hash_lists(doc_signatures),
                        "shingles": _hash_lists(
                            [s if with_sets else s[:0] for s in sets]
                        ),
                    }
                )

    return docs.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, original)`` for documents that share enough signatures to have a match.

    ``original`` is the smallest ``doc_id`` with an identical shingle set, and represents all of
    its exact duplicates.
    """
    doc_signatures = sketches.select("row", explode("signatures").alias("signature"))
    signature_counts = doc_signatures.groupBy("signature").agg(
        F.min("row").alias("row"), count("*").alias("n")
    )
    unshared_counts = (
        signature_counts.filter("n = 1").groupBy("row").agg(count("*").alias("lonely"))
    )
    with_counts = sketches.filter("doc_id IS NOT NULL").join(
        unshared_counts, "row", "left"
    )
    candidates = materialize(
        with_counts.filter("coalesce(lonely, 0) <= spare").select("doc_id", "digest")
    )
    representatives = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("original")
    )
    return materialize(
        lookup_join(candidates, representatives, ["digest"]).drop("digest")
    )


def _assign_initial_regions(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, region)`` rows such that any two matching documents share a region.

    Uses prefix filtering: the rarest signature shared by two matching documents is among the
    ``spare + 1`` rarest of each. The region ID for such a signature is the smallest ``doc_id`` that
    has it. Merging each region into that document's lowest-numbered region leaves most documents
    in a single region.
    """
    doc_signatures = sketches.select(
        "doc_id", "digest", "spare", explode("signatures").alias("signature")
    )
    signature_counts = doc_signatures.groupBy("signature").agg(
        count("*").alias("n"), F.min("doc_id").alias("holder")
    )
    rarity_rank = dense_rank().over(
        Window.partitionBy("doc_id", "digest").orderBy("n", "signature")
    )
    ranked = lookup_join(doc_signatures, signature_counts, ["signature"]).withColumn(
        "rarity", rarity_rank
    )
    prefixes = ranked.filter("rarity <= spare + 1 AND n > 1")
    prefixes = materialize(prefixes.select("doc_id", "holder").distinct())
    region_mapping = (
        prefixes.groupBy("doc_id").agg(F.min("holder")).toDF("holder", "home")
    )
    merged = lookup_join(prefixes, region_mapping, ["holder"])
    return merged.select(
        "doc_id", coalesce("home", "holder").alias("region")
    ).distinct()


def _to_voronoi_sets(members: pa.Table) -> voronoi.Sets:
    return voronoi.Sets(*unpack_lists(members["shingles"].combine_chunks()))


def _split_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Partition large regions into Voronoi cells around sampled pivots, one block at a time."""

    def assign_block_to_cells(block: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("slot").drop_columns("slot")
        num_pivots = len(pivots)
        combined = pa.concat_tables([pivots, block], promote_options="default")
        sets = _to_voronoi_sets(combined)
        hubs = combined["hub"].to_numpy()
        distances, is_match = map(
            np.stack, zip(*(sets.compare(p, threshold) for p in range(num_pivots)))
        )
        pivot_hubs, hub_indices = np.unique(hubs[:num_pivots], return_inverse=True)
        roots = union_components(
            np.arange(len(pivot_hubs)),
            *hub_indices[np.argwhere(is_match[:, :num_pivots]).T],
        )
        candidate_hubs = np.where(
            is_match, pivot_hubs[roots[hub_indices], None], np.iinfo(np.int64).max
        )
        new_hubs = np.where(is_match.any(axis=0), candidate_hubs.min(axis=0), hubs)[
            num_pivots:
        ]
        cell_ids, member_indices = np.nonzero(
            voronoi.assign_cells(distances[:, num_pivots:], threshold)
        )
        assigned = block.select(["region", "doc_id", "shingles"]).take(member_indices)
        return assigned.append_column("hub", [new_hubs[member_indices]]).append_column(
            "cell", [cell_ids]
        )

    sample_hash = xxhash64("region", "shingles")
    pivot_buckets = members.groupBy(
        "region", "blocks", pmod(sample_hash, lit(voronoi.PIVOTS)).alias("slot")
    )
    sampled_pivots = materialize(
        pivot_buckets.agg(
            min_by(struct("doc_id", "hub", "shingles"), sample_hash).alias("p")
        )
    )
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    grouped_pivots = sampled_pivots.select(
        "region", all_block_ids, "p.*", "slot"
    ).groupBy("region", "block")
    block_id = pmod(xxhash64("shingles"), "blocks").alias("block")
    blocks = members.select("region", block_id, "doc_id", "hub", "shingles")
    grouped_members = blocks.groupBy("region", "block")
    return grouped_members.cogroup(grouped_pivots).applyInArrow(
        assign_block_to_cells,
        "region long, doc_id long, shingles array<long>, hub long, cell long",
    )


def _join_groups(members: DataFrame, keys: list[str], threshold: Fraction) -> DataFrame:
    """Return edges spanning the components in each group of ``keys``. A group must fit in a task."""

    def join_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("hub")
        hubs = group["hub"].to_numpy()
        roots = hubs[voronoi.join_region(_to_voronoi_sets(group), hubs, threshold)]
        return pa.table({"doc_id": hubs[hubs != roots], "hub": roots[hubs != roots]})

    groups = members.select(*keys, "hub", "shingles").groupBy(*keys)
    return groups.applyInArrow(join_group, "doc_id long, hub long")


def _total_weight() -> Column:
    return F.sum(greatest(size("shingles"), lit(_MIN_SET_WEIGHT)))


def _join_in_tiles(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Self-join large regions one pair of blocks at a time.

    Members of a region's largest hub by weight go in its last blocks. They are already connected,
    so those blocks are not compared with each other.
    """
    hub_weights = members.groupBy("region", "hub").agg(
        (_total_weight() / block_shingles).alias("weight")
    )
    regions = hub_weights.groupBy("region").agg(
        F.max(struct("weight", "hub"))["hub"].alias("main_hub"),
        ceil(F.max("weight")).alias("main"),
        ceil(F.sum("weight") - F.max("weight")).alias("rest"),
    )
    with_sizes = lookup_join(
        members,
        materialize(regions.filter("rest > 0")),
        ["region"],
        "inner",
        stored=True,
    )
    set_hash = xxhash64("shingles")
    main_blocks = col("main")
    other_blocks = col("rest")
    is_main = col("hub") == col("main_hub")
    block_id = when(is_main, other_blocks + pmod(set_hash, main_blocks)).otherwise(
        pmod(set_hash, other_blocks)
    )
    paired_block_ids = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    paired = with_sizes.withColumn("block", block_id).withColumn(
        "other", explode(paired_block_ids)
    )
    tiles = paired.filter("block != other").withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    return _join_groups(tiles, ["region", "low", "high"], threshold)


def _unresolved_regions(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``(region, size, blocks)`` for regions whose members are not all connected yet."""
    num_blocks = least(ceil(_total_weight() / block_shingles), count("*"))
    regions = members.groupBy("region").agg(
        count("*").alias("size"),
        when(num_blocks > 2, num_blocks).otherwise(1).alias("blocks"),
        (F.min("hub") < F.max("hub")).alias("open"),
    )
    return materialize(regions.filter("open").drop("open"))


def _region_edges(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return edges spanning the connected components within every region.

    A large region is replaced by its cells if that reduces pairwise comparisons. Otherwise it stays
    unsplit, keeps the pivot edges found during the attempt, and is joined in pairs of blocks.
    """
    edges = []
    while True:
        regions = _unresolved_regions(members, block_shingles)
        with_sizes = lookup_join(
            members, hint_shuffle_hash(regions), ["region"], "inner", stored=True
        )
        edges.append(
            _join_groups(with_sizes.filter("blocks = 1"), ["region"], threshold)
        )
        if regions.filter("blocks > 1").isEmpty():
            return functools.reduce(DataFrame.union, edges)
        assigned = materialize(
            _split_regions(with_sizes.filter("blocks > 1"), threshold)
        )
        edges.append(assigned.select("doc_id", "hub"))
        cell_sizes = assigned.groupBy("region", "cell").count()
        pair_counts = cell_sizes.groupBy("region").agg(
            F.sum(F.pow("count", 2)).alias("pairs")
        )
        regions_to_split = pair_counts.join(regions, "region").filter(
            voronoi.should_split(pair_counts.pairs, regions.size)
        )
        regions_to_split = materialize(regions_to_split.select("region"))
        unsplit = materialize(
            assigned.join(regions_to_split, "region", "anti").drop("cell").distinct()
        )
        edges.append(_join_in_tiles(unsplit, threshold, block_shingles))
        members = assigned.join(regions_to_split, "region", "semi")
        members = members.withColumn("region", xxhash64("region", "cell")).drop("cell")


@stored_result
def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 2**20,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents match if their sets of lower-cased word shingles have a Jaccard similarity of at
    least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component. The
    result is exact up to collisions of 64-bit shingle hashes. A task holds about twice
    ``block_shingles`` shingles at a time.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null or wordless text
    matches nothing. A row with a null ``doc_id`` also matches nothing and gets a null component.
    Rows that share a ``doc_id`` share their component. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = repartition_small_input(docs).select(col("doc_id").cast("long"), "text")
    sketches = _build_sketches(texts, shingle_words, min_similarity, with_sets=False)
    sketches = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    candidates = _find_candidates(sketches)
    representatives = texts.join(
        hint_shuffle_hash(candidates.filter("doc_id = original")), "doc_id", "semi"
    )
    sets = materialize(
        _build_sketches(representatives, shingle_words, min_similarity, with_sets=True)
    )
    members = sets.join(hint_shuffle_hash(_assign_initial_regions(sets)), "doc_id")
    members = members.select("region", "doc_id", col("doc_id").alias("hub"), "shingles")
    edges = _region_edges(materialize(members), min_similarity, block_shingles)
    return with_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", edges.union(candidates)
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` by ``jaccard_components``, keeping each component's smallest ``doc_id``.

    If several rows share that ID, the first by text and then by the other columns is kept, so the
    result does not depend on row order. Rows with a null ``doc_id`` match nothing and are all kept.
    All columns are preserved.
    """
    components = jaccard_components(docs, **options)
    representatives = components.filter("doc_id = component_id").select("doc_id")
    other_columns = struct(
        *quote_identifiers(name for name in docs.columns if name != "text")
    )
    rows = docs.select("doc_id", "text", other_columns.alias("others"))
    window = Window.partitionBy("doc_id").orderBy("text", col("others").cast("string"))
    ranked = rows.join(hint_shuffle_hash(representatives), "doc_id", "semi")
    ranked = ranked.withColumn("rank", row_number().over(window))
    deduplicated = ranked.filter("rank = 1").select("text", "others.*")
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)
