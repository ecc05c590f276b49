"""Near-duplicate clustering: generate candidates with MinHash LSH, prefilter by signature, verify on full shingle sets.

Identical shingle sets are deduplicated first. Each bucket member is then compared only with the bucket's pivot (its
minimum id), which connects a cluster of near-duplicates in linear time. Members that remain in different components
are compared across components in tiles of bounded size, so no bucket is ever truncated.

Both passes are expressed as *tiles* of rows ``(tile, band, doc_id, side, component)``. Two rows are compared if they
share a tile and differ in both side and component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.llm.arrays import (
    binary_array,
    unpack_binary_array,
    list_array,
    unpack_list_array,
    mix64,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from vacancylens.llm.minhash import (
    MinHash,
    ShingleSets,
    band_buckets,
    count_equal,
    signatures,
)
from vacancylens.llm.star_components import star_components
from vacancylens.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    row_key,
    text_bytes,
    rebatch_by_key,
)
from vacancylens.llm.words import Texts
from vacancylens.llm.workspace import Workspace, scratch_tables, store_result

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, signature binary, buckets array<long>"
)

# When a bucket is split into blocks, a document gains one extra unit of weight per this many shingles.
_SHINGLES_PER_WEIGHT = 4096


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 128
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)``.

    Each connected component is identified by its minimum id, which is the document kept. Texts without words have no
    edges. Rows with a null id have no edges or component and are always kept. Rows that share an id form one node
    with the edges of all their texts. Identical shingle sets are matched by a 128-bit fingerprint; every other edge
    is verified against the actual words.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        sketches = scratch.store(
            map_texts(
                docs,
                lambda: lambda texts: _compute_sketches(texts, minhash),
                _SKETCH_SCHEMA,
                [row_key()],
            )
        )
        is_eligible = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
        eligible = sketches.filter(is_eligible)
        unique_sketches = eligible.groupBy("fingerprint").agg(
            F.min("key").alias("key"),
            *[
                F.first(name).alias(name)
                for name in ("n_shingles", "signature", "buckets")
            ]
        )
        unique_sketches = scratch.store(
            unique_sketches.withColumn("doc_id", F.col("key.doc_id"))
        )

        def find_edges(tiles):
            candidates = scratch.store(
                _prefilter_candidates(
                    tiles.join(unique_sketches.drop("fingerprint"), "doc_id"), minhash
                )
            )
            return scratch.store(
                _verify_candidates(
                    candidates.join(docs.select(row_key(), text_bytes()), "key"),
                    minhash,
                )
            )

        non_pivots = _non_pivot_members(unique_sketches, scratch)
        components = star_components(
            find_edges(_pivot_tiles(non_pivots)).union(
                _shared_id_links(eligible, unique_sketches, scratch)
            )
        )
        components = star_components(
            find_edges(
                _remaining_tiles(non_pivots, components, block_size, scratch)
            ).union(components)
        )

        clusters = unique_sketches.join(
            components, F.col("doc_id") == F.col("node"), "left"
        )
        clusters = clusters.select(
            "fingerprint", F.coalesce("root", "doc_id").alias("smallest")
        )
        component_id = F.when(is_eligible, F.col("smallest")).otherwise(
            F.col("key.doc_id")
        )
        result = sketches.join(clusters, "fingerprint", "left").select(
            "key.doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
        )
        return store_result(result, "near-duplicates")


def _compute_sketches(texts: Texts, minhash: MinHash) -> Columns:
    """Compute each text's shingle count, fingerprint, MinHash signature and LSH buckets.

    The signature stores one byte per MinHash value. Equal values stay equal, so truncation adds no false negatives.
    """
    shingle_sets = ShingleSets(texts, minhash.shingle_words)
    hashes = shingle_sets.hashes()
    row_offsets = np.arange(len(shingle_sets.offsets))
    min_hashes = signatures(
        hashes, shingle_sets.offsets, minhash.bands * minhash.band_size
    )
    hash_sums = np.stack(
        [
            segment_sums(values, shingle_sets.offsets, np.uint64)
            for values in (hashes, mix64(hashes))
        ],
        axis=1,
    )
    return {
        "n_shingles": shingle_sets.sizes,
        "fingerprint": binary_array(hash_sums.view(np.uint8).ravel(), 16 * row_offsets),
        "signature": binary_array(
            min_hashes.astype(np.uint8).ravel(), min_hashes.shape[1] * row_offsets
        ),
        "buckets": list_array(
            band_buckets(min_hashes, minhash.bands).ravel(), minhash.bands * row_offsets
        ),
    }


def _shared_id_links(
    sketches: DataFrame, unique_sketches: DataFrame, scratch: Workspace
) -> DataFrame:
    """Return edges ``(a, b)`` from each id with multiple texts to the ids representing them after deduplication."""
    fingerprints = sketches.select(F.col("key.doc_id").alias("a"), "fingerprint")
    shared_ids = scratch.store(
        fingerprints.groupBy("a").count().filter(F.col("count") > 1).select("a")
    )
    return (
        fingerprints.join(shared_ids, "a", "left_semi")
        .join(unique_sketches, "fingerprint")
        .select("a", F.col("doc_id").alias("b"))
    )


def _non_pivot_members(unique_sketches: DataFrame, scratch: Workspace) -> DataFrame:
    """Return the members of each LSH bucket, excluding its ``pivot`` (the minimum id)."""
    weight = (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)).alias("weight")
    members = unique_sketches.select(
        "doc_id", weight, F.posexplode("buckets").alias("band", "bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    pivots = scratch.store(pivots.filter(F.col("size") > 1).drop("size"))
    return scratch.store(
        members.join(pivots, "bucket").filter(F.col("doc_id") != F.col("pivot"))
    )


def _pivot_tiles(non_pivots: DataFrame) -> DataFrame:
    """Build a two-row tile for each distinct (pivot, member) pair."""
    pairs = non_pivots.select("pivot", "doc_id").distinct()
    pair = F.array("pivot", "doc_id")
    tiles = pairs.select(
        F.xxhash64(pair).alias("tile"), F.explode(pair).alias("doc_id")
    )
    return tiles.withColumns(
        {"band": F.lit(0), "side": F.col("doc_id"), "component": F.col("doc_id")}
    )


def _remaining_tiles(
    non_pivots: DataFrame, components: DataFrame, block_size: int, scratch: Workspace
) -> DataFrame:
    """Build a tile for each pair of blocks in buckets whose non-pivot members span multiple components.

    A bucket's largest component gets dedicated ("pure") blocks if its weight exceeds ``block_size``. These are never
    paired with each other, so the cost stays linear for a large duplicate cluster with a few outliers.
    """
    members = non_pivots.join(components, F.col("doc_id") == F.col("node"), "left")
    members = members.select(
        "bucket",
        "band",
        "doc_id",
        "weight",
        F.coalesce("root", "doc_id").alias("component"),
    )
    members = scratch.store(members)
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max("weight").alias("most"),
            F.max_by("component", "weight").alias("largest"),
        )
    )
    pure_weight = F.when(F.col("most") > block_size, F.col("most")).otherwise(0)
    buckets = scratch.store(
        buckets.filter(F.col("total") > F.col("most")).select(
            "bucket",
            F.when(pure_weight > 0, F.col("largest")).alias("largest"),
            F.ceil((F.col("total") - pure_weight) / block_size).alias("n_mixed"),
            F.ceil(pure_weight / block_size).alias("n_pure"),
        )
    )

    is_pure = F.col("component").eqNullSafe(F.col("largest"))
    member_hash = F.xxhash64("doc_id", "bucket")
    block = F.when(is_pure, F.col("n_mixed") + F.pmod(member_hash, "n_pure")).otherwise(
        F.pmod(member_hash, "n_mixed")
    )
    n_partners = F.col("n_mixed") + F.when(is_pure, 0).otherwise(F.col("n_pure"))
    paired = members.join(buckets, "bucket").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return paired.select(
        F.xxhash64(
            "bucket", F.least(block, "partner"), F.greatest(block, "partner")
        ).alias("tile"),
        "doc_id",
        "band",
        F.when(block == F.col("partner"), F.col("component"))
        .otherwise(block)
        .alias("side"),
        "component",
    )


def _prefilter_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the rows that belong to a candidate pair, so that only their texts need to be fetched."""

    def filter_batches(batches):
        for batch in rebatch_by_key(batches, "tile"):
            yield batch.take(np.union1d(*_candidate_pairs(batch, minhash)))

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile", "side"),
        filter_batches,
        tiles.schema,
    )


def _verify_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return enough edges ``(a, b)`` between components to connect all candidates with similar full shingle sets."""

    def verify_batches(batches):
        for batch in rebatch_by_key(batches, "tile", min_rows=64):
            a, b = (
                np.array(list(_spanning_links(batch, minhash)), np.int64)
                .reshape(-1, 2)
                .T
            )
            yield {"a": a, "b": b}

    sorted_tiles = (
        tiles.repartition("tile")
        .dropDuplicates(["tile", "side", "key"])
        .sortWithinPartitions("tile", "side")
    )
    return map_batches(sorted_tiles, verify_batches, "a long, b long")


def _candidate_pairs(
    tiles: pa.RecordBatch, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass the size and signature filters, skipping those sharing an earlier band."""
    tile, side, component, band, sizes = (
        tiles[name].to_numpy()
        for name in ("tile", "side", "component", "band", "n_shingles")
    )
    tile_ends, side_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (run_offsets(tile), run_offsets(tile, side))
    )
    left = np.repeat(np.arange(len(tile)), tile_ends - side_ends)
    right = concat_ranges(side_ends, tile_ends - side_ends)

    min_size = np.minimum(sizes[left], sizes[right])
    max_size = np.maximum(sizes[left], sizes[right])
    candidates = np.flatnonzero(
        (component[left] != component[right])
        & (100 * min_size >= minhash.threshold_pct * max_size)
    )
    min_hashes = unpack_binary_array(tiles["signature"])[0].reshape(len(tile), -1)
    candidates = candidates[
        count_equal(min_hashes, left[candidates], right[candidates])
        >= minhash.min_agreement()
    ]
    left, right = left[candidates], right[candidates]

    buckets = unpack_list_array(tiles["buckets"])[0].reshape(len(tile), -1)
    for earlier_band in range(band.max()):
        is_new = (buckets[left, earlier_band] != buckets[right, earlier_band]) | (
            band[left] <= earlier_band
        )
        left, right = left[is_new], right[is_new]
    return left, right


def _spanning_links(
    tiles: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between components, skipping pairs already connected by earlier edges in the batch."""
    shingle_sets = ShingleSets(Texts.of(tiles["text"]), minhash.shingle_words)
    component = tiles["component"].to_numpy().copy()
    left, right = _candidate_pairs(tiles, minhash)
    offsets = run_offsets(left)
    for row, candidates in zip(left[offsets[:-1]], np.split(right, offsets[1:-1])):
        candidates = candidates[component[candidates] != component[row]]
        matches = candidates[
            shingle_sets.are_similar(row, candidates, minhash.threshold_pct)
        ]
        root, *merged_ids = sorted({component[row], *component[matches]})
        for component_id in merged_ids:
            component[component == component_id] = root
            yield component_id, root
