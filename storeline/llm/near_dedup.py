"""Near-duplicate detection using MinHash LSH banding, Bayesian pruning and exact verification.

Documents with identical shingle sets are first deduplicated to one representative. Representatives
that share a band bucket are candidates. Candidate pairs are never materialized as rows: each bucket
is split into blocks of bounded size, and a *tile* is either one block or two blocks to compare with
each other. Tiles are processed in two passes. The first uses only signatures and keeps members that
still have a plausible match. The second loads the texts of those members, verifies pairs on their
full shingle sets, and emits one edge per component merge.

Pairs within each block are compared first. Because each band splits a large near-duplicate group
differently, this already connects the group, with work linear in its size. A large bucket is then
left with its largest component and some unmatched members. These are compared against every block
of the bucket, so no candidate pair is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.components import LABEL_BYTES, connected_components
from storeline.llm.frames import measured, row_key, drop_rows_by_key
from storeline.llm.minhash import SimilarityConfig
from storeline.llm.tasks import (
    Batches,
    map_batches,
    split_by_weight,
    rebatch_by_text_size,
    rebatch_by_group,
)
from storeline.llm.words import ranges
from storeline.operators.joins import lookup, skew_join
from storeline.session import stored

# Target weight per block. A member's weight is its shingle count plus a fixed overhead.
BLOCK_WEIGHT = 600_000
_MEMBER_WEIGHT = 600
_PAIRS_PER_BATCH = 200_000
_TILE_BATCH_BYTES = 2 << 20
# Number of leading bands in which blocks of large buckets also compare pairs that collided in an
# earlier band.
_JOINING_BANDS = 3

_MEMBER_KEYS = ["id", "version"]
_TILE_MEMBER_SCHEMA = (
    "tile long, side int, skipped_bands int, component long, id long, version long"
)
_SKETCH_SCHEMA = "n_shingles long, signature binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a near-duplicate group.

    Returns one row per input row with doc_id, n_shingles, component_id and kept. ``component_id``
    is the minimum ID in the connected component, and that document is kept.

    Texts that are null or have no words never match. Rows with a null ID never match either, and
    are kept with a null ``component_id``. Rows that share an ID are treated as one document with
    the edges of all its texts. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_duplicate_groups(docs, config, block_weight).drop("version")


def unique_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates from ``docs``, keeping all columns and one row per (doc_id, text)."""
    key_type = docs.select(row_key("text")).schema[0].dataType
    key = F.struct("doc_id", "version").cast(key_type.simpleString()).alias("row_key")
    key_counts = (
        _compute_duplicate_groups(docs, config, BLOCK_WEIGHT)
        .groupBy(key, "kept")
        .count()
    )
    duplicate_keys = stored(key_counts.filter("NOT kept OR count > 1"))
    unique_docs = drop_rows_by_key(docs, row_key("text"), duplicate_keys)
    if (repeated_keys := duplicate_keys.filter("kept")).isEmpty():
        return unique_docs
    keyed_docs = docs.select(row_key("text"), F.struct("*").alias("row"))
    duplicates = skew_join(keyed_docs, repeated_keys, ["row_key"], "left_semi").groupBy(
        "row_key"
    )
    return unique_docs.union(
        duplicates.agg(F.max_by("row", F.to_json("row")).alias("row")).select("row.*")
    )


def _compute_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, block_weight: int
) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS id", "xxhash64(text) AS version", "text")
    schema = (
        f"id long, version long, {_SKETCH_SCHEMA}, digest binary, buckets array<long>"
    )
    sketches = stored(map_batches(texts, partial(_compute_signatures, config), schema))
    eligible = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    representative = F.min(
        F.struct(*_MEMBER_KEYS, "n_shingles", "signature", "buckets")
    ).alias("first")
    representatives = stored(
        eligible.groupBy("digest").agg(representative).select("digest", "first.*")
    )
    exact_matches = skew_join(
        eligible, representatives.selectExpr("digest", "id AS b"), ["digest"]
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _find_verified_edges(tiles, representatives, texts, config)

    members = stored(_get_bucket_members(representatives, block_weight))
    edges = find_edges(_build_single_block_tiles(members)).union(
        exact_matches.filter("id != b").select("id", "b")
    )
    components = connected_components(stored(edges))
    if not (large_buckets := members.filter("blocks > 1")).isEmpty():
        edges = stored(
            find_edges(_build_unmatched_tiles(large_buckets, components, block_weight))
        )
        if not edges.isEmpty():
            components = connected_components(edges.union(components))
    component_expr = "coalesce(component, id)"
    return lookup(sketches, measured(components, LABEL_BYTES), "id").selectExpr(
        "id AS doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"id <=> {component_expr} AS kept",
        "version",
    )


def _get_bucket_members(representatives: DataFrame, block_weight: int) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's block count."""
    banded = representatives.selectExpr(
        *_MEMBER_KEYS,
        f"n_shingles + {_MEMBER_WEIGHT} AS weight",
        "posexplode(buckets) AS (band, bucket)",
    )
    num_blocks = F.ceil(F.sum("weight") / block_weight).alias("blocks")
    buckets = (
        banded.groupBy("bucket")
        .agg(num_blocks, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return skew_join(
        banded, measured(stored(buckets.drop("size")), LABEL_BYTES), ["bucket"]
    )


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "xxhash64(bucket, pmod(xxhash64(bucket, id), blocks)) AS tile",
        "0 AS side",
        f"if(blocks > 1 AND band < {_JOINING_BANDS}, 0, band) AS skipped_bands",
        "id AS component",
        *_MEMBER_KEYS,
    )


def _build_unmatched_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles for the members outside their bucket's largest component.

    Each block of these members is compared with itself and every other block in the bucket.
    """
    labelled = lookup(members, measured(components, LABEL_BYTES), "id")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    component_weights = labelled.groupBy("bucket", "component").agg(
        F.expr("sum(weight) AS weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.expr("max(struct(weight, component)).component AS biggest"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {block_weight}) AS stray_blocks"),
        F.expr(f"ceil(max(weight) / {block_weight}) AS core_blocks"),
    )
    block = """if(component = biggest, stray_blocks + pmod(xxhash64(id), core_blocks),
        pmod(xxhash64(id), stray_blocks))"""
    other_blocks = (
        "sequence(0, stray_blocks + if(component = biggest, 0, core_blocks) - 1)"
    )
    return (
        skew_join(
            labelled,
            measured(stored(bucket_stats.filter("stray_blocks > 0")), 64),
            ["bucket"],
        )
        .selectExpr("*", f"{block} AS block", f"explode({other_blocks}) AS other")
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "int(sign(block - other)) AS side",
            "band AS skipped_bands",
            "component",
            *_MEMBER_KEYS,
        )
    )


def _find_verified_edges(
    tiles: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Verify the tiles' candidate pairs and return enough edges (a, b) to connect all matches."""

    def map_tiles(df: DataFrame, func, schema: str) -> DataFrame:
        ordered = df.repartition("tile").sortWithinPartitions(
            "tile", "side", *_MEMBER_KEYS
        )
        return map_batches(ordered, partial(func, config), schema)

    with_signatures = skew_join(
        tiles,
        representatives.select(*_MEMBER_KEYS, "n_shingles", "signature"),
        _MEMBER_KEYS,
    )
    candidates = stored(
        map_tiles(
            with_signatures,
            _filter_candidates,
            f"{_TILE_MEMBER_SCHEMA}, {_SKETCH_SCHEMA}",
        )
    )
    candidate_keys = measured(stored(candidates.select(*_MEMBER_KEYS).distinct()), 64)
    candidate_texts = skew_join(
        texts, candidate_keys, _MEMBER_KEYS, "left_semi"
    ).distinct()
    return map_tiles(
        skew_join(candidates, candidate_texts, _MEMBER_KEYS),
        _verify_candidates,
        "a long, b long",
    )


def _compute_signatures(config: SimilarityConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = config.shingle_sets(batch["text"])
        signatures = config.signatures(shingle_sets)
        columns = {
            "id": batch["id"],
            "version": batch["version"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "signature": [signature.tobytes() for signature in signatures],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": list(config.band_keys(signatures).T.copy()),
        }
        yield pa.record_batch(columns)


def _generate_candidate_pairs(
    config: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that pass pruning within each tile, in ascending order.

    Side 0 is paired with itself, and side -1 with side 1. A pair is handled by the first band in
    which it collides, and is skipped if it is already connected or its set sizes rule out a match.
    """
    tile, side, skipped_bands, component, size = (
        tiles[name].to_numpy()
        for name in ("tile", "side", "skipped_bands", "component", "n_shingles")
    )
    signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(len(tiles), -1)
    buckets = config.band_keys(signatures)
    rows = np.arange(len(tiles))
    ends = np.searchsorted(tile, tile, "right")
    sort_key = 3 * ends + side
    starts = np.where(side == 0, rows + 1, np.searchsorted(sort_key, sort_key, "right"))
    pair_counts = ends - starts
    for span in split_by_weight(pair_counts, _PAIRS_PER_BATCH):
        a = np.repeat(rows[span], pair_counts[span])
        b = ranges(starts[span], pair_counts[span])
        min_size = np.minimum(size[a], size[b])
        max_size = np.maximum(size[a], size[b])
        mask = (100 * min_size >= config.percent * max_size) & (
            component[a] != component[b]
        )
        for band in range(skipped_bands[span].max()):
            a, b = a[mask], b[mask]
            mask = (skipped_bands[a] <= band) | (buckets[band][a] != buckets[band][b])
        yield config.plausible(signatures, a[mask], b[mask])


def _filter_candidates(config: SimilarityConfig, batches: Batches) -> Batches:
    for tiles in rebatch_by_group(batches, "tile", _TILE_BATCH_BYTES):
        is_candidate = np.zeros(len(tiles), bool)
        for a, b in _generate_candidate_pairs(config, tiles):
            is_candidate[a] = is_candidate[b] = True
        yield tiles.filter(is_candidate)


def _verify_candidates(config: SimilarityConfig, batches: Batches) -> Batches:
    for tiles in rebatch_by_group(batches, "tile", _TILE_BATCH_BYTES):
        shingle_sets = [
            s
            for batch in rebatch_by_text_size([tiles])
            for s in config.shingle_sets(batch["text"])
        ]
        sizes = tiles["n_shingles"].to_numpy()
        starts = np.cumsum(sizes) - sizes
        shingles, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        shingle_mask = np.zeros(len(shingles), bool)
        ids, component = tiles["id"].to_numpy(), tiles["component"].to_numpy().copy()
        edges: list[tuple[int, int]] = []
        for a, b in _generate_candidate_pairs(config, tiles):
            rows, group_starts = np.unique(a, return_index=True)
            for row, candidates in zip(rows.tolist(), np.split(b, group_starts[1:])):
                candidates = candidates[component[candidates] != component[row]]
                if not len(candidates):
                    continue
                row_codes = codes[starts[row] : starts[row] + sizes[row]]
                candidate_sizes = sizes[candidates]
                shingle_mask[row_codes] = True
                is_shared = shingle_mask[
                    codes[ranges(starts[candidates], candidate_sizes)]
                ]
                shingle_mask[row_codes] = False
                overlap = np.add.reduceat(
                    is_shared,
                    np.cumsum(candidate_sizes) - candidate_sizes,
                    dtype=np.int64,
                )
                matches = candidates[
                    100 * overlap
                    >= config.percent * (sizes[row] + candidate_sizes - overlap)
                ]
                if len(matches):
                    matched_components, first_indices = np.unique(
                        component[matches], return_index=True
                    )
                    edges += [
                        (ids[row], match_id) for match_id in ids[matches[first_indices]]
                    ]
                    component[np.isin(component, matched_components)] = component[row]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )
