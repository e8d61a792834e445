"""Near-duplicate detection using SimHash (Charikar, STOC 2002) with exact tiled comparison.

Distinct fingerprints are grouped into tiles by popcount. Fingerprints whose popcounts differ
by more than the radius cannot match, so those tile pairs are pruned. The remaining pairs of
tiles are compared one at a time by Hamming distance (XOR and popcount).

Popcount pruning alone would leave half of all pairs, so a large corpus is first partitioned
into overlapping shards of bounded expected size. Any two fingerprints within the radius share
at least one shard, so no match is missed and the cost per document stays roughly constant.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from coldaisle.llm.frames import map_texts, materialize
from coldaisle.operators.components import connected_components
from coldaisle.operators.frames import join_skewed
from coldaisle.session import register_pickle_by_value

HASH_SEED = 42
TILES_PER_SHARD = 8
ROWS_PER_BATCH = 32

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 2048
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id`` (the lowest id in the component).

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Texts
    are never truncated. Duplicate rows get the same result. ``component_id`` is null only if
    the component has no non-null id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius, tile_size)
    )
    with_roots = distinct_fingerprints.join(
        roots, col("fingerprint") == col("node"), "left"
    ).select("fingerprint", "first_id", coalesce("root", "fingerprint").alias("root"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_skewed(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return join_skewed(fingerprints, components, ["fingerprint"]).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``, the bitwise majority of its shingle hashes.

    ASCII letters are lower-cased and text is split on ASCII whitespace. A shingle is
    ``shingle_words`` consecutive words joined by spaces, or all the words of a shorter text.
    Repeated shingles are counted each time.
    """
    fingerprint = map_texts(
        partial(_simhash_texts, shingle_words=shingle_words), "long"
    )
    return docs.select("doc_id", fingerprint.alias("fingerprint"))


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all pairs within ``radius``.

    Each tile pair emits a spanning forest of its matches, so for a large cluster of near
    duplicates its edge count is linear in the tile sizes rather than quadratic.
    """
    masks = build_shard_masks(
        distinct_fingerprints.count(), radius, TILES_PER_SHARD * tile_size
    )
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    shard_keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in signed_masks))
    sharded = distinct_fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        posexplode(shard_keys).alias("mask", "key"),
    )
    bucket_cols = ["mask", "key", "ones"]
    tile_counts = sharded.groupBy(bucket_cols).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = materialize(
        join_skewed(sharded, tile_counts, bucket_cols)
        .groupBy(
            *bucket_cols, "tiles", pmod(xxhash64("fingerprint"), "tiles").alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    probe_tiles = tiles.select(
        "mask",
        "key",
        explode(sequence("ones", col("ones") + radius)).alias("ones"),
        struct("ones", "tile").alias("origin"),
        col("members").alias("visitors"),
    )
    candidates = (
        join_skewed(
            probe_tiles, tiles.select(*bucket_cols, "tiles").distinct(), bucket_cols
        )
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("origin") <= struct("ones", "tile"))
    )
    tile_pairs = candidates.join(tiles, [*bucket_cols, "tile"]).select(
        "visitors", "members"
    )
    register_pickle_by_value()
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "node long, root long"
    )


def build_shard_masks(num_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under one.

    By the pigeonhole principle, at least ``n`` of ``radius + n`` disjoint bit blocks match.
    ``n`` and the block width are chosen to minimise the estimated cost for ``num_fingerprints``.
    """
    target_bits = math.ceil(math.log2(max(num_fingerprints / shard_size, 1)))

    def build_masks(matching_blocks: int) -> list[int]:
        width = min(
            64 // (radius + matching_blocks), math.ceil(target_bits / matching_blocks)
        )
        blocks = [
            ((1 << width) - 1) << (width * i) for i in range(radius + matching_blocks)
        ]
        return [sum(subset) for subset in combinations(blocks, matching_blocks)]

    def estimate_cost(masks: list[int]) -> int:
        return len(masks) * max(num_fingerprints >> masks[0].bit_count(), shard_size)

    return min([[0], build_masks(1), build_masks(2), build_masks(3)], key=estimate_cost)


def _simhash_texts(texts: list[bytes], shingle_words: int) -> pa.Array:
    shingles, shingle_counts = [], []
    for text in texts:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles.append(map(b" ".join, zip(*(words[start:] for start in range(width)))))
        shingle_counts.append(len(words) - width + 1 if words else 0)
    digests = map(
        xxhash.xxh64_intdigest, chain.from_iterable(shingles), repeat(HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", sum(shingle_counts)).view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for column in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > np.array(shingle_counts)[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _spanning_forest_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            for left, right in zip(batch["visitors"], batch["members"])
        ]
        yield pa.record_batch(list(np.hstack(edges)), ["node", "root"])


def _spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    within_radius = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), ROWS_PER_BATCH):
        row_slice = slice(start, start + ROWS_PER_BATCH)
        within_radius[row_slice] = (
            np.bitwise_count((left[row_slice, None] ^ right).view(np.uint64)) <= radius
        )
    rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
    nodes = np.concatenate([left, right])
    edges = np.stack(
        [nodes, nodes[_find_component_roots(len(nodes), rows, columns + len(left))]]
    )
    return edges[:, edges[0] != edges[1]]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
