"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

No step materializes all candidate pairs in a bucket:

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. Every bucket member is compared with the bucket's first document (the pivot). This connects a
   near-duplicate cluster of any size in linear time.
3. A bucket that still contains several components is split into blocks, and its members are
   compared across components, one pair of blocks at a time. Its largest component is never compared
   with itself.

Comparisons use full shingle sets and run within a *tile* of bounded size. Each tile's union-find
emits at most one edge per document, and the resulting forests are merged by shuffles.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boothlog.llm.arrays import offsets_from_lengths, row_sums, split_text_batches
from boothlog.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from boothlog.llm.tables import materialize_to_storage
from boothlog.llm.union_find import UnionFind
from boothlog.operators.components import connected_components
from boothlog.operators.joins import null_safe_join

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
)
_SLICE_BYTES = 1 << 20
# Per-document overhead added to its shingle count, which also bounds the documents per block.
_DOCUMENT_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two sets with similarity ``s`` share no bucket with probability about ``(1 - s ** band_rows) **
    bands``: with the defaults, 3 in a million at 0.8 and 2 in a billion at 0.85. A lower threshold
    needs fewer ``band_rows``. ``block_shingles`` controls task size and never affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_rows: int = 6
    block_shingles: int = 1_000_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows, returning ``doc_id, n_shingles, component_id, kept`` for each.

    Documents are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the lowest id in the connected component, and that document is kept.
    Null texts and texts without words are never linked. Neither are rows with a null id, which are
    kept with a null component. Duplicate rows count as one document, and each gets its result.
    Other columns are ignored, and texts are never truncated.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize_to_storage(
        docs.mapInArrow(partial(_sketch_batches, similarity), _SKETCH_SCHEMA),
        "sketches",
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = materialize_to_storage(
        sketches.filter(is_eligible)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")),
        "originals",
    )
    members = materialize_to_storage(_find_shared_buckets(representatives), "buckets")
    texts = materialize_to_storage(
        docs.join(members.select("doc_id").distinct(), "doc_id", "semi"), "candidates"
    )

    pivot_edges = _find_component_edges(
        _build_pivot_tiles(members, similarity), texts, similarity
    )
    pivot_roots = connected_components(pivot_edges)
    non_pivots = members.filter("doc_id != pivot").withColumn(
        "component_id", col("doc_id")
    )
    non_pivots = materialize_to_storage(
        _resolve_component_roots(non_pivots, pivot_roots), "grouped"
    )
    block_roots = connected_components(
        _find_component_edges(
            _build_block_tiles(non_pivots, similarity), texts, similarity
        )
    )

    components = representatives.select(
        "fingerprint", col("doc_id").alias("component_id")
    )
    components = _resolve_component_roots(
        _resolve_component_roots(components, pivot_roots), block_roots
    )
    component_id = coalesce(when(is_eligible, col("component_id")), "doc_id")
    return sketches.join(components, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster and all rows with a null id, with all columns."""
    kept_ids = find_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    deduplicated = docs.join(
        materialize_to_storage(kept_ids, "kept"), "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(
            shingles, offsets, similarity.bands * similarity.band_rows
        )
        band_keys = compute_band_keys(signatures, similarity.bands).reshape(-1)
        digests = [
            hashlib.blake2b(shingles[a:b], digest_size=16) for a, b in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": [digest.digest() for digest in digests],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(offsets)) * similarity.bands, band_keys
                ),
            }
        )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two documents, with the lowest id as ``pivot``."""
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    members = representatives.select(
        "doc_id", weight, explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    return null_safe_join(members, buckets.filter("size > 1").drop("size"), ["bucket"])


def _build_pivot_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that each contain a pivot and one block of documents sharing a bucket with it."""
    pairs = (
        members.filter("doc_id != pivot").select("pivot", "doc_id", "weight").distinct()
    )
    n_blocks = ceil(F.sum("weight") / similarity.block_shingles).alias("blocks")
    pairs = null_safe_join(pairs, pairs.groupBy("pivot").agg(n_blocks), ["pivot"])
    pairs = pairs.withColumn("tile", xxhash64("pivot", _block(col("blocks"))))
    endpoints = pairs.select(
        "tile", "pivot", explode(array("pivot", "doc_id")).alias("doc_id")
    )
    return endpoints.select(
        "tile",
        "doc_id",
        col("doc_id").alias("component_id"),
        (col("doc_id") == col("pivot")).alias("probe"),
    ).distinct()


def _build_block_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that cover every pair of bucket members from different components.

    Members outside the bucket's largest component are assigned to the first blocks. Each of those
    blocks probes itself and all later blocks. Buckets with identical members share their tiles.
    """
    components = members.groupBy("bucket", "component_id").agg(
        F.sum("weight").alias("weight"), bit_xor(xxhash64("doc_id")).alias("roster")
    )
    max_weight = F.max("weight")
    block_size = similarity.block_shingles
    buckets = components.groupBy("bucket").agg(
        bit_xor("roster").alias("roster"),
        F.max(struct("weight", "component_id"))["component_id"].alias("main"),
        ceil(max_weight / block_size).alias("main_blocks"),
        ceil((F.sum("weight") - max_weight) / block_size).alias("other_blocks"),
    )
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    block = col("block")
    in_main = col("component_id") == col("main")
    last_partner = when(in_main, n_other).otherwise(n_other + n_main) - 1
    return (
        null_safe_join(members, buckets.filter(n_other > 0), ["bucket"])
        .withColumn(
            "block", when(in_main, n_other + _block(n_main)).otherwise(_block(n_other))
        )
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .select(
            xxhash64("roster", sort_array(array(block, "partner"))).alias("tile"),
            "doc_id",
            "component_id",
            (block <= col("partner")).alias("probe"),
        )
        .distinct()
    )


def _block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _resolve_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace ``component_id`` with its root, if it has one."""
    joined = df.join(roots.toDF("component_id", "root"), "component_id", "left")
    return joined.withColumn("component_id", coalesce("root", "component_id")).drop(
        "root"
    )


def _find_component_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare documents within each tile and return edges between matching components."""
    tile_docs = tiles.join(texts, "doc_id").select(
        "tile", "component_id", "probe", "text"
    )
    tile_docs = tile_docs.repartition("tile").sortWithinPartitions("tile")
    return tile_docs.mapInArrow(
        partial(_verify_tiles, similarity), "node bigint, root bigint"
    )


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            shingles, offsets = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            columns = (
                batch[name].to_pylist() for name in ("tile", "component_id", "probe")
            )
            yield from zip(*columns, np.split(shingles, offsets[1:-1]))

    threshold = Fraction(similarity.threshold).limit_denominator(10_000)
    for _, tile in groupby(iter_members(), itemgetter(0)):
        _, components, is_probe, shingle_sets = zip(*tile)
        component_ids, nodes = np.unique(components, return_inverse=True)
        children, roots = _union_similar_sets(
            shingle_sets, nodes, np.array(is_probe), threshold
        ).forest()
        if len(children):
            yield pa.record_batch(
                {"node": component_ids[children], "root": component_ids[roots]}
            )


def _union_similar_sets(
    shingle_sets: tuple[np.ndarray, ...],
    nodes: np.ndarray,
    is_probe: np.ndarray,
    threshold: Fraction,
) -> UnionFind:
    """Union each probe's node with the nodes of all sets that meet the Jaccard threshold with it."""
    union_find = UnionFind(len(shingle_sets))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, codes, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )

    # Prune sets that cannot reach the threshold because too few of their shingles are shared.
    is_shared = doc_freqs[codes] > 1
    n_shared = row_sums(is_shared, offsets_from_lengths(sizes), np.int64)
    viable = n_shared * threshold.denominator >= sizes * threshold.numerator
    codes = codes[is_shared & np.repeat(viable, sizes)]
    offsets = offsets_from_lengths(n_shared[viable])
    sizes, nodes = sizes[viable], nodes[viable]

    for probe in np.flatnonzero(is_probe[viable]):
        if (union_find.roots[nodes] == union_find.roots[nodes[probe]]).all():
            break
        in_probe = np.zeros(len(doc_freqs), bool)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
        intersection = row_sums(in_probe[codes], offsets, np.int64)
        union = sizes + sizes[probe] - intersection
        matches = nodes[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        union_find.unite(matches, np.full_like(matches, nodes[probe]))
    return union_find
