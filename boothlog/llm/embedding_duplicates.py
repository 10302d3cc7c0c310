"""Near-duplicate embedding detection using tiled int8 dot products with rigorous error bounds.

Identical vectors are deduplicated, then hash-partitioned into blocks. Each pair of blocks forms a
*tile*, which is processed by a single task in each of two passes:

1. Candidate generation uses only the int8 codes to find vectors that may have a match in the tile.
2. Verification recomputes the candidate pairs at full precision and applies the threshold.

There are no false negatives, and tasks never emit the pairs themselves: a tile outputs each
vector's link count and one edge to a root. As with any exact search of this kind, the first pass
is quadratic in the number of blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from boothlog.llm.tables import materialize_to_storage
from boothlog.llm.union_find import UnionFind
from boothlog.operators.components import connected_components
from boothlog.operators.joins import join_group_aggregates
from boothlog.session import shuffle_partitions

_TILE_KEYS = ("dimension", "low", "high")
_BLOCK_SCHEMA = (
    "dimension int, block bigint, ids array<bigint>, codes binary, "
    "scales array<double>, errors array<double>"
)
_STRIP_ROWS = 256
# Allows for rounding in the error bound itself, which is partly computed in single precision.
_ROUNDING_TOLERANCE = 1e-6


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scale * codes``, with each quantisation error's L2 norm."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, block_vectors: int = 8_192
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at
    least ``threshold``. ``n_links`` counts the other directly linked ids. ``component_id`` is the
    smallest id in the connected component, which is the one marked ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Rows with a null id are never linked either, and are kept with a null ``component_id``.
    Duplicate rows count once but all appear in the output. Other columns are ignored.
    ``block_vectors`` controls task size and does not affect the result.
    """
    vec_id = col("vec_id").cast("bigint")
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = vec_id.isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    hashes = (
        xxhash64(lit(seed), "embedding").alias(f"half{seed}") for seed in range(2)
    )
    digest = when(is_valid, struct(*hashes))
    rows = embeddings.select(vec_id, "embedding", digest.alias("digest"))

    distinct = rows.dropna(subset="digest").groupBy("digest")
    distinct = distinct.agg(
        F.min("vec_id").alias("node"),
        count_distinct("vec_id").alias("copies"),
        first("embedding").alias("embedding"),
    ).withColumn("dimension", size("embedding"))
    block_count_agg = {"blocks": ceil(count("*") / block_vectors)}
    distinct = join_group_aggregates(distinct, ["dimension"], block_count_agg)
    distinct = materialize_to_storage(
        distinct.withColumn("block", pmod("digest.half0", "blocks")), "vectors"
    )

    candidates = materialize_to_storage(
        _find_candidates(distinct, threshold), "suspects"
    )
    matches = materialize_to_storage(
        _verify_candidates(candidates, distinct, threshold), "links"
    )
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(matches.select("node", "root"))
    clusters = distinct.join(link_counts, "node", "left").join(roots, "node", "left")
    clusters = clusters.select(
        "digest",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    component_id = coalesce("root", "vec_id")
    return rows.join(clusters, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise each row and quantise it to int8 with a scale of ``max(abs(row)) / 127``."""
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(normalised).max(axis=1) / 127
    codes = np.rint(normalised / scales[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, scales, np.linalg.norm(normalised - codes * scales[:, None], axis=1)
    )


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left`` row indices with a mask of their candidate matches in ``right``.

    For unit vectors with quantisation errors ``a`` and ``b``, Cauchy-Schwarz bounds the cosine
    similarity to within ``a + b + a * b`` of the quantised dot product. If ``left is right``, each
    pair is yielded only once.
    """
    # Floats represent these int8 dot products exactly and allow BLAS matrix multiplication.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_codes = right.codes.T.astype(dtype)
    right_scales = right.scales.astype(dtype)
    for start in range(0, len(left.codes), _STRIP_ROWS):
        rows = np.arange(start, min(start + _STRIP_ROWS, len(left.codes)))
        products = left.codes[rows].astype(dtype) @ right_codes
        products *= right_scales
        if left is right:
            products[np.tri(*products.shape, start, dtype=bool)] = -np.inf

        def is_candidate(
            rows: np.ndarray, products: np.ndarray, errors: np.ndarray
        ) -> np.ndarray:
            error_bound = (
                (1 + left.errors[rows, None]) * (1 + errors) - 1 + _ROUNDING_TOLERANCE
            )
            return left.scales[rows, None] * products + error_bound >= threshold

        has_candidate = is_candidate(
            rows, products.max(axis=1, keepdims=True), right.errors.max()
        )[:, 0]
        yield rows[has_candidate], is_candidate(
            rows[has_candidate], products[has_candidate], right.errors
        )


def _find_candidates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return, per tile, the ``node`` of each vector that may have a match in that tile."""

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        blocks = [_unpack_block(tile, row) for row in range(tile.num_rows)]
        ids = [block.values.to_numpy() for block in tile["ids"]]
        masks = [np.zeros(len(block_ids), bool) for block_ids in ids]
        if len(blocks) == 2 or tile["low"][0] == tile["high"][0]:
            for rows, pair_mask in iter_candidate_pairs(
                blocks[0], blocks[-1], threshold
            ):
                masks[0][rows[pair_mask.any(axis=1)]] = True
                masks[-1] |= pair_mask.any(axis=0)
        nodes = np.unique(
            np.concatenate([block_ids[mask] for block_ids, mask in zip(ids, masks)])
        )
        keys = tile.select(_TILE_KEYS).take(np.zeros(len(nodes), np.int64))
        return keys.append_column("node", pa.array(nodes))

    by_block = vectors.select("dimension", "block", "blocks", "node", "embedding")
    by_block = by_block.groupBy("dimension", "block", "blocks")
    tiles = (
        by_block.applyInArrow(_pack_block, f"{_BLOCK_SCHEMA}, blocks bigint")
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    schema = "dimension int, low bigint, high bigint, node bigint"
    return _group_by_tile(tiles).applyInArrow(find_tile_candidates, schema)


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates at full precision, returning each match's per-tile link count and root."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        matrix = _to_scaled_matrix(tile)
        copies = tile["copies"].to_numpy()
        low, high = (
            np.flatnonzero(pc.equal(tile["block"], tile[key]))
            for key in ("low", "high")
        )
        left = quantise(matrix[low])
        right = left if tile["low"][0] == tile["high"][0] else quantise(matrix[high])
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        n_links = np.zeros(len(matrix), np.int64)
        components = UnionFind(len(matrix))
        for rows, pair_mask in iter_candidate_pairs(left, right, threshold):
            column_mask = pair_mask.any(axis=0)
            rows, columns = low[rows], high[column_mask]
            norm_products = np.sqrt(
                np.outer(squared_norms[rows], squared_norms[columns])
            )
            similarities = matrix[rows] @ matrix[columns].T / norm_products
            linked = pair_mask[:, column_mask] & (similarities >= threshold)
            n_links[rows] += linked @ copies[columns]
            n_links[columns] += copies[rows] @ linked
            linked_rows, linked_columns = np.nonzero(linked)
            components.unite(rows[linked_rows], columns[linked_columns])
        nodes = tile["node"].to_numpy()
        result = pa.table(
            {"node": nodes, "n_links": n_links, "root": nodes[components.roots]}
        )
        return result.filter(n_links > 0)

    embeddings = vectors.select("dimension", "node", "block", "copies", "embedding")
    tiles = candidates.join(embeddings, ["dimension", "node"])
    return _group_by_tile(tiles).applyInArrow(
        verify_tile, "node bigint, n_links bigint, root bigint"
    )


def _group_by_tile(rows: DataFrame) -> GroupedData:
    """Group by tile, fixing the partition count so AQE cannot coalesce small, CPU-heavy tasks."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *_TILE_KEYS).groupBy(
        *_TILE_KEYS
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the embeddings as float64 rows, each scaled by a power of two to avoid overflow."""
    values = pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64)
    values = values.reshape(rows.num_rows, -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _pack_block(rows: pa.Table) -> pa.Table:
    codes, scales, errors = quantise(_to_scaled_matrix(rows))
    keys = {key: rows[key][:1] for key in ("dimension", "block", "blocks")}
    ids = rows["node"].to_numpy()
    return pa.table(
        keys
        | {
            "ids": [ids],
            "codes": [codes.tobytes()],
            "scales": [scales],
            "errors": [errors],
        }
    )


def _unpack_block(blocks: pa.Table, row: int) -> QuantisedVectors:
    scales, errors = (
        blocks[name][row].values.to_numpy() for name in ("scales", "errors")
    )
    codes = np.frombuffer(blocks["codes"][row].as_buffer(), np.int8)
    return QuantisedVectors(codes.reshape(len(scales), -1), scales, errors)
