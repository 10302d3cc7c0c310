"""Pack documents into training sequences using sum-of-squares bin packing.

Each chunk is placed to minimize the sum, over all gap sizes (remaining capacities), of the squared
number of open sequences with that gap. This keeps many gap sizes available, so later chunks can fit
exactly. See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).

The algorithm is sequential, so chunks are hash-partitioned into shards of bounded size and packed
in parallel. It needs only chunk lengths; tokens are shuffled only if the caller includes them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from boothlog.llm.arrays import mix, split_text_batches
from boothlog.llm.tables import materialize_to_storage
from boothlog.llm.tokenization import ByteLevelEncoder, read_byte_level_definition

SEQUENCE_LENGTH = 2_048

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"
_SLICE_BYTES = 40 << 20
_CHUNKS_PER_BATCH = 1_024


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into chunks of ``doc_id, piece, start, length, ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token. Only
    documents longer than ``capacity`` tokens are split: the first chunk holds the remainder and the
    rest are full. ``ids`` holds little-endian 32-bit integers. Duplicate rows produce duplicate
    chunks, null ids pass through, and other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_byte_level_definition(tokenizer)
    )
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    names = StructType.fromDDL(_CHUNK_SCHEMA).names

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = ByteLevelEncoder(definition.value)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.append(ids, eos_id).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for chunk_index, (start, end) in enumerate(pairwise([0, *ends])):
                    yield doc_id, chunk_index, start, end - start, ids[
                        start:end
                    ].tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_chunks(batches)
        while batch_rows := list(islice(rows, _CHUNKS_PER_BATCH)):
            yield pa.record_batch(list(map(pa.array, zip(*batch_rows), types)), names)

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = 25_000
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are replaced, and other columns pass through. Chunks of
    equal length are ordered by id, and every row is placed, including duplicates. Lengths must be
    from 1 to ``capacity``. Each task packs about ``shard_pieces`` rows; larger shards leave less
    padding.
    """
    chunks = materialize_to_storage(chunks.drop("sequence_id", "offset"), "pieces")
    n_shards = max(math.ceil(chunks.count() / shard_pieces), 1)
    # Salt with the stored row index, which is stable across reads and spreads even identical rows.
    salt = floor(col("_metadata.row_index") / shard_pieces)
    shard_id = pmod(xxhash64("doc_id", "piece", "length", salt), lit(n_shards))
    schema = StructType([*chunks.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, n_shards)

    return (
        chunks.withColumn("sequence_id", shard_id)
        .groupBy("sequence_id")
        .applyInArrow(pack, schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks that include ``ids`` into ``sequence_id, length, doc_ids, ids``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        chunks["doc_id"].alias("doc_ids"),
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def pack_sum_of_squares(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the sequence index and offset for each length, breaking ties by tightest fit."""
    # Full sequences (gap 0) and unopened ones (gap ``capacity``) are not counted in the sum.
    removal_cost = np.full(capacity + 1, np.inf)
    insertion_cost = np.ones(capacity + 1)
    removal_cost[capacity] = insertion_cost[0] = 0
    sequences_by_gap = defaultdict(list)
    n_sequences = 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} ids does not fit a sequence of {capacity}"
            )
        new_gap = int((removal_cost[length:] + insertion_cost[:-length]).argmin())
        gap = new_gap + length
        if gap == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = sequences_by_gap[gap].pop()
        sequences_by_gap[new_gap].append(sequence)
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            removal_cost[changed_gap] = 1 - 2 * count if count else np.inf
            insertion_cost[changed_gap] = 1 + 2 * count
        yield sequence, capacity - gap


def _pack_shard(rows: pa.Table, capacity: int, n_shards: int) -> pa.Table:
    """Pack a shard in two row orders and keep the result with fewer sequences.

    The input ``sequence_id`` holds the shard id. Longest-first order usually packs better, but a
    shuffled order is better when many chunks have the same length.
    """
    rows = rows.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    shuffled = rows.take(np.argsort(mix(np.arange(rows.num_rows, dtype=np.uint64))))
    packings = [
        (
            table,
            *np.array(
                list(pack_sum_of_squares(table["length"].to_pylist(), capacity))
            ).T,
        )
        for table in (rows, shuffled)
    ]
    rows, sequences, offsets = min(packings, key=lambda packing: packing[1].max())
    sequence_ids = sequences * n_shards + rows["sequence_id"].to_numpy()
    rows = rows.drop_columns("sequence_id").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return rows.append_column("offset", pa.array(offsets))
