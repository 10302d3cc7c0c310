"""A sharded trigram model with interpolated modified Kneser-Ney smoothing.

Bigram and trigram counts grow with the training corpus, so they are stored in tables with one row
per shard. A shard covers a range of contexts with a bounded share of the training tokens, so a
frequent word spans many shards. Only two vectors of the fixed vocabulary size are ever collected
or broadcast.

N-grams are shuffled in packed *blocks*: one row holds all n-grams from one batch of texts for one
shard, sorted and compressed. Scoring joins each block with its shard's counts and returns a block
of partial sums. A block has at most one entry per token, regardless of the number of shards.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from boothlog.llm.arrays import offsets_from_lengths, run_starts, split_text_batches
from boothlog.llm.tables import materialize_to_storage
from boothlog.llm.trigrams import (
    VOCABULARY_SIZE,
    NgramTable,
    sum_counts_by_key,
    bigram_keys,
    counts_of_counts,
    discounts,
    encode_trigram_key,
    last_word,
    middle_word,
    compress_int64,
    trigram_keys,
    unigram_probabilities,
    unpack,
)
from boothlog.session import shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_PACKED_BLOCK_SCHEMA = "shard bigint, size bigint, gaps binary, payload binary"
_SLICE_BYTES = 4 << 20
_BIGRAMS, _TRIGRAMS, _REQUESTS = range(3)
# Sum log probabilities in fixed point (millionths) so the result is independent of summation order.
_UNITS_PER_NAT = 1_000_000


class Sharding:
    """Range-partitions the training tokens by context into equal-sized shards.

    Word ids are hashes, so a word's tokens are assumed to be uniform over the preceding word ids.
    """

    def __init__(self, tokens_per_word: np.ndarray, shard_tokens: int):
        offsets = offsets_from_lengths(tokens_per_word)
        boundaries = np.arange(shard_tokens, offsets[-1], shard_tokens)
        words = np.searchsorted(offsets, boundaries, side="right") - 1
        prev_words = (
            (boundaries - offsets[words]) / tokens_per_word[words] * VOCABULARY_SIZE
        ).astype(np.int64)
        self._first_keys = encode_trigram_key(prev_words, words, 0)
        self.shard_tokens = shard_tokens

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard id, which is non-decreasing in the key."""
        return np.searchsorted(self._first_keys, keys, side="right")

    def last_shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return, for each key, the last shard with contexts ending in the key's middle word."""
        return self.shard_of(
            encode_trigram_key(VOCABULARY_SIZE - 1, middle_word(keys), 0)
        )


@dataclass(frozen=True)
class TrigramModel:
    """Sharded n-gram count tables, their discounts and the broadcast unigram probabilities."""

    sharding: Sharding
    trigrams: DataFrame
    bigrams: DataFrame
    discounts: dict[int, np.ndarray]
    unigrams: Broadcast


def fit_trigram_model(texts: DataFrame, shard_tokens: int = 1_000_000) -> TrigramModel:
    """Fit a trigram model on the ``text`` column, without pruning.

    Words are case-sensitive and split on ASCII whitespace. Each text is treated as one sentence.
    ``shard_tokens`` controls task size (about 100 bytes per token) and does not affect scores.
    """
    texts, sc = texts.select("text"), texts.sparkSession.sparkContext

    def iter_context_words(batches: Batches) -> Iterator[np.ndarray]:
        return (middle_word(keys) for _, keys, _ in _iter_keyed_slices(batches))

    sharding = Sharding(_count_words(texts, iter_context_words), shard_tokens)

    def iter_trigrams(batches: Batches) -> Iterator[np.ndarray]:
        return (keys for _, keys, _ in _iter_keyed_slices(batches))

    def iter_bigrams(batches: Batches) -> Iterator[np.ndarray]:
        return (bigram_keys(_unpack_block(row)[0]) for row in _iter_rows(batches))

    def iter_unigrams(batches: Batches) -> Iterator[np.ndarray]:
        return (last_word(_unpack_block(row)[0]) for row in _iter_rows(batches))

    # Lower orders use continuation counts: the number of distinct (n+1)-grams ending in an n-gram.
    trigrams = materialize_to_storage(
        _count_ngrams(texts, iter_trigrams, sharding), "trigrams"
    )
    bigrams = materialize_to_storage(
        _count_ngrams(trigrams, iter_bigrams, sharding), "bigrams"
    )
    unigrams = unigram_probabilities(_count_words(bigrams, iter_unigrams)).astype(
        np.float32
    )
    discounts_by_order = {
        _BIGRAMS: _estimate_discounts(bigrams),
        _TRIGRAMS: _estimate_discounts(trigrams),
    }
    return TrigramModel(
        sharding, trigrams, bigrams, discounts_by_order, sc.broadcast(unigrams)
    )


def compute_log_perplexities(
    texts: DataFrame, model: TrigramModel, passes: int = 3
) -> DataFrame:
    """Score ``key, text`` rows and return one ``key, log_perplexity`` row per key.

    The score covers all words and end-of-sentence tokens in a key's texts. Keys with no words are
    omitted. To bound disk usage, shards are joined in several ``passes``, each of which releases
    its shuffle files. To mitigate skew, hot shards are replicated and their requests are salted
    across the replicas. Neither affects the scores.
    """
    texts = texts.select("key", "text")
    replicas = materialize_to_storage(
        _plan_shard_replicas(texts, model.sharding), "copies"
    )
    counts = _bigrams_by_shard(model).unionByName(
        model.trigrams.drop("seen").withColumn("kind", lit(_TRIGRAMS))
    )
    n_replicas = coalesce("copies", lit(1))
    all_salts = explode(sequence(lit(0), n_replicas - 1))
    salt = pmod(xxhash64("origin"), n_replicas)

    partial_scores = []
    for pass_index in range(passes):
        pass_counts = counts.filter(col("shard") % passes == pass_index).join(
            replicas, "shard", "left"
        )
        requests = _build_lookup_requests(
            texts, model.sharding, passes, pass_index
        ).join(replicas, "shard", "left")
        salted = pass_counts.withColumn("copy", all_salts).unionByName(
            requests.withColumn("copy", salt), allowMissingColumns=True
        )
        partition_key = floor(col("shard") / passes) + F.hash("copy")
        partitioned = _repartition_blocks(
            salted, partition_key, "shard", "copy", "kind"
        )
        partial_scores.append(
            materialize_to_storage(_score_requests(partitioned, model), "answers")
        )
    doc_scores = _aggregate_document_scores(reduce(DataFrame.union, partial_scores))
    log_perplexity = -F.sum("log_probability") / _UNITS_PER_NAT / F.sum("tokens")
    return doc_scores.groupBy("key").agg(log_perplexity.alias("log_perplexity"))


def _count_words(
    df: DataFrame, extract_words: Callable[[Batches], Iterable]
) -> np.ndarray:
    """Count the occurrences of each word id yielded by ``extract_words``."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(VOCABULARY_SIZE, np.int64)
        for words in extract_words(batches):
            np.add.at(counts, words, 1)
        seen_words = np.flatnonzero(counts)
        yield pa.record_batch({"word": seen_words, "count": counts[seen_words]})

    totals = (
        df.mapInArrow(count_partition, "word bigint, count bigint")
        .groupBy("word")
        .sum("count")
    )
    words, sums = totals.toArrow().columns
    counts = np.zeros(VOCABULARY_SIZE, np.int64)
    counts[words.to_numpy()] = sums.to_numpy()
    return counts


def _count_ngrams(
    df: DataFrame, extract_keys: Callable[[Batches], Iterable], sharding: Sharding
) -> DataFrame:
    """Return one block of n-gram counts per shard, with its counts of counts in ``seen``."""

    def emit_partial_counts(batches: Batches) -> Batches:
        for batch_keys in extract_keys(batches):
            keys, counts = np.unique(batch_keys, return_counts=True)
            runs = _iter_runs(sharding.shard_of(keys))
            yield from _rows_to_batches(
                [_pack_block(shard, keys[run], counts[run]) for shard, run in runs]
            )

    def merge_counts(batches: Batches) -> Batches:
        for shard, blocks in groupby(_iter_rows(batches), itemgetter("shard")):
            buffer, n_unmerged = [], 0
            for block in blocks:
                buffer.append(_unpack_block(block))
                n_unmerged += block["size"]
                if n_unmerged > 2 * sharding.shard_tokens:
                    buffer = [sum_counts_by_key(*map(np.concatenate, zip(*buffer)))]
                    n_unmerged = 0
            keys, counts = sum_counts_by_key(*map(np.concatenate, zip(*buffer)))
            yield from _rows_to_batches(
                [_pack_block(shard, keys, counts, seen=counts_of_counts(counts))]
            )

    blocks = _repartition_blocks(
        df.mapInArrow(emit_partial_counts, _PACKED_BLOCK_SCHEMA), col("shard"), "shard"
    )
    return blocks.mapInArrow(
        merge_counts, f"{_PACKED_BLOCK_SCHEMA}, seen array<bigint>"
    )


def _estimate_discounts(counts: DataFrame) -> np.ndarray:
    return discounts(
        counts.agg(*(F.sum(col("seen")[index]) for index in range(4))).first()
    )


def _bigrams_by_shard(model: TrigramModel) -> DataFrame:
    """Replicate bigrams from their context word's first shard to every shard that word spans."""
    sharding = model.sharding

    def split_by_last_shard(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            keys, counts = _unpack_block(row)
            for last_shard, run in _iter_runs(sharding.last_shard_of(keys)):
                yield from _rows_to_batches(
                    [_pack_block(row["shard"], keys[run], counts[run], last=last_shard)]
                )

    return (
        model.bigrams.mapInArrow(
            split_by_last_shard, f"{_PACKED_BLOCK_SCHEMA}, last bigint"
        )
        .withColumn("shard", explode(sequence("shard", "last")))
        .withColumn("kind", lit(_BIGRAMS))
        .drop("last")
    )


def _plan_shard_replicas(texts: DataFrame, sharding: Sharding) -> DataFrame:
    """Return shards with too many lookups for one task, with their replica count in ``copies``."""

    def count_requests(batches: Batches) -> Batches:
        for _, keys, _ in _iter_keyed_slices(batches):
            shards, request_counts = np.unique(
                sharding.shard_of(keys), return_counts=True
            )
            yield pa.record_batch({"shard": shards, "requests": request_counts})

    shard_loads = texts.select("text").mapInArrow(
        count_requests, "shard bigint, requests bigint"
    )
    n_replicas = ceil(F.sum("requests") / (8 * sharding.shard_tokens))
    return (
        shard_loads.groupBy("shard")
        .agg(n_replicas.alias("copies"))
        .filter("copies > 1")
    )


def _build_lookup_requests(
    texts: DataFrame, sharding: Sharding, passes: int, pass_index: int
) -> DataFrame:
    """Pack this pass's trigrams into request blocks whose payload indexes into ``documents``.

    ``origin`` identifies the source batch so that its partial scores can be regrouped.
    """

    def emit_requests(batches: Batches) -> Batches:
        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, (batch, keys, row_indices) in enumerate(
            _iter_keyed_slices(batches), first_batch_id
        ):
            shards = sharding.shard_of(keys)
            selected = np.flatnonzero(shards % passes == pass_index)
            selected = selected[np.argsort(keys[selected])]
            doc_keys, blocks = batch["key"].to_numpy(), []
            for shard, run in _iter_runs(shards[selected]):
                doc_rows, doc_indices = np.unique(
                    row_indices[selected[run]], return_inverse=True
                )
                metadata = {
                    "origin": batch_id,
                    "documents": compress_int64(doc_keys[doc_rows]),
                }
                blocks.append(
                    _pack_block(shard, keys[selected[run]], doc_indices, **metadata)
                )
            yield from _rows_to_batches(blocks)

    requests = texts.mapInArrow(
        emit_requests, f"{_PACKED_BLOCK_SCHEMA}, origin bigint, documents binary"
    )
    return requests.withColumn("kind", lit(_REQUESTS))


def _score_requests(blocks: DataFrame, model: TrigramModel) -> DataFrame:
    """Load each shard's counts, which sort first, then score its requests one block at a time."""
    unigrams = model.unigrams
    discounts_by_order = model.discounts

    def score_partition(batches: Batches) -> Batches:
        for _, rows in groupby(_iter_rows(batches), itemgetter("shard", "copy")):
            tables = []
            for row in rows:
                keys, payload = _unpack_block(row)
                if row["kind"] != _REQUESTS:
                    tables.append(
                        (
                            row["kind"],
                            NgramTable(keys, payload, discounts_by_order[row["kind"]]),
                        )
                    )
                    continue
                probabilities = unigrams.value[last_word(keys)].astype(np.float64)
                for kind, table in tables:
                    ngram_keys = bigram_keys(keys) if kind == _BIGRAMS else keys
                    probabilities = table.interpolate(ngram_keys, probabilities)
                sums = np.bincount(
                    payload, np.rint(np.log(probabilities) * _UNITS_PER_NAT)
                )
                result = {
                    "origin": row["origin"],
                    "size": len(sums),
                    "documents": row["documents"],
                }
                result |= {
                    "tokens": compress_int64(np.bincount(payload)),
                    "sums": compress_int64(sums),
                }
                yield from _rows_to_batches([result])

    schema = "origin bigint, size bigint, documents binary, tokens binary, sums binary"
    return blocks.mapInArrow(score_partition, schema)


def _aggregate_document_scores(partial_scores: DataFrame) -> DataFrame:
    """Sum the partial scores from all shards into one row per source batch and document key."""

    def sum_scores(batches: Batches) -> Batches:
        for _, rows in groupby(_iter_rows(batches), itemgetter("origin")):
            columns = ("documents", "tokens", "sums")
            partials = [
                [unpack(row[column], row["size"]) for column in columns] for row in rows
            ]
            keys, *values = np.concatenate(partials, axis=1)
            keys, sums = sum_counts_by_key(keys, np.column_stack(values))
            yield pa.record_batch([keys, *sums.T], ["key", "tokens", "log_probability"])

    partitioned = _repartition_blocks(partial_scores, F.hash("origin"), "origin")
    return partitioned.mapInArrow(
        sum_scores, "key bigint, tokens bigint, log_probability bigint"
    )


def _repartition_blocks(
    blocks: DataFrame, partition_key: Column, *sort_columns: str
) -> DataFrame:
    """Repartition by ``partition_key`` modulo the partition count, then sort within partitions.

    Partitions are assigned explicitly because blocks cost far more than their size suggests.
    """
    n_partitions = shuffle_partitions(blocks.sparkSession)
    partitioned = blocks.repartitionById(
        n_partitions, pmod(partition_key, lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(*sort_columns)


def _iter_keyed_slices(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    return (
        (batch, *trigram_keys(batch["text"]))
        for batch in split_text_batches(batches, _SLICE_BYTES)
    )


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    for start, end in pairwise([*run_starts(values), len(values)]):
        yield int(values[start]), slice(start, end)


def _pack_block(
    shard: int, keys: np.ndarray, payload: np.ndarray, **extra_columns
) -> dict:
    deltas = compress_int64(np.diff(keys, prepend=0))
    return {
        "shard": shard,
        "size": len(keys),
        "gaps": deltas,
        "payload": compress_int64(payload),
        **extra_columns,
    }


def _unpack_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    deltas, payload = (
        unpack(block[column], block["size"]) for column in ("gaps", "payload")
    )
    return np.cumsum(deltas), payload


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield from batch.slice(row, 1).to_pylist()


def _rows_to_batches(rows: list[dict]) -> Batches:
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
