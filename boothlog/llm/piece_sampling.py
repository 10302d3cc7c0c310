"""Sample distinct SentencePiece segmentations of whole texts, and decode them.

The Gumbel-top-k trick samples without replacement by adding Gumbel noise to each segmentation's log
probability and taking the top ``k``. A* search finds these without enumerating the rest: a set of
paths is scored by its maximum perturbed value, which can be sampled directly from the set's total
probability. See Kool et al., "Stochastic Beams and Where to Find Them" (2019).

Encoding and decoding are both row-wise and need no shuffle.
"""

import hashlib
import heapq
import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from boothlog.llm.arrays import (
    from_byte_buffers,
    offsets_from_lengths,
    to_byte_buffers,
    split_text_batches,
)
from boothlog.llm.piece_lattice import Lattice, Vocabulary

_SAMPLE_SCHEMA = (
    "sample int, ids array<int>, log_probability double, log_inclusion double"
)
_SLICE_BYTES = 3 << 20
_STEPS_PER_BATCH = 128
# Upper bound on double-precision Gumbel noise; path sets that trail by more can be pruned.
_MAX_GUMBEL_NOISE = 37.0


class Sample(NamedTuple):
    ids: np.ndarray
    log_probability: float
    log_inclusion: float


class _PathSet(NamedTuple):
    """The paths that follow ``prefix`` into ``word`` and whose next edge is not in ``barred``."""

    prefix: np.ndarray
    word: int
    barred: tuple[int, ...]


def sample_segmentations(
    docs: DataFrame,
    model_path: str | Path,
    num_samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    decode: bool = False,
) -> DataFrame:
    """Sample up to ``num_samples`` distinct segmentations for each ``doc_id, text`` row.

    Returns ``doc_id, sample, ids, log_probability, log_inclusion``. ``log_inclusion`` is the log
    inclusion probability, conditional on the highest perturbed score that was not sampled.
    Weighting samples by probability / inclusion probability gives unbiased estimates of sums.

    A text with fewer segmentations yields all of them, each with inclusion probability 1. An empty
    text yields one sample with empty ids, and a null text yields one with null ids.

    The RNG is seeded only by ``seed`` and ``doc_id``, so retries and duplicate rows produce the
    same samples. A null id is treated like any other id. Other columns are ignored.

    Texts are not normalised, so decoding is lossless. ``decode`` adds the decoded ``text`` in the
    same task, which is cheaper than calling ``decode_pieces`` afterwards.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in split_text_batches(batches, _SLICE_BYTES):
            vocabulary = vocabulary or Vocabulary(broadcast_model.value, alpha)
            sampled = _sample_batch(batch, vocabulary, num_samples, seed)
            if decode:
                sampled = sampled.append_column(
                    "text", _decode_batch(sampled["ids"], vocabulary)
                )
            yield sampled

    input_df = docs.select("doc_id", "text")
    sample_schema = StructType.fromDDL(
        _SAMPLE_SCHEMA + (", text string" if decode else "")
    )
    return input_df.mapInArrow(
        encode, StructType([input_df.schema["doc_id"], *sample_schema])
    )


def decode_pieces(ids: Column | str, model_path: str | Path) -> Column:
    """Decode a column of piece id arrays to text.

    Null input returns null. Control pieces and null or unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    model_proto = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = None
        for id_lists in batches:
            vocabulary = vocabulary or Vocabulary(model_proto)
            yield _decode_batch(id_lists, vocabulary)

    return decode(ids)


def _decode_batch(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    is_valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.surfaces)))
    if is_valid.false_count:
        ids = pc.if_else(is_valid, ids, None)
    data, piece_offsets = to_byte_buffers(vocabulary.surfaces.take(ids))
    offsets = piece_offsets[
        offsets_from_lengths(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = [
        text.decode(errors="replace").removeprefix(vocabulary.prefix)
        for text in from_byte_buffers(data, offsets).to_pylist()
    ]
    return pa.array(texts, pa.string(), mask=np.array(id_lists.is_null()))


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, num_samples: int, seed: int
) -> pa.RecordBatch:
    texts = batch["text"]
    prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
    data, offsets = to_byte_buffers(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    lattice = Lattice(vocabulary, data, offsets)
    rngs = [_make_rng(seed, doc_id) for doc_id in batch["doc_id"].to_pylist()]
    walks = [
        lattice.walk(
            np.concatenate([rng.random(n) for rng, n in zip(rngs, np.diff(offsets))])
        )
        for _ in range(num_samples)
    ]
    records = [
        (row, rank, *sample)
        for row, rng in enumerate(rngs)
        for rank, sample in enumerate(_search_top_paths(lattice, row, walks, rng))
    ]
    rows, ranks, ids, log_probabilities, log_inclusions = map(list, zip(*records))
    id_offsets = offsets_from_lengths(np.array([len(pieces) for pieces in ids]))
    null_mask = texts.is_null().take(rows)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "sample": pa.array(ranks, pa.int32()),
            "ids": pa.ListArray.from_arrays(
                id_offsets, np.concatenate(ids), mask=null_mask
            ),
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
        }
    )


def _make_rng(seed: int, key: object) -> np.random.Generator:
    digest = hashlib.blake2b(repr((seed, key)).encode(), digest_size=16).digest()
    return np.random.default_rng(int.from_bytes(digest, "little"))


def _search_top_paths(
    lattice: Lattice, row: int, walks: list[tuple], rng: np.random.Generator
) -> list[Sample]:
    """Find one text's top paths by perturbed log probability, using best-first search.

    The heuristic is exact, so the top set's best path inherits the set's score and is a random
    sample from that set. The path comes from a random walk precomputed for the whole batch. The
    set's remaining paths are partitioned by where they first diverge from it, and each subset gets
    a score below its parent's.
    """
    first_word, end_word = lattice.word_bounds[row : row + 2]
    all_paths = _PathSet(np.zeros(0, np.int32), first_word - 1, ())
    frontier, paths = [(rng.gumbel(), all_paths)], []
    for edges, edge_offsets in walks:
        if not frontier:
            break
        (score, best_set), *frontier = frontier
        suffix = _sample_word_suffix(lattice, best_set.barred, rng)
        tail_offsets = edge_offsets[best_set.word + 1 : end_word + 1]
        path = np.concatenate(
            [best_set.prefix, suffix, edges[tail_offsets[0] : tail_offsets[-1]]]
        )
        log_probs = lattice.log_chance.take(path)
        paths.append((lattice.piece.take(path), float(log_probs.sum())))

        top_k = len(walks) + 1 - len(paths)
        prefix_len = len(best_set.prefix)
        for perturbed, step in _select_top_branches(
            lattice, path, log_probs, best_set, top_k, rng
        ):
            walk_index = tail_offsets[0] + step - prefix_len - len(suffix)
            word = best_set.word + int(
                tail_offsets.searchsorted(walk_index, side="right")
            )
            excluded = (
                (*best_set.barred, path[step]) if step == prefix_len else (path[step],)
            )
            frontier.append(
                (
                    -np.logaddexp(-score, -perturbed),
                    _PathSet(path[:step], word, excluded),
                )
            )
        frontier = heapq.nlargest(top_k, frontier, key=lambda entry: entry[0])

    threshold = frontier[0][0] if frontier else -math.inf
    return [
        Sample(ids, log_p, _log_inclusion_probability(log_p - threshold))
        for ids, log_p in paths
    ]


def _select_top_branches(
    lattice: Lattice,
    path: np.ndarray,
    log_probs: np.ndarray,
    path_set: _PathSet,
    top_k: int,
    rng: np.random.Generator,
) -> list[tuple[float, int]]:
    """Return the ``top_k`` branch points along a path, ranked by perturbed log probability."""
    prefix_len, best = len(path_set.prefix), []
    cum_log_prob = log_probs[:prefix_len].sum()
    for start in range(prefix_len, len(path), _STEPS_PER_BATCH):
        if len(best) == top_k and cum_log_prob + _MAX_GUMBEL_NOISE < best[-1][0]:
            break
        chunk = log_probs[start : start + _STEPS_PER_BATCH]
        prefix_log_probs = cum_log_prob + chunk.cumsum() - chunk
        with np.errstate(divide="ignore"):
            branch_log_probs = np.log(-np.expm1(chunk))
        if start == prefix_len and path_set.barred:
            alternatives = _alternative_edges(
                lattice, (*path_set.barred, path[prefix_len])
            )
            branch_log_probs[0] = np.logaddexp.reduce(lattice.log_chance[alternatives])
        scores = prefix_log_probs + branch_log_probs + rng.gumbel(size=len(chunk))
        best += [
            (scores[i], start + i)
            for i in scores.argsort()[-top_k:]
            if scores[i] > -math.inf
        ]
        best = sorted(best, reverse=True)[:top_k]
        cum_log_prob = prefix_log_probs[-1] + chunk[-1]
    return best


def _alternative_edges(lattice: Lattice, excluded: tuple[int, ...]) -> list[int]:
    """Return the other outgoing edges of the excluded edges' source node."""
    node = lattice.first_edge.searchsorted(np.int64(excluded[0]), side="right") - 1
    return [
        edge
        for edge in range(*lattice.first_edge[node : node + 2])
        if edge not in excluded
    ]


def _sample_word_suffix(
    lattice: Lattice, excluded: tuple[int, ...], rng: np.random.Generator
) -> np.ndarray:
    """Sample a path from the excluded edges' source node to the word end, avoiding those edges."""
    suffix = []
    candidates = _alternative_edges(lattice, excluded) if excluded else []
    while candidates:
        perturbed = lattice.log_chance[candidates] + rng.gumbel(size=len(candidates))
        suffix.append(candidates[perturbed.argmax()])
        node = lattice.target[suffix[-1]]
        candidates = list(range(*lattice.first_edge[node : node + 2]))
    return np.array(suffix, np.int32)


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a path's Gumbel-perturbed score exceeds a threshold.

    ``margin`` is the path's log probability minus the threshold.
    """
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
