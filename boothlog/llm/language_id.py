"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language, and Spark sums the partial counts. The resulting matrix of
log probabilities has a fixed size, and is broadcast to score batches of texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boothlog.llm.arrays import offsets_from_lengths, split_text_batches

UNDETERMINED = "und"
MAX_ORDER = 4
# Maximum model size in cells (languages times buckets), equivalent to 256 MiB.
MAX_CELLS = 1 << 26

_SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(0x20)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code point order, each with a log prior and a row of log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        code_points, offsets = _normalize_code_points(texts)
        scores = np.tile(self.log_priors[:, None], len(texts))
        # Buckets and offsets form a sparse count matrix; multiply it by the log probabilities.
        for buckets in _ngram_buckets(code_points, self.log_probabilities.shape[1]):
            for score, log_probs in zip(scores, self.log_probabilities):
                score += np.add.reduceat(
                    log_probs[buckets], offsets[:-1], dtype=np.float64
                )
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = np.logical_or.reduceat(code_points != _SPACE, offsets[:-1])
        predicted = np.array(self.languages)[scores.argmax(axis=0)]
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def fit_language_model(
    docs: DataFrame, bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null ``text`` and ``lang``.

    N-grams are hashed into ``2 ** bits`` buckets, and ``smoothing`` is added to every count.
    Raises ``ValueError`` if the model would exceed ``MAX_CELLS``.
    """
    examples = docs.select("text", "lang").dropna()
    n_buckets = 1 << bits
    doc_counts = dict(examples.groupBy("lang").count().take(MAX_CELLS // n_buckets + 1))
    if len(doc_counts) * n_buckets > MAX_CELLS:
        raise ValueError(
            f"over {MAX_CELLS // n_buckets} languages need fewer than {bits} bits"
        )
    languages = sorted(doc_counts)
    lang_offsets = {language: row * n_buckets for row, language in enumerate(languages)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(len(languages) * n_buckets, np.int64)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            code_points, offsets = _normalize_code_points(batch["text"])
            row_starts = np.repeat(
                [lang_offsets[x] for x in batch["lang"].to_pylist()], np.diff(offsets)
            )
            for buckets in _ngram_buckets(code_points, n_buckets):
                np.add.at(cell_counts, row_starts + buckets, 1)
        nonzero_cells = np.flatnonzero(cell_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "count": cell_counts[nonzero_cells]}
        )

    totals = examples.mapInArrow(count_ngrams, "cell bigint, count bigint").groupBy(
        "cell"
    )
    totals = totals.agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(languages), n_buckets), smoothing)
    counts.reshape(-1)[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    log_probabilities = np.log(counts / counts[:, 1:].sum(axis=1, keepdims=True))
    log_probabilities[:, 0] = 0
    priors = np.array([doc_counts[lang] for lang in languages]) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(
        languages, np.log(priors), log_probabilities.astype(np.float32)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each ``doc_id, text`` row, returning ``doc_id, lang_pred, score``.

    The full text is scored and other columns are ignored. ``score`` is the posterior probability,
    and ties go to the first language. Null texts and texts without letters get ``und`` with score
    0, as do all texts if the model is empty. Rows are classified independently, so null and
    duplicate ids pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            languages, scores = LanguageModel(**broadcast_model.value).classify(
                batch["text"]
            )
            preds = pa.array(languages.tolist(), pa.string())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": preds, "score": scores}
            )

    texts = docs.select("doc_id", "text")
    pred_schema = StructType.fromDDL("lang_pred string, score double")
    return texts.mapInArrow(
        classify_batches, StructType([texts.schema["doc_id"], *pred_schema])
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with non-letters replaced by spaces, and per-text offsets.

    Texts are padded with spaces so that no n-gram containing a letter crosses a text boundary.
    """
    padding = " " * (MAX_ORDER - 1)
    padded = [padding + (text or "").lower() + padding for text in texts.to_pylist()]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<U1")
    code_points = np.where(np.char.isalpha(characters), characters.view("<u4"), _SPACE)
    return code_points, offsets_from_lengths(np.array([len(text) for text in padded]))


def _ngram_buckets(code_points: np.ndarray, n_buckets: int) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of every n-gram, or 0 for n-grams without letters."""
    hashes = np.zeros(len(code_points), np.uint32)
    has_letter = np.zeros(len(code_points), bool)
    for order in range(MAX_ORDER):
        shifted = np.roll(code_points, -order)
        hashes = ((hashes ^ (hashes >> 15)) + shifted) * _MULTIPLIER
        has_letter |= shifted != _SPACE
        yield ((hashes >> (33 - n_buckets.bit_length())) * has_letter).astype(np.intp)
