"""Main-text extraction from web pages using maximum subsequence segmentation.

Words score positive and tags negative, and one linear scan finds the span with the highest sum.
See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). A token's weight is based on how often its kind appears in the main content
of labelled pages. Labels come from ``<article>`` and ``<main>`` landmarks. The same pages are also
counted with the landmark masked, to learn weights for pages that have none.

A landmark may contain only a teaser, so its content is scored against the rest of the page using
the learnt weights and a bounded bonus. If it scores at least as high, it defines the article's
boundaries; otherwise it is treated as boilerplate.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from boothlog.llm.arrays import split_text_batches
from boothlog.llm.html_tokens import (
    INLINE_TAGS,
    INSIDE,
    LINK_WORDS,
    OUTSIDE,
    PROSE_TAGS,
    UNMARKED,
    WORDS,
    Token,
    iter_candidate_tokenizations,
    tokenize_page,
)

MAX_TOKEN_KINDS = 2_000
# Score multipliers for page segments that are inside a landmark or have a headline.
LANDMARK_BONUS, HEADLINE_BONUS = 2, 4

_MIN_WEIGHT = 0.001
_PRIOR_TOKENS = 10
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from the main-content and total counts of each ``(zone, kind)``."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, zone: str, kind: str) -> float:
        """Scale the smoothed content ratio to [-1, 1], clamping words positive and tags negative."""
        content, total = self.counts.get((zone, kind), (0, 0))
        ratio = (content + _PRIOR_TOKENS * _prior_content_ratio(zone, kind)) / (
            total + _PRIOR_TOKENS
        )
        if kind in (WORDS, LINK_WORDS):
            return max(2 * ratio - 1, _MIN_WEIGHT**2)
        return min(2 * ratio - 1, -_MIN_WEIGHT)


def fit_token_weights(pages: DataFrame) -> TokenWeights:
    """Fit token weights on all pages whose ``html`` has an article or main landmark.

    Sites can define custom tags, so only the ``MAX_TOKEN_KINDS`` most frequent kinds get a fitted
    weight. The rest fall back to their prior, as do all kinds if no page has a landmark.
    """
    schema = "zone string, kind string, content bigint, total bigint"
    counts = (
        pages.select(col("html").alias("text"))
        .mapInArrow(_count_tokens, schema)
        .groupBy("zone", "kind")
        .agg(F.sum("content").alias("content"), F.sum("total").alias("total"))
        .orderBy(desc("total"), "zone", "kind")
        .take(MAX_TOKEN_KINDS)
    )
    return TokenWeights(
        {(zone, kind): (content, total) for zone, kind, content, total in counts}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each ``page_id, url, html`` row, with no shuffle.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are separated by
    a blank line. Boilerplate inside the highest-scoring span is dropped, and ties go to the first
    span. Null pages and pages without words produce an empty string. Each page is processed whole
    and independently, so null and duplicate ids pass through. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            texts = [
                extract_page_text(page or "", weights)
                for page in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    raw_pages = pages.select("page_id", "url", col("html").alias("text"))
    extracted = raw_pages.mapInArrow(extract, raw_pages.schema)
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(page: str, weights: TokenWeights) -> str:
    """Return the text of the page's highest-scoring token span."""
    tokens = next(
        tokens
        for tokens in iter_candidate_tokenizations(page)
        if _is_marked_content_best(tokens, weights)
    )
    scores = (
        _token_size(token) * weights.weight(token.zone, token.kind) for token in tokens
    )
    start, end = find_max_subarray(scores)
    return _render_text(tokens[start:end])


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray, empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = running_sum
    return best_span


def _is_marked_content_best(tokens: Sequence[Token], weights: TokenWeights) -> bool:
    """Return True if the landmark scores highest after its bonus, or if there is no landmark."""
    best_scores = {INSIDE: 0.0, OUTSIDE: 0.0}
    for zone, segment in groupby(tokens, lambda token: token.zone):
        if zone != UNMARKED:
            best_scores[zone] = max(
                best_scores[zone], _score_candidate(list(segment), weights)
            )
    return LANDMARK_BONUS * best_scores[INSIDE] >= best_scores[OUTSIDE]


def _score_candidate(tokens: Sequence[Token], weights: TokenWeights) -> float:
    """Score the best span, ignoring zones, with a bonus if it contains or follows a headline."""
    scores = [
        _token_size(token) * weights.weight(UNMARKED, token.kind) for token in tokens
    ]
    start, end = find_max_subarray(scores)
    prev_text_index = max(
        (index for index in range(start) if scores[index] > 0), default=0
    )
    has_headline = any(token.kind == "h1" for token in tokens[prev_text_index:end])
    return sum(scores[start:end]) * (HEADLINE_BONUS if has_headline else 1)


def _prior_content_ratio(zone: str, kind: str) -> float:
    if zone != UNMARKED:
        return float(zone == INSIDE)
    if kind == WORDS:
        return 1.0
    if kind in (LINK_WORDS, "a", "td", "th", "tr"):
        return 0.4
    return 0.48 if kind in INLINE_TAGS or kind in PROSE_TAGS else 0.0


def _token_size(token: Token) -> int:
    return len(token.text.split()) if token.kind in (WORDS, LINK_WORDS) else 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        content_counts, total_counts = Counter(), Counter()
        for page in batch["text"].drop_null().to_pylist():
            for token in tokenize_page(page):
                if token.zone != UNMARKED:
                    total_counts[token.zone, token.kind] += _token_size(token)
        for (zone, kind), count in list(total_counts.items()):
            total_counts[UNMARKED, kind] += count
            if zone != OUTSIDE:
                content_counts[zone, kind] = content_counts[UNMARKED, kind] = count
        if total_counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "zone": zone,
                        "kind": kind,
                        "content": content_counts[zone, kind],
                        "total": count,
                    }
                    for (zone, kind), count in total_counts.items()
                ]
            )


def _render_text(tokens: Sequence[Token]) -> str:
    blocks = [[]]
    for token in tokens:
        if token.kind in (WORDS, LINK_WORDS):
            blocks[-1].append(token.text)
        elif token.kind == "br":
            blocks[-1].append(" ")
        elif token.kind not in INLINE_TAGS:
            blocks.append([])
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
