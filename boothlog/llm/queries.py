"""Queries that run each corpus operator over a full table with its production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from boothlog.llm.embedding_duplicates import find_embedding_duplicates
from boothlog.llm.html_extraction import extract_main_text, fit_token_weights
from boothlog.llm.language_id import fit_language_model, identify_language
from boothlog.llm.line_templates import remove_recurring_lines
from boothlog.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from boothlog.llm.packing import tokenize_into_chunks, pack_chunks
from boothlog.llm.page_outcomes import label_pages
from boothlog.llm.perplexity_filter import evaluate_perplexity
from boothlog.llm.piece_sampling import sample_segmentations
from boothlog.llm.quality_rules import fit_ngram_ratios, judge_quality
from boothlog.llm.tables import read_junk_ids, read_corpus_table, read_trusted_ids
from boothlog.llm.tokenization import get_tokenizer_path
from boothlog.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_reputation,
    classify_urls,
)

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
LANGUAGE_FOLDS = 5
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the surrounding boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, fit_reputation(label_pages(pages)), URL_RULES)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; ``held_out`` flags the fifth reserved for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS
    held_out = coalesce(fold == 0, lit(True))
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it resembles the trusted documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return judge_quality(
        docs, fit_ngram_ratios(docs, read_trusted_ids(spark, data_dir))
    )


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity and filter decision using a model of trusted documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_perplexity(
        docs, read_trusted_ids(spark, data_dir), junk=read_junk_ids(spark, data_dir)
    )


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur across documents, and count the lines removed from each."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_recurring_lines(docs.select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80 percent of their word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that are connected by a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to two distinct segmentations per document, each with its decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sample_segmentations(docs, get_tokenizer_path(PIECE_VOCABULARY), decode=True)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document's tokens to positions in packed sequences of 2,048 tokens."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a CRC32 checksum."""
    chunks = tokenize_into_chunks(docs, get_tokenizer_path(PACKING_VOCABULARY))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
