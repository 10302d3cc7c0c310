"""From raw documents to packed training sequences: filter twice, deduplicate twice, and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Models are fitted on each stage's own input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from boothlog.llm.line_templates import remove_recurring_lines
from boothlog.llm.near_duplicates import drop_near_duplicates
from boothlog.llm.perplexity_filter import filter_by_perplexity
from boothlog.llm.quality_rules import drop_low_quality, fit_ngram_ratios
from boothlog.llm.queries import build_packing_plan
from boothlog.llm.tables import (
    WORD_PATTERN,
    read_junk_ids,
    read_corpus_table,
    materialize_to_storage,
    read_trusted_ids,
)
from boothlog.session import session_builder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or unlike the trusted documents.

    Rows are evaluated independently, so null IDs and duplicate rows are kept if their text passes.
    """
    return drop_low_quality(
        docs, fit_ngram_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or whose perplexity is too high for their language.

    Null IDs, null languages and duplicate rows are kept if their text passes.
    """
    return filter_by_perplexity(
        docs, read_trusted_ids(spark, sf_dir), junk=read_junk_ids(spark, sf_dir)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents with no words left, and recompute ``n_chars``.

    Duplicate texts and rows are cleaned identically and left for the next stage to deduplicate.
    """
    cleaned = remove_recurring_lines(docs, count_as=None).filter(
        col("text").rlike(WORD_PATTERN)
    )
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (the lowest ID), plus all rows with a null ID."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to sequence positions. Null text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = materialize_to_storage(apply_stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the place of every piece")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.tables).write.parquet(
        args.output
    )
