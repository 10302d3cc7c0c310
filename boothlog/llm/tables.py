"""Corpus table schemas, readers and helpers shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    explode,
    lit,
    regexp_replace,
    split,
)

from boothlog.session import default_settings
from boothlog.sources.scratch import stage
from boothlog.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_IDS = 4_000_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``CORPUS_SCHEMAS``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of every document labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def read_junk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of every document labelled as low quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 0")
        .select("doc_id")
    )


def mark_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Add a boolean ``trusted`` column indicating whether ``doc_id`` is in ``trusted_ids``.

    The ids are counted eagerly to choose the join strategy: a broadcast join for up to
    ``max_broadcast_ids`` rows, and a shuffle join otherwise. The result is the same either way.
    """
    lookup_df = trusted_ids.select("doc_id").distinct().withColumn("trusted", lit(True))
    if trusted_ids.count() <= max_broadcast_ids:
        lookup_df = broadcast(lookup_df)
    return (
        docs.drop("trusted")
        .join(lookup_df, "doc_id", "left")
        .fillna({"trusted": False})
    )


def materialize_to_storage(df: DataFrame, purpose: str) -> DataFrame:
    """Stage ``df`` in shared storage and clean up the shuffle files used to compute it."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df, purpose)


def split_words(text: Column) -> Column:
    """Return the ``WORD_PATTERN`` matches via a single-character split, which is twice as fast."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so it is evaluated once per row, however it is used downstream.

    The optimizer inlines plain expressions into the filters and lambdas that reference them, which
    could split a text again for every word. Generators are never inlined.
    """
    return explode(array(expr))
