"""Corpus table readers and document transformations shared by several operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.functions.records import seeded_hash
from intentloop.operators.sizing import ensure_parallelism
from intentloop.scratch import materialize
from intentloop.settings import SEED


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs_df.select(F.col("doc_id").cast("long"), text.alias("text"))


def text_digest() -> Column:
    """Return the SHA-256 digest of `text` for use as a join key."""
    return F.unhex(F.sha2(F.col("text").cast("string"), 256))


def repartition_texts(docs_df: DataFrame) -> DataFrame:
    """Apply `select_id_and_text` and ensure enough partitions for expensive processing.

    The input is shuffled only if it has fewer files than there are cores.
    """
    return ensure_parallelism(select_id_and_text(docs_df), docs_df)


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null ID and deduplicate by ID, keeping the row whose text sorts last.

    The IDs are checked first so that the text is shuffled only if there are duplicates.
    """
    valid_df = docs_df.filter(F.col("doc_id").isNotNull())
    if (
        valid_df.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .agg(F.count("*"))
        .first()[0]
        == 0
    ):
        return valid_df
    max_text_row = F.max_by(F.struct("*"), F.struct("text"))
    return valid_df.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def sample_texts(
    docs_df: DataFrame,
    max_documents: int,
    max_bytes: int,
    eligible_df: DataFrame | None = None,
) -> DataFrame:
    """Draw a seeded sample of whole texts for model fitting, within the document and byte limits.

    Distinct IDs are sampled, restricted to `eligible_df` if given. For duplicate IDs, the text that
    sorts last is used. Texts that would push the total size over `max_bytes` are skipped.
    """
    texts_df = select_id_and_text(docs_df)
    id_hash = seeded_hash(SEED, "doc_id")
    ids_df = texts_df.select("doc_id").dropna()
    if eligible_df is not None:
        ids_df = ids_df.join(eligible_df.select("doc_id"), "doc_id", "left_semi")
    # Prefilter so that only a few times `max_documents` IDs reach the sort, for any task count.
    fraction = (
        4
        * max_documents
        / max(ids_df.agg(F.approx_count_distinct("doc_id")).first()[0], 1)
    )
    sampled_ids_df = (
        ids_df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(id_hash)
        .limit(max_documents)
    )
    sample_df = filter_by_ids(
        texts_df, [row.doc_id for row in sampled_ids_df.collect()]
    )
    sample_df = materialize(
        sample_df.groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    selected_ids = []
    for _, doc_id, size in sorted(
        sample_df.select(id_hash, "doc_id", F.octet_length("text")).collect()
    ):
        if size <= max_bytes:
            max_bytes -= size
            selected_ids.append(doc_id)
    return filter_by_ids(sample_df, selected_ids)


def filter_by_ids(df: DataFrame, ids: list[int]) -> DataFrame:
    """Filter rows by `doc_id`, using a SQL string to send all IDs to the JVM in a single call."""
    return df.filter(f"doc_id IN ({', '.join(f'{i}L' for i in ids) or 'NULL'})")
