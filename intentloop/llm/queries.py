"""Queries that run each operator with production parameters on a full table in a source folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.llm.corpus import read_corpus_table, repartition_texts, tokenizer_path
from intentloop.llm.decontamination.leaks import find_leaks
from intentloop.llm.jaccard.join import find_similar_groups
from intentloop.llm.licences.scan import fit_licence_scanner, scan_licences
from intentloop.llm.pieces.coding import PieceCodec
from intentloop.llm.quality.classifier import (
    MIN_QUALITY_SCORE,
    fit_quality,
    is_held_out,
    score_quality,
)
from intentloop.llm.secrets.forest import Forest, fit_forest
from intentloop.llm.secrets.scan import find_secrets
from intentloop.llm.secrets.starter import generate_starter_findings
from intentloop.llm.sharding import shard_texts
from intentloop.llm.token_counts import Vocabulary, count_tokens
from intentloop.llm.warc.records import read_records, write_records
from intentloop.llm.warc.revisits import (
    deduplicate,
    build_page_captures,
    resolve_revisits,
)
from intentloop.operators.sizing import ensure_parallelism
from intentloop.scratch import get_or_create_store

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
SHARDS = 8


def archive_pages(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write `pages` to `<store>/archives` and read back each page's WARC record metadata.

    Pages have no capture timestamp, so the records use the write time.
    """
    archive_dir = f"{get_or_create_store(spark, store)}/archives"
    captures = build_page_captures(
        read_corpus_table(spark, source, "pages"), datetime.now(UTC)
    )
    write_records(deduplicate(captures), archive_dir)
    records = resolve_revisits(read_records(spark, archive_dir, content=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, using the cache in `<store>/token_counts`."""
    vocabulary = Vocabulary.read(tokenizer_path(COUNTING_VOCABULARY, tokenizers))
    cache_dir = f"{get_or_create_store(spark, store)}/token_counts"
    counts = count_tokens(_read_documents(spark, source), vocabulary, cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality classifier on `labels`, excluding the holdout set, and score each document."""
    docs = _read_documents(spark, source)
    network = fit_quality(docs, read_corpus_table(spark, source, "labels"))
    prediction = score_quality(F.col("text"), network).alias("verdict")
    scored = repartition_texts(docs).select("doc_id", prediction)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "verdict.n_passages",
        "verdict.key_passage",
        "verdict.key_attention",
    )


def shard_documents(
    spark: SparkSession, source: str, shards: int = SHARDS, store: str | None = None
) -> DataFrame:
    """Write the documents to `<store>/shards` and read back a manifest of their locations.

    Shards have equal row counts and are stratified by source. The output folder must be new.
    `size` is the text's byte length plus one separator, and `text_crc32` lets readers verify the
    text; a null text has zero bytes. `grown_shard` is null because adding a shard reassigns all rows.
    """
    shard_dir = f"{get_or_create_store(spark, store)}/shards"
    sharded = shard_texts(_read_documents(spark, source), shards, shard_dir)
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    manifest = sharded.select(
        "doc_id",
        "shard",
        "slot",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Detect each document's licence families and the paragraphs that declare them."""
    docs = _read_documents(spark, source)
    return scan_licences(docs, fit_licence_scanner(docs))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Locate secrets in the documents using a random forest trained on the starter findings."""
    forest = Forest.of(fit_forest(generate_starter_findings(spark)))
    return find_secrets(ensure_parallelism(_read_documents(spark, source)), forest)


def document_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    codec = PieceCodec(spark, tokenizer_path(PIECE_MODEL, tokenizers))
    return codec.encode(_read_documents(spark, source))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents linked at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_similar_groups(_read_documents(spark, source))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return documents that leak a `benchmark` item, with the matched item and the evidence."""
    return find_leaks(
        _read_documents(spark, source), read_corpus_table(spark, source, "benchmark")
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents")
