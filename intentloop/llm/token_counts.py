"""Cached token counting, so each text is encoded only once per tokenizer.

The cache has one Parquet directory per tokenizer digest, with one row per content digest. It is
append-only, and a failed run adds nothing.
"""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from intentloop import files
from intentloop.llm.arrays import row_sums, split_batches
from intentloop.llm.corpus import select_id_and_text, text_digest
from intentloop.llm.parts import BATCH_BYTES, TextParts, make_encoder
from intentloop.operators.joins import skew_join
from intentloop.scratch import materialize
from intentloop.sources.formats import create_empty_df

_COUNTS_SCHEMA = "digest binary, n_tokens long"
_ID_RANGES = 32


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read the tokenizer file on the driver; executors do not need a local copy."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())

    def digest(self) -> str:
        """Return a hash of the file contents and the tokenizer library's name and version."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        version = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a per-text token counter that adds no special tokens, padding or truncation."""
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: np.array(
                [len(processor.encode(text.as_py())) for text in texts]
            )
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        widths = _token_widths(tokenizer)

        def count_batch(texts: pa.Array) -> np.ndarray:
            parts = TextParts(texts, widths)
            counts = parts.encoded(make_encoder(tokenizer)).value_lengths().to_numpy()
            return row_sums(counts[parts.order], parts.offsets)

        return count_batch


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_root: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its normalised text.

    Null text becomes an empty string (zero tokens) before `normalise` is applied. The default is
    a no-op, since case and whitespace affect byte-level token counts. Only distinct texts missing
    from the cache are encoded, and their counts are appended to it before this function returns.
    Every input row produces one output row, even if its id is null or duplicated.

    All texts are scanned once to compute digests. Cache misses are then fetched by id range, so
    when a corpus grows by new ids, only the new data is re-read and shuffled.
    """
    spark = docs.sparkSession
    cache_dir = f"{cache_root}/tokenizer={vocabulary.digest()}"
    texts_df = select_id_and_text(
        select_id_and_text(docs).withColumn("text", normalise(F.col("text")))
    )
    texts_df = texts_df.withColumn("digest", text_digest())
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests_df = materialize(texts_df.select("doc_id", n_bytes, "digest"))
    distinct_df = digests_df.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
    misses_df = materialize(
        distinct_df.join(_read_cached_counts(spark, cache_dir), "digest", "left_anti")
    )
    if not misses_df.isEmpty():
        # Partial aggregation deduplicates before the shuffle; Spark pre-filters if misses are few.
        deduped_df = (
            texts_df.filter(_build_id_range_predicate(misses_df))
            .groupBy("digest")
            .agg(F.first("text").alias("text"))
        )
        new_counts_df = _compute_token_counts(
            deduped_df.join(misses_df, "digest", "left_semi"), vocabulary
        )
        new_counts_df.write.mode("append").parquet(cache_dir)
    counts_df = skew_join(
        digests_df, _read_cached_counts(spark, cache_dir), ["digest"], "left"
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens")


def _build_id_range_predicate(df: DataFrame) -> str:
    """Build a pushdown predicate that covers the ids in `df` with about `_ID_RANGES` ranges."""
    id_bounds = F.min("doc_id"), F.max("doc_id")
    min_id, max_id = (bound or 0 for bound in df.agg(*id_bounds).first())
    bucket = F.expr(f"doc_id DIV {(max_id - min_id) // _ID_RANGES + 1}L")
    return " OR ".join(
        "doc_id IS NULL" if low is None else f"(doc_id >= {low}L AND doc_id <= {high}L)"
        for _, low, high in df.groupBy(bucket).agg(*id_bounds).collect()
    )


def _read_cached_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read the cached counts, deduplicating in case two runs appended the same digest."""
    if not files.has_data(spark, cache_dir):
        return create_empty_df(spark, _COUNTS_SCHEMA)
    return (
        spark.read.schema(_COUNTS_SCHEMA).parquet(cache_dir).dropDuplicates(["digest"])
    )


def _compute_token_counts(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocab_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (vocabulary.suffix, vocabulary.content)
    )

    def count_partition_tokens(batches):
        counter = None
        for batch in split_batches(batches, budget=BATCH_BYTES):
            counter = counter or Vocabulary(*vocab_broadcast.value).counter()
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": counter(batch["text"])}
            )

    return texts_df.mapInArrow(count_partition_tokens, _COUNTS_SCHEMA)


def _token_widths(tokenizer: tokenizers.Tokenizer) -> np.ndarray | None:
    """Return bytes per token id for a byte-level tokenizer that splits on spaces, else None."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    splits_into_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    if tokenizer.normalizer or not splits_into_words or pre_tokenizer.add_prefix_space:
        return None
    token_to_id = tokenizer.get_vocab()
    consumes_spaces = any(
        " " in token.content or token.lstrip or token.rstrip
        for token in added_tokens.values()
    )
    if consumes_spaces or any(byte not in token_to_id for byte in ByteLevel.alphabet()):
        return None
    widths = np.zeros(max(token_to_id.values()) + 1, np.int64)
    widths[list(token_to_id.values())] = list(map(len, token_to_id))
    widths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return widths
