"""Batched, multithreaded SentencePiece encoding and decoding of full texts on Spark."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from intentloop.llm.arrays import (
    to_list_array,
    flatten_lists,
    release_memory,
    row_sums,
    slice_by_size,
    split_batches,
)
from intentloop.llm.corpus import repartition_texts
from intentloop.llm.parts import BATCH_BYTES, Encoder, TextParts, make_encoder
from intentloop.llm.pieces.backend import (
    SPACE_MARKER,
    build_tokenizer,
    piece_widths,
    get_control_ids,
)
from intentloop.llm.pieces.model_file import PieceModel

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class PieceCodec:
    """A tokenizer built once on the driver from a `.model` file and broadcast to the executors.

    Each task uses `threads` threads; set `spark.task.cpus` to match if executors run at capacity.
    """

    def __init__(self, spark: SparkSession, path: str | Path, threads: int = 2):
        model_bytes = Path(path).read_bytes()
        model = PieceModel.parse(model_bytes)
        self.threads = threads
        self.size = len(model.pieces)
        self.widths = piece_widths(model)
        self.silent = get_control_ids(model)
        self.original = spark.sparkContext.broadcast(model_bytes)
        self.rebuilt = spark.sparkContext.broadcast(build_tokenizer(model).to_str())
        release_memory()

    def encode(self, docs: DataFrame, verify: bool = True) -> DataFrame:
        """Encode each full text to `doc_id`, `ids` and `n_tokens`, without adding special tokens.

        `parity` is true if the sentencepiece library produces the same ids for every chunk of the
        text. `round_trip` is true if the rebuilt tokenizer decodes the ids back to the text, which
        holds unless the model normalises the text or the text contains the metaspace character.
        Both are null when `verify` is false.
        A null or empty text has no ids, and `doc_id` may be null or duplicated.
        """
        model_bc = self.original
        tokenizer_bc = self.rebuilt
        threads = self.threads
        widths = self.widths
        vocab_size, control_ids = self.size, self.silent

        def encode(batches):
            tokenizer = encoder = reference = None
            for batch in split_batches(batches, budget=BATCH_BYTES):
                if encoder is None:
                    tokenizer = _load_tokenizer(tokenizer_bc.value, threads)
                    encoder = make_encoder(tokenizer)
                    reference = SentencePieceProcessor(
                        model_proto=model_bc.value, num_threads=1
                    )
                texts = batch["text"].cast(pa.string())
                ids, parity = _encode_with_parity_check(
                    texts, widths, encoder, reference.encode if verify else None
                )
                round_trip = parity
                if verify:
                    decoded = pa.concat_arrays(
                        list(_decode_ids(ids, tokenizer, vocab_size, control_ids))
                    )
                    round_trip = pc.equal(decoded, texts)
                counts = ids.value_lengths().cast(pa.int64())
                names = ["doc_id", "ids", "n_tokens", "parity", "round_trip"]
                yield pa.record_batch(
                    [batch["doc_id"], ids, counts, parity, round_trip], names
                )

        schema = "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean"
        return repartition_texts(docs).mapInArrow(encode, schema)

    def decode(self, ids: Column) -> Column:
        """Decode an id array to text; null if the array is null or has a null or out-of-range id."""
        tokenizer_bc = self.rebuilt
        threads = self.threads
        vocab_size = self.size
        control_ids = self.silent

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _load_tokenizer(tokenizer_bc.value, threads)
            for batch in batches:
                yield from _decode_ids(batch, tokenizer, vocab_size, control_ids)

        return F.arrow_udf(decode, "string")(ids)


def _load_tokenizer(tokenizer_json: str, threads: int) -> Tokenizer:
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    return Tokenizer.from_str(tokenizer_json)


def _encode_with_parity_check(
    texts: pa.Array,
    widths: np.ndarray | None,
    encoder: Encoder,
    reference_encoder: Encoder | None,
) -> tuple[pa.Array, pa.Array]:
    """Return each text's ids and whether they match the reference encoder on every chunk."""
    prefix_length = 0
    if widths is not None:
        # With an explicit dummy prefix, every chunk starts with a space that the encoders restore.
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        texts, prefix_length = pc.if_else(pc.equal(texts, ""), texts, prefixed), 1
    parts = TextParts(texts, widths)

    def encode_parts(encode: Encoder) -> pa.Array:
        return parts.encoded(
            lambda chunks: encode([chunk[prefix_length:] for chunk in chunks])
        )

    ids = encode_parts(encoder)
    if not reference_encoder:
        return parts.joined(ids), pa.nulls(len(texts), pa.bool_())
    mismatches = np.zeros(len(ids), bool)
    if ids != (expected_ids := encode_parts(reference_encoder)):
        mismatches[:] = [
            actual != expected for actual, expected in zip(ids, expected_ids)
        ]
    return parts.joined(ids), pa.array(
        row_sums(mismatches[parts.order], parts.offsets) == 0
    )


def _decode_ids(
    ids: pa.Array, tokenizer: Tokenizer, vocab_size: int, control_ids: list[int]
) -> Iterator[pa.Array]:
    """Decode lists of ids, yielding one array of texts per slice."""
    for rows in slice_by_size(
        4 * ids.value_lengths().fill_null(0).to_numpy().astype(int)
    ):
        values, offsets = flatten_lists(ids[rows], missing=-1)
        out_of_range = (values < 0) | (values >= vocab_size)
        valid_indices = np.flatnonzero(~out_of_range & ~np.isin(values, control_ids))
        sequences = np.split(
            values[valid_indices], np.searchsorted(valid_indices, offsets[1:-1])
        )
        texts = pa.array(
            tokenizer.decode_batch([seq.tolist() for seq in sequences]), pa.string()
        )
        is_valid = pc.and_(ids[rows].is_valid(), row_sums(out_of_range, offsets) == 0)
        yield pc.if_else(is_valid, texts, None)
