"""Build an inverted index of shingles and represent each document by its posting lists.

Shingles are 64-bit hashes. Identical posting lists are merged into one weighted list, and shingles
unique to one document need no list, so most documents end up with few lists or none.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloop.llm.arrays import (
    HashLookup,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    mix64,
    split_batches,
)
from intentloop.llm.words import ngram_hashes, tokenize_whitespace
from intentloop.operators.sizing import get_shuffle_partitions
from intentloop.scratch import materialize

Postings = tuple[np.ndarray, np.ndarray]

# Number of postings a task sorts at once, and the maximum number of partitions it writes to.
POSTINGS_PER_TASK = 1 << 20
FAN_OUT = 4096

# Minimum sample count for a shingle to be frequent. The sampling rate drops for very large corpora.
FREQUENT_IN_SAMPLE = 8
SAMPLE_ONE_IN = 128
_MAX_SAMPLE_SIZE = 1_000_000
_MAX_FREQUENT_SHINGLES = 1 << 18
_MAX_CACHED_DIGESTS = 1 << 17

_PACKED_POSTINGS_SCHEMA = "bucket int, shingles binary, ids binary"
_POSTING_LISTS_TYPE = (
    "array<struct<length long, list_id long, anchor long, weight long>>"
)


def index_documents(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return document profiles and shared posting lists. Document ids must be unique.

    The first DataFrame has `doc_id`, `n_shingles`, the shingle set's `digest` and its `frequent`
    lists. The second has `doc_id` and the remaining `lists` shared with other documents. Among
    documents with identical sets, it is only guaranteed to be complete for the smallest id.

    Frequent shingles are detected by sampling and stored with their documents, so no task has to
    collect their posting lists. Sampling only affects how a shingle is processed, never whether it
    is counted.
    """
    frequent_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, width)
    )
    profiles = materialize(_build_profiles(texts, width, frequent_shingles))
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(texts), math.ceil(total_shingles / POSTINGS_PER_TASK)
    )
    posting_lists = (
        _build_shared_posting_lists(texts, width, frequent_shingles, n_buckets)
        .groupBy("members")
        .count()
    )
    entry = F.struct(
        F.size("members").cast("long").alias("length"),
        F.xxhash64("members").alias("list_id"),
        F.array_min("members").alias("anchor"),
        F.col("count").alias("weight"),
    )
    entries = posting_lists.select("members", entry.alias("entry"))
    entries = entries.select(F.explode("members").alias("doc_id"), "entry")
    return profiles, entries.groupBy("doc_id").agg(
        F.collect_list("entry").alias("lists")
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array with row offsets.

    A text with at least one word but fewer than `width` is padded to form a single shingle.
    """
    words = tokenize_whitespace(texts)
    word_counts = np.diff(words.offsets)
    pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingle_counts = np.maximum(word_counts + pad_lengths - width + 1, 0)
    shingles = ngram_hashes(padded, width)[
        concat_ranges(counts_to_offsets(word_counts + pad_lengths)[:-1], shingle_counts)
    ]
    offsets = counts_to_offsets(shingle_counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _find_frequent_shingles(texts: DataFrame, width: int) -> pa.StructArray:
    """Return a posting list entry per frequent shingle, sorted by `list_id` (the shingle hash)."""

    def emit_postings(batches):
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            yield pa.record_batch({"list_id": shingles, "doc_id": ids})

    sample_modulus = max(SAMPLE_ONE_IN, texts.count() // _MAX_SAMPLE_SIZE)
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
    frequent_df = (
        sample.mapInArrow(emit_postings, "list_id long, doc_id long")
        .groupBy("list_id")
        .agg(
            (F.count("*") * sample_modulus).alias("length"),
            F.min("doc_id").alias("anchor"),
        )
        .filter(F.col("length") >= FREQUENT_IN_SAMPLE * sample_modulus)
        .select("length", "list_id", "anchor", F.lit(1).cast("long").alias("weight"))
    )
    top_shingles = (
        frequent_df.orderBy(F.desc("length"), "list_id")
        .limit(_MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    columns = [
        column.combine_chunks() for column in top_shingles.sort_by("list_id").columns
    ]
    return pa.StructArray.from_arrays(columns, top_shingles.column_names)


class _ShingleSetBatch(NamedTuple):
    """A batch's ids, set sizes and 128-bit set digests, and the shingles that need indexing."""

    ids: np.ndarray
    sizes: np.ndarray
    digests: list[bytes]
    shingles: np.ndarray
    offsets: np.ndarray


def _iter_shingle_set_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[_ShingleSetBatch]:
    """Yield shingle set batches, omitting shingles for sets the task has seen with a smaller id."""
    min_id_by_digest = {}
    for batch in split_batches(batches):
        shingles, offsets = build_shingle_sets(batch["text"], width)
        ids = batch["doc_id"].to_numpy()
        sizes = np.diff(offsets)
        digest_halves = [
            row_sums(shingles, offsets),
            row_sums(mix64(shingles), offsets),
        ]
        digests = [digest.tobytes() for digest in np.column_stack(digest_halves)]
        if len(min_id_by_digest) > _MAX_CACHED_DIGESTS:
            min_id_by_digest.clear()
        for digest, doc_id in zip(digests, ids.tolist()):
            min_id_by_digest[digest] = min(min_id_by_digest.get(digest, doc_id), doc_id)
        needs_indexing = ids == [min_id_by_digest[digest] for digest in digests]
        shingles_to_index = shingles[np.repeat(needs_indexing, sizes)]
        yield _ShingleSetBatch(
            ids,
            sizes,
            digests,
            shingles_to_index,
            counts_to_offsets(sizes * needs_indexing),
        )


def _build_profiles(
    texts: DataFrame, width: int, frequent_shingles: Broadcast
) -> DataFrame:
    def emit_profiles(batches):
        frequent_lookup = HashLookup(
            frequent_shingles.value.field("list_id").to_numpy()
        )
        for batch in _iter_shingle_set_batches(batches, width):
            positions, entry_indices = frequent_lookup.find(batch.shingles)
            frequent_lists = to_list_array(
                frequent_shingles.value.take(entry_indices),
                np.searchsorted(positions, batch.offsets),
            )
            columns = [batch.ids, batch.sizes, batch.digests, frequent_lists]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "frequent"]
            )

    schema = (
        f"doc_id long, n_shingles long, digest binary, frequent {_POSTING_LISTS_TYPE}"
    )
    return texts.mapInArrow(emit_profiles, schema)


def _build_shared_posting_lists(
    texts: DataFrame, width: int, frequent_shingles: Broadcast, n_buckets: int
) -> DataFrame:
    """Return one row of sorted `members` for each shingle that is shared but not frequent.

    Postings are packed by the thousand for the shuffle. If there are too many buckets for a task to
    fill a packed row for each, they are repartitioned in multiple stages, as in a radix sort.
    """

    def emit_rare_postings(batches) -> Iterator[Postings]:
        frequent_lookup = HashLookup(
            frequent_shingles.value.field("list_id").to_numpy()
        )
        for batch in _iter_shingle_set_batches(batches, width):
            ids = np.repeat(batch.ids, np.diff(batch.offsets))
            is_rare = np.ones(batch.offsets[-1], bool)
            is_rare[frequent_lookup.find(batch.shingles)[0]] = False
            yield batch.shingles[is_rare], ids[is_rare]

    def partition_postings(n_partitions: int) -> DataFrame:
        if n_partitions <= FAN_OUT:
            packed_df = texts.mapInArrow(
                lambda batches: _pack_postings(
                    emit_rare_postings(batches), n_partitions
                ),
                _PACKED_POSTINGS_SCHEMA,
            )
        else:
            coarse_df = partition_postings(math.ceil(n_partitions / FAN_OUT))
            packed_df = coarse_df.mapInArrow(
                lambda batches: _pack_postings(_unpack_postings(batches), n_partitions),
                _PACKED_POSTINGS_SCHEMA,
            )
        return packed_df.repartitionById(n_partitions, "bucket")

    return partition_postings(n_buckets).mapInArrow(
        _build_bucket_posting_lists, "members array<long>"
    )


def _coalesce_postings(chunks: Iterable[Postings], size: float) -> Iterator[Postings]:
    """Concatenate consecutive chunks into larger chunks of about `size` postings."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= size:
            merged = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            count = 0
            yield merged
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pack_postings(
    chunks: Iterable[Postings], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack postings into rows by hash range.

    Ids are delta-encoded and split into byte planes to improve compression.
    """
    for shingles, ids in _coalesce_postings(chunks, POSTINGS_PER_TASK // 2):
        bucket_ids = ((shingles >> 32) + (1 << 31)) * n_buckets >> 32
        order = np.argsort(
            (bucket_ids - bucket_ids.min()).astype(np.uint16), kind="stable"
        )
        runs = np.split(order, run_offsets(bucket_ids[order])[1:-1])
        id_deltas = (
            np.diff(ids[run], prepend=0).view(np.uint8).reshape(-1, 8) for run in runs
        )
        yield pa.record_batch(
            {
                "bucket": pa.array([bucket_ids[run[0]] for run in runs], pa.int32()),
                "shingles": [shingles[run].tobytes() for run in runs],
                "ids": [planes.T.tobytes() for planes in id_deltas],
            }
        )


def _unpack_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Postings]:
    for batch in batches:
        for shingles, ids in zip(batch["shingles"], batch["ids"]):
            id_deltas = (
                np.frombuffer(ids.as_buffer(), np.uint8)
                .reshape(8, -1)
                .T.copy()
                .view(np.int64)
            )
            yield np.frombuffer(shingles.as_buffer(), np.int64), np.cumsum(id_deltas)


def _build_bucket_posting_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shingles, ids in _coalesce_postings(_unpack_postings(batches), math.inf):
        sorted_shingles = np.sort(shingles)
        duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        shared_positions, list_indices = HashLookup(
            duplicates[run_offsets(duplicates)[:-1]]
        ).find(shingles)
        order = np.lexsort((ids[shared_positions], list_indices))
        yield pa.record_batch(
            {
                "members": to_list_array(
                    ids[shared_positions][order], run_offsets(list_indices[order])
                )
            }
        )
