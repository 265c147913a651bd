"""Train the attention network on labelled documents and use it to score a corpus."""

import math
from collections.abc import Callable
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.llm.arrays import (
    from_utf8_buffers,
    byte_lengths,
    offsets_to_row_indices,
    slice_by_size,
    split_batches,
    to_utf8_buffers,
)
from intentloop.llm.corpus import select_id_and_text, deduplicate_by_id
from intentloop.llm.quality.network import (
    AttentionNetwork,
    feature_sums,
    fit_network,
    init_network,
)
from intentloop.llm.quality.passages import N_FEATURES, split_passages, extract_features
from intentloop.operators.sizing import ensure_parallelism
from intentloop.scratch import materialize
from intentloop.settings import SEED

MIN_QUALITY_SCORE = 0.3

# Fine-tune the averaged network at decreasing scales so partition models diverge less each epoch.
_FINE_TUNING_SCALES = (0.5, 0.25)

_PREDICTION_SCHEMA = (
    "score double, n_passages int, key_passage int, key_attention double"
)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout, or null for a null id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    part_bytes: int = 8 << 20,
) -> AttentionNetwork:
    """Train on the full texts of all labelled documents outside the holdout set.

    Documents are hash-partitioned by id, with about `part_bytes` of features per partition. Each
    epoch trains every partition in a task and averages the weights (McDonald, Hall and Mann, 2010).
    Labels other than 0 and 1 and rows with a null id are ignored. For duplicate ids, labels are
    averaged and the lexicographically greatest text is used.
    """
    train_labels = labels.filter(
        F.col(label_col).cast("int").isin(0, 1) & ~is_held_out(F.col("doc_id"))
    )
    targets = train_labels.groupBy("doc_id").agg(
        F.avg(F.col(label_col).cast("int")).alias("target")
    )
    # Shuffle features, which are smaller than texts; a hash join on the labels avoids a sort.
    examples = materialize(
        _extract_training_features(docs).join(targets.hint("shuffle_hash"), "doc_id")
    )
    n_docs, total_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("features"))
    ).first()
    rng = np.random.default_rng(SEED)
    if not n_docs:
        return init_network(feature_sums(np.zeros((0, N_FEATURES))), rng)
    n_partitions = math.ceil(total_bytes / part_bytes)
    train_df = examples.withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions))
    )
    train_df = train_df.repartition(n_partitions, "part").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        sums = _sum_over_parts(
            train_df, lambda features, *_: feature_sums(features).ravel()
        )
        network = init_network(sums.reshape(N_FEATURES, -1), rng)
        network = _train_epoch(network, train_df, n_docs, rng, 1.0)
        for step_scale in _FINE_TUNING_SCALES if n_partitions > 1 else ():
            network = _train_epoch(
                network, train_df, n_docs, rng.spawn(1)[0], step_scale
            )
        return network
    finally:
        train_df.unpersist()


def score_quality(text: Column, network: AttentionNetwork) -> Column:
    """Return a struct of `score` (0 to 1), `n_passages` and the passage with the highest attention.

    All passages are used, regardless of text length. A null or empty text is scored as one empty
    passage. Attention ties resolve to the first passage.
    """

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            _predict_batch(texts[rows], network)
            for rows in slice_by_size(byte_lengths(texts))
        ]
        return pa.concat_arrays(predictions)

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text.cast("string"))


def drop_low_quality(
    docs: DataFrame, network: AttentionNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, unchanged. Rows are scored independently."""
    return docs.filter(score_quality(F.col("text"), network)["score"] >= min_score)


def _extract_training_features(docs: DataFrame) -> DataFrame:
    """Extract `features` for all passages of each document outside the holdout set."""

    def extract_batch_features(batches):
        for batch in split_batches(batches):
            passages, bag_offsets = split_passages(batch["text"])
            features = from_utf8_buffers(
                extract_features(passages).ravel(), bag_offsets * N_FEATURES
            ).cast(pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    texts = deduplicate_by_id(
        select_id_and_text(docs).filter(~is_held_out(F.col("doc_id")))
    )
    return ensure_parallelism(texts, docs).mapInArrow(
        extract_batch_features, "doc_id long, features binary"
    )


def _train_epoch(
    network: AttentionNetwork,
    train_df: DataFrame,
    n_docs: int,
    rng: np.random.Generator,
    step_scale: float,
) -> AttentionNetwork:
    """Train on each partition and average the models, weighted by their fraction of `n_docs`."""

    def train_partition(
        features: np.ndarray, bag_offsets: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        trained = fit_network(
            features, bag_offsets, targets, deepcopy(rng), network, step_scale
        )
        return trained.flat_weights() * (len(targets) / n_docs)

    # Round off floating-point noise that depends on the order in which partitions are summed.
    return network.with_flat_weights(
        _sum_over_parts(train_df, train_partition).round(10)
    )


def _sum_over_parts(
    train_df: DataFrame, vector_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum `vector_fn(features, bag_offsets, targets)` over partitions, collecting only the total."""

    def compute_partition_vector(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("doc_id")
        data, offsets = to_utf8_buffers(partition["features"].combine_chunks())
        targets = partition["target"].to_numpy()
        vector = vector_fn(data.reshape(-1, N_FEATURES), offsets // N_FEATURES, targets)
        return pa.table({"place": np.arange(len(vector)), "value": vector})

    partials = train_df.groupBy("part").applyInArrow(
        compute_partition_vector, "place long, value double"
    )
    return np.array(
        [total for _, total in sorted(partials.groupBy("place").sum("value").collect())]
    )


def _predict_batch(texts: pa.Array, network: AttentionNetwork) -> pa.StructArray:
    passages, bag_offsets = split_passages(texts)
    encoded = [
        network.encode(extract_features(passages[rows]))
        for rows in slice_by_size(byte_lengths(passages))
    ]
    pooling = network.pool(np.concatenate(encoded), bag_offsets)
    # Round off floating-point noise that depends on a text's position in the batch.
    attention = pooling.attention.round(9)
    top_indices = np.lexsort((-attention, offsets_to_row_indices(bag_offsets)))[
        bag_offsets[:-1]
    ]
    passage_fields = [
        np.diff(bag_offsets).astype(np.int32),
        (top_indices - bag_offsets[:-1]).astype(np.int32),
    ]
    return pa.StructArray.from_arrays(
        [pooling.score.round(6), *passage_fields, attention[top_indices]],
        ["score", "n_passages", "key_passage", "key_attention"],
    )
