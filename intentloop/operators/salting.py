"""Hot key detection and salting to spread skewed keys across tasks.

Hot keys are detected from a sample. This affects only how work is distributed, never the results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from intentloop.operators.sizing import estimate_size_bytes, get_shuffle_partitions
from intentloop.settings import SEED

_SAMPLE_BYTES = 4 << 20

# A key is hot if it exceeds a quarter of the average rows per task. This bounds the hot key count.
_HOT_KEYS_PER_TASK = 4


def find_hot_keys(df: DataFrame, on: Sequence[str], lanes: int) -> dict[int, int]:
    """Map each hot key's hash to its share of `lanes` salt buckets, proportional to row count."""
    max_hot_keys = _HOT_KEYS_PER_TASK * get_shuffle_partitions(df)
    keys = df.select(*on)
    sample = keys.sample(
        min(1.0, _SAMPLE_BYTES / max(estimate_size_bytes(keys), 1)), SEED
    )
    counts = sample.select(F.xxhash64(*on).alias("key")).rollup("key").count()
    top_counts = dict(counts.orderBy(F.desc("count")).limit(max_hot_keys + 1).collect())
    total = top_counts.pop(None, 0)
    hot_keys = {key: n for key, n in top_counts.items() if n * max_hot_keys > total}
    return {key: min(n, math.ceil(n * lanes / total)) for key, n in hot_keys.items()}


def salt_buckets_per_key(df: DataFrame, on: Sequence[str], lanes: int) -> Column:
    """Return the number of salt buckets for each row's key; 1 unless the key is hot in `df`."""
    hot_keys = find_hot_keys(df, on, lanes) if lanes > 1 else {}
    if not hot_keys:
        return F.lit(1)
    key_hash = F.xxhash64(*on)
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(key_hash.isin(*hot_keys), buckets_by_key[key_hash]).otherwise(1)


def assign_salt(df: DataFrame, lanes: Column) -> Column:
    """Assign each row to one of its key's `lanes` salt buckets.

    The salt is a hash of the row's atomic columns and input partition ID; the latter spreads even
    exact duplicates. Unlike a random salt, both are stable across task retries.
    """
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.when(
        lanes > 1, F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), lanes)
    ).otherwise(0)


def explode_salts(lanes: Column) -> Column:
    """Return a generator column that replicates a row across its key's `lanes` salt buckets."""
    return F.explode(F.sequence(F.lit(0), lanes - 1))
