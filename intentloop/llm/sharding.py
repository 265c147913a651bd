"""Stratified sharding: every shard has the same source distribution. Uses no Python UDFs.

Each source is ordered by a seeded hash and spaced evenly over the interval from 0 to 1. Sorting by
that fractional rank interleaves the sources proportionally, so any contiguous range matches the
corpus's source distribution: each shard, and each range of slots within a shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloop.operators.ordering import with_window_running_total
from intentloop.operators.sizing import get_shuffle_partitions
from intentloop.scratch import materialize
from intentloop.settings import SEED

# Both rankings are range-partitioned into equal-width bands, so no task sorts an entire source.
_BANDS_PER_TASK = 16
_HASH_RANGE = 1 << 52

# Approximate number of candidate output files checked per text, regardless of corpus size.
_FILES_PER_BAND = 16


def assign_shards(
    df: DataFrame,
    n_shards: int,
    stratum_col: str = "source",
    key_col: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Add or replace a zero-based `shard` column and a consecutive `slot` index within each shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some shards are empty. The
    result depends only on the seed, the keys and the strata. Null is a valid stratum or key, and
    duplicate rows each get their own slot. All columns are shuffled twice, so pass only the
    columns you need.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_bands = _BANDS_PER_TASK * get_shuffle_partitions(df)
    hashed_df = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        F.to_json(F.array(stratum_col)).alias("stratum"),
        F.col(key_col).alias("key"),
        _uniform_hash(F.col(key_col), seed).alias("fraction"),
    )
    ranked_df = _with_group_rank(hashed_df, "stratum", "key", n_bands)
    # A per-source offset prevents rows from many small sources from clustering around 0.5.
    fraction = (F.col("rank") + _uniform_hash(F.col("stratum"), seed)) / F.col("total")
    fractions_df = materialize(
        ranked_df.select("row", "stratum", fraction.alias("fraction"))
    )
    global_ranks_df = _with_group_rank(
        fractions_df.withColumn("corpus", F.lit(0)), "corpus", "stratum", n_bands
    )
    sharded_df = global_ranks_df.withColumn(
        "shard", F.expr(f"int(rank * {n_shards} DIV total)")
    )
    slot = F.expr(f"rank - (shard * total + {n_shards - 1}) DIV {n_shards}")
    return sharded_df.select("row.*", "shard", slot.alias("slot"))


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write one file per `shard=<s>/part=<p>` partition directory, sorted by slot.

    The path must not exist. Any existing `part` column is replaced.
    """
    _write_parts(
        _with_part(assigned_df, rows_per_file).repartition("shard", "part"), path
    )


def shard_texts(
    docs: DataFrame,
    n_shards: int,
    path: str,
    rows_per_file: int = 100_000,
    seed: int = SEED,
) -> DataFrame:
    """Shard and write `doc_id`, `source` and `text`, then return the rows read back from `path`.

    Equivalent to `assign_shards` plus `write_shards`, but slots are assigned without the text
    column. Each file holds a contiguous range of each source's seeded order, so texts are routed
    to files by the ranges' lower bounds and matched to their slots after a single shuffle.
    Duplicate (id, source) pairs cost an extra shuffle to break ties by text. Another is needed if
    there are too many sources and files for Spark to broadcast the range bounds.
    """
    key_cols = ["doc_id", "source"]
    texts_df = docs.select(*key_cols, "text")
    n_rows, n_keys = texts_df.agg(
        F.count("*"), F.count_distinct(F.struct(*key_cols))
    ).first()
    has_duplicates = n_rows > n_keys
    n_bands = (n_rows // rows_per_file + n_shards) // _FILES_PER_BAND + 1

    def with_sort_key(df: DataFrame, *tiebreak_cols: str) -> DataFrame:
        occurrence = F.row_number().over(
            Window.partitionBy(key_cols).orderBy(*tiebreak_cols)
        )
        id_hash = _uniform_hash(F.col("doc_id"), seed)
        sort_key = F.struct(
            id_hash.alias("draw"),
            "doc_id",
            (occurrence if has_duplicates else F.lit(1)).alias("copy"),
        )
        band = F.to_json(F.struct("source", F.floor(id_hash * n_bands).alias("number")))
        return df.withColumns({"turn": sort_key, "band": band})

    assigned_df = assign_shards(texts_df.select(key_cols), n_shards, seed=seed)
    slots_df = materialize(
        with_sort_key(_with_part(assigned_df, rows_per_file), "shard", "slot")
    )
    lower_bounds_df = slots_df.groupBy("band", "shard", "part").agg(
        F.min("turn").alias("turn")
    )
    file_bounds = F.collect_list(F.struct("shard", "part", "turn")).alias("files")
    file_lookup_df = materialize(lower_bounds_df.groupBy("band").agg(file_bounds))
    target_file = F.array_max(
        F.filter("files", lambda bound: bound["turn"] <= F.col("turn"))
    )
    routed_df = (
        with_sort_key(texts_df, "text")
        .join(file_lookup_df, "band")
        .withColumn("file", target_file)
    )
    routed_df = routed_df.select(*texts_df.columns, "turn", "file.shard", "file.part")

    combined_df = routed_df.unionByName(slots_df.drop("band"), allowMissingColumns=True)
    slot = F.max("slot").over(Window.partitionBy("shard", "part", "source", "turn"))
    matched_df = (
        combined_df.repartition("shard", "part")
        .withColumn("place", slot)
        .filter("slot IS NULL")
    )
    output_df = matched_df.select(
        *texts_df.columns, F.col("place").alias("slot"), "shard", "part"
    )
    _write_parts(output_df, path)
    return docs.sparkSession.read.schema(output_df.schema).parquet(path)


def _with_part(assigned_df: DataFrame, rows_per_file: int) -> DataFrame:
    return assigned_df.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))


def _write_parts(df: DataFrame, path: str) -> None:
    sorted_df = df.sortWithinPartitions("shard", "part", "slot")
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _uniform_hash(value: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), value), F.lit(_HASH_RANGE)) / _HASH_RANGE


def _with_group_rank(
    df: DataFrame, group_col: str, tiebreak_col: str, n_bands: int
) -> DataFrame:
    """Add a zero-based `rank` by `fraction` within each group, and the group size as `total`."""
    banded_df = df.withColumn("band", F.floor(F.col("fraction") * n_bands))
    counts_df = with_window_running_total(
        banded_df.groupBy(group_col, "band").count(),
        [group_col],
        ["band"],
        F.col("count"),
    )
    band_offset = (F.col("running") - F.col("count")).alias("before")
    rank_in_band = F.row_number().over(
        Window.partitionBy(group_col, "band").orderBy("fraction", tiebreak_col)
    )
    joined_df = banded_df.withColumn("within", rank_in_band).join(
        counts_df.select(group_col, "band", band_offset, "total"), [group_col, "band"]
    )
    return joined_df.withColumn("rank", F.col("before") + F.col("within") - 1)
