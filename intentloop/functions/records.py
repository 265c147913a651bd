"""Column expressions for corrections, runs and model versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.settings import UNKNOWN

# Columns that can hold a correction's label, in order of precedence.
LABEL_COLUMNS = ("corrected_category", "category")


def true_label(corrections_df: DataFrame) -> Column:
    """Return a correction's label by coalescing the label columns present in the DataFrame."""
    label_cols = [name for name in LABEL_COLUMNS if name in corrections_df.columns]
    if not label_cols:
        raise ValueError(
            f"corrections need one of the columns {' or '.join(LABEL_COLUMNS)}"
        )
    return F.coalesce(*label_cols)


def coalesce_unknown(value: Column | str) -> Column:
    """Replace null with 'unknown'."""
    return F.coalesce(value, F.lit(UNKNOWN))


def run_metric(name: str) -> Column:
    """Return a run's metric, or null if it is missing or NaN."""
    value = F.col("metrics")[name]
    return F.when(~F.isnan(value), value)


def run_data_version() -> Column:
    """Return a run's data version from its parameters, falling back to its tags."""
    return F.coalesce(F.col("params")["data_version"], F.col("tags")["data_version"])


def with_tags(**tags: Column | str) -> Column:
    """Upsert the given entries into the row's `tags` map, preserving all other entries."""
    unchanged_tags = F.map_filter("tags", lambda key, _: ~key.isin(*tags))
    new_tags = F.create_map(*[F.lit(item) for entry in tags.items() for item in entry])
    return F.coalesce(F.map_concat(unchanged_tags, new_tags), new_tags)


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and the key columns.

    Unlike `rand`, it is deterministic across task retries and changes in input order.
    """
    return F.xxhash64(F.lit(seed), *key_cols)
