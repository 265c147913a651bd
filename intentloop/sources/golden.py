"""Hand-labelled ("golden") train and test datasets, stored as CSV in the raw store."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop import files, schemas
from intentloop.sources.datasets import SPLITS
from intentloop.sources.formats import (
    create_empty_df,
    read_csv,
    read_data_file,
    write_csv,
)

logger = logging.getLogger(__name__)

GOLDEN_FOLDER = "data/raw/historical"
_STORED_SCHEMA = "row_id bigint, text string, category string"


def write_missing_golden_splits(golden_df: DataFrame, store: str) -> dict[str, str]:
    """Write splits not yet in the store; return 'written', 'skipped' or 'missing' per split."""
    statuses = {}
    for split in SPLITS:
        target_path = f"{store}/{GOLDEN_FOLDER}/{split}.csv"
        split_df = golden_df.filter(F.col("split") == split).select(
            "row_id", "text", "category"
        )
        if files.has_data(golden_df.sparkSession, target_path):
            statuses[split] = "skipped"
        elif split_df.isEmpty():
            statuses[split] = "missing"
            logger.warning("the golden source has no %s rows", split)
        else:
            write_csv(split_df, target_path, mode="append")
            statuses[split] = "written"
    logger.info("golden sets in %s: %s", store, statuses)
    return statuses


def read_golden(spark: SparkSession, store: str) -> DataFrame:
    """Read the golden dataset from the store, skipping missing splits."""
    split_dfs = [create_empty_df(spark, schemas.TABLE_SCHEMAS["golden_texts"])]
    for split in SPLITS:
        path = f"{store}/{GOLDEN_FOLDER}/{split}.csv"
        if files.has_data(spark, path):
            split_dfs.append(
                _read_split(spark, path, split).withColumn("split", F.lit(split))
            )
    return reduce(DataFrame.unionByName, split_dfs)


def require_splits(golden_df: DataFrame) -> DataFrame:
    """Return `golden_df`, raising FileNotFoundError if the train or test split is empty."""
    for split in SPLITS:
        if golden_df.filter(F.col("split") == split).isEmpty():
            raise FileNotFoundError(f"the golden {split} set is missing")
    return golden_df


def _read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    if not files.is_file(spark, path):
        return read_csv(spark, path, _STORED_SCHEMA)
    # A single file is a manual upload, so its columns come from the header. Row IDs follow file
    # order and are even for one split and odd for the other, to avoid collisions.
    row_id = F.monotonically_increasing_id() * len(SPLITS) + SPLITS.index(split)
    return read_data_file(spark, path).select(
        row_id.alias("row_id"), "text", "category"
    )
