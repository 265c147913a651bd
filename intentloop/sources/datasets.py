"""Versioned train and test datasets.

A version is written once, to `runs/<version>/<attempt>/split=<split>/`, and then published by
adding a small manifest entry. "latest" resolves to the newest entry, so it never duplicates data
or points to a partially written version.
"""

import json
import logging
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from intentloop import files
from intentloop.functions.times import as_utc
from intentloop.operators.listings import VERSION_PREFIX
from intentloop.settings import resolve_run_time

logger = logging.getLogger(__name__)

LATEST = "latest"
SPLITS = ("train", "test")
SOURCES = ("golden", "feedback", "log", "other")


@dataclass(frozen=True)
class DatasetVersion:
    """A manifest entry. `row_counts` is keyed by split and then by source."""

    name: str
    folder: str
    schema: str
    row_counts: dict[str, dict[str, int]]

    def rows_in(self, split: str) -> int:
        """Return the row count of a split."""
        return sum(self.row_counts[split].values())


def format_version_name(run_time: datetime) -> str:
    """Format the run time, in UTC, as a version name."""
    return as_utc(run_time).strftime("%Y-%m-%d_%H-%M-%S")


def generate_run_id(run_time: datetime | None) -> str:
    """Generate a time-sortable version name ending in the data key used to look up runs."""
    run_time_utc = as_utc(resolve_run_time(run_time))
    return f"{VERSION_PREFIX}{run_time_utc:%Y-%m-%d-%H-%M-%S}-{files.unique_name()[:6]}"


class DatasetStore:
    """Versioned datasets stored under `<store>/data/processed`."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.root = f"{store}/data/processed"

    def find(self, name: str | None = LATEST) -> DatasetVersion | None:
        """Return a published version, or None. An empty name or 'latest' selects the newest."""
        name_pattern = "*" if not name or name == LATEST else _validate_name(name)
        entries = self._entries(name_pattern)
        if not entries:
            return None
        return DatasetVersion(**json.loads(files.read_text(self.spark, entries[-1])))

    def resolve(self, name: str | None = LATEST) -> DatasetVersion:
        """Like `find`, but raise FileNotFoundError if the version is missing."""
        version = self.find(name)
        if version is None:
            raise FileNotFoundError(
                f"no data version '{name or LATEST}' in {self.root}"
            )
        return version

    def begun(self) -> list[str]:
        """Return the sorted names of all version directories, including unpublished ones."""
        folders = files.matching(self.spark, f"{self.root}/runs/*")
        return [path.rpartition("/")[2] for path in folders]

    def newest(self) -> str:
        """Return the last version name in sort order, published or not; raise if there is none."""
        if not (names := self.begun()):
            raise FileNotFoundError(f"no data version in {self.root}")
        return names[-1]

    def is_complete(self, version: DatasetVersion) -> bool:
        """Return True if data files still exist for both splits."""
        return all(
            files.has_data(self.spark, self.location(version, split))
            for split in SPLITS
        )

    def location(self, version: DatasetVersion, split: str) -> str:
        """Return the path of a split's Parquet partition."""
        return f"{self.root}/{version.folder}/split={split}"

    def read(self, version: DatasetVersion) -> DataFrame:
        """Read both splits, including the `split` partition column."""
        return self.spark.read.schema(version.schema).parquet(
            f"{self.root}/{version.folder}"
        )

    def read_split(self, version: DatasetVersion, split: str) -> DataFrame:
        """Read one split, raising FileNotFoundError if its partition is missing."""
        if not files.exists(self.spark, self.location(version, split)):
            raise FileNotFoundError(f"data version '{version.name}' has no {split} set")
        return self.read(version).filter(F.col("split") == split).drop("split")

    def lineage(self, version: DatasetVersion) -> dict[str, object]:
        """Return the lineage metadata for a run: version, locations, row and column counts."""
        n_columns = len(self.read(version).drop("split").columns)
        metadata: dict[str, object] = {"data_version": version.name}
        for split in SPLITS:
            metadata[f"{split}_location"] = self.location(version, split)
            metadata[f"{split}_rows"] = version.rows_in(split)
            metadata[f"{split}_cols"] = n_columns
        return metadata

    def save(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        before_publish: Callable[[DatasetVersion], None] | None = None,
    ) -> DatasetVersion:
        """Write the result of `build_df` and publish it as the latest version.

        Published versions are immutable: saving the same name again does not call `build_df`. The
        `before_publish` hook can validate the written version and raise to abort publishing.
        """
        if published := self.find(_validate_name(name)):
            logger.warning(
                "data version %s is already published and stays as it is", name
            )
            return published
        version = self._write(name, build_df())
        if before_publish:
            before_publish(version)
        entry_path = (
            f"{self.root}/manifest/{self._next_entry_number():010d}@{name}.json"
        )
        files.write_text(self.spark, entry_path, json.dumps(asdict(version)))
        logger.info("published data version %s with rows %s", name, version.row_counts)
        return version

    def _write(self, name: str, examples: DataFrame) -> DatasetVersion:
        folder = f"runs/{name}/{files.unique_name()}"
        source_col = F.lit("other")
        if "source" in examples.columns:
            source_col = F.when(
                F.col("source").isin(*SOURCES), F.col("source")
            ).otherwise(source_col)
        count_exprs = [
            F.count_if((F.col("split") == split) & (source_col == source)).alias(
                f"{split}_{source}"
            )
            for split in SPLITS
            for source in SOURCES
        ]
        # Collect row counts during the write to avoid a second pass.
        observation = Observation()
        writer = examples.observe(observation, *count_exprs).write.partitionBy("split")
        writer.parquet(f"{self.root}/{folder}")
        row_counts = {split: {} for split in SPLITS}
        for key, count in observation.get.items():
            if count:
                split, source = key.split("_")
                row_counts[split][source] = count
        return DatasetVersion(name, folder, examples.schema.toDDL(), row_counts)

    def _entries(self, name_pattern: str) -> list[str]:
        return files.matching(self.spark, f"{self.root}/manifest/*@{name_pattern}.json")

    def _next_entry_number(self) -> int:
        entries = self._entries("*")
        return (
            int(entries[-1].rpartition("/")[2].partition("@")[0]) + 1 if entries else 1
        )


def _validate_name(name: str) -> str:
    if name == LATEST or not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"'{name}' cannot be the name of a data version")
    return name
