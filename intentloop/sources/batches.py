"""Incremental Parquet tables stored as numbered batches, so write cost scales with the changes.

Each batch is written to its own directory and becomes visible once Spark adds the `_SUCCESS`
marker. Commits are therefore atomic, and a batch rewritten after a restart is read only once.
Files are never overwritten or deleted. Concurrent writers are not supported.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop import files
from intentloop.operators.ordering import last_per_key
from intentloop.sources.formats import create_empty_df

# Batches per parent directory at each nesting level. Listing skips parent directories whose
# batches are already covered by a compaction.
_SHELF_SIZES = (1 << 16, 1 << 8)


class _BatchFolder(NamedTuple):
    first: int
    last: int
    path: str


class AppendTable:
    """An append-only table that retains all rows from all batches.

    Compaction is tiered: every `fold_every` batches are compacted into one directory, as are every
    `fold_every` compacted directories. Reads therefore open few directories and write amplification
    stays low. Batch 0 is intended for a large initial load and is never compacted.

    If `filed_by` is set, each directory is partitioned by those columns and sorted by `sorted_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold_every: int = 16,
        filed_by: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold_every = fold_every
        self.filed_by = filed_by
        self.sorted_by = sorted_by

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._folders()

    def read(
        self, before: int | None = None, only: Iterable[tuple] | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ID `before`.

        `only` lists the `filed_by` partition values to read; all other partitions are pruned.
        """
        return self._read(self._folders(before), only)

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch with `add` and read it back."""
        return self._read([self.add(df, batch_id)])

    def add(self, df: DataFrame, batch_id: int | None = None) -> _BatchFolder:
        """Append a batch, using the next available batch ID by default."""
        if batch_id is None:
            batch_id = max((folder.last for folder in self._folders()), default=-1) + 1
        self._fold_through(batch_id - 1)
        return self._write(df, batch_id, batch_id)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, first_id: int, last_id: int) -> _BatchFolder:
        parent_dirs = "/".join(
            f"{last_id - last_id % size:010d}" for size in _SHELF_SIZES
        )
        path = f"{self.path}/{parent_dirs}/{first_id:010d}-{last_id:010d}-{files.unique_name()}"
        if self.filed_by:
            df = df.hint("rebalance", *self.filed_by)
            df = df.sortWithinPartitions(*self.filed_by, *self.sorted_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.filed_by).parquet(path)
        return _BatchFolder(first_id, last_id, path)

    def _read(
        self, folders: Sequence[_BatchFolder], only: Iterable[tuple] | None = None
    ) -> DataFrame:
        if self.filed_by:
            scans = self._scans_of_subfolders(folders, only)
        else:
            paths = [folder.path for folder in folders]
            scans = (
                [self.spark.read.schema(self.schema).parquet(*paths)] if paths else []
            )
        if not scans:
            return create_empty_df(self.spark, self.schema)
        if len(folders) == 1:
            return scans[0]
        batch_id = F.regexp_extract(
            "_metadata.file_path", r"/\d{10}-(\d{10})-\w{32}/", 1
        )
        batch_dfs = [scan.withColumn("_batch", batch_id) for scan in scans]
        return self._combine(reduce(DataFrame.unionByName, batch_dfs)).drop("_batch")

    def _scans_of_subfolders(
        self, folders: Sequence[_BatchFolder], only: Iterable[tuple] | None
    ) -> list[DataFrame]:
        """Return one scan per batch directory, as partition discovery needs a single base path."""
        partition_values = [()] if only is None else only
        partition_dirs = [
            "".join(map("/{}={}".format, self.filed_by, values))
            for values in partition_values
        ]
        scans = []
        for folder in folders:
            paths = [folder.path + partition_dir for partition_dir in partition_dirs]
            if paths := [path for path in paths if files.exists(self.spark, path)]:
                reader = self.spark.read.schema(self.schema).option(
                    "basePath", folder.path
                )
                scans.append(reader.parquet(*paths))
        return scans

    def _folders(self, before: int | None = None) -> list[_BatchFolder]:
        """Return the fewest committed directories that cover each batch once, newest first."""
        selected = []

        def is_needed(batch_id: int) -> bool:
            upper_bound = selected[-1].first if selected else before
            return upper_bound is None or batch_id < upper_bound

        def collect_folders(parent: str, depth: int) -> None:
            paths = files.matching(self.spark, f"{parent}/[0-9]*")
            name_parts = [path.rpartition("/")[2].split("-") for path in paths]
            if depth < len(_SHELF_SIZES):
                for path, parts in reversed(list(zip(paths, name_parts))):
                    if is_needed(int(parts[0])):
                        collect_folders(path, depth + 1)
                return
            candidates = [
                _BatchFolder(int(parts[0]), int(parts[1]), path)
                for path, parts in zip(paths, name_parts)
            ]
            for folder in sorted(
                candidates, key=lambda folder: (-folder.last, folder.first)
            ):
                if is_needed(folder.last) and files.exists(
                    self.spark, f"{folder.path}/_SUCCESS"
                ):
                    selected.append(folder)

        collect_folders(self.path, 0)
        return selected

    def _fold_through(self, last_id: int) -> None:
        span = 1
        while last_id > 0 and last_id % (span * self.fold_every) == 0:
            span *= self.fold_every
        if span == 1:
            return
        first_id = last_id - span + 1
        folders = [
            folder for folder in self._folders(last_id + 1) if folder.first >= first_id
        ]
        if len(folders) > 1:
            self._write(self._read(folders).hint("rebalance"), first_id, last_id)


class KeyedTable(AppendTable):
    """A table with one row per key, where writing a batch is an upsert.

    Keys must be unique within a batch. Reads keep the row from the latest batch or, if `order` is
    set, the row with the greatest values in those columns, with ties broken by batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = (),
        **layout,
    ):
        super().__init__(spark, path, schema, **layout)
        self.key = key
        self.order = order

    def _combine(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, [*self.order, "_batch"])
