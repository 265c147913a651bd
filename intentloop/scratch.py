"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from intentloop import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="intentloop-"))
    return sc.getCheckpointDir()


def get_or_create_store(spark: SparkSession, store: str | None) -> str:
    """Return a job's output root: `store` if given, or a new path in the checkpoint directory."""
    return (
        store.rstrip("/")
        if store
        else f"{get_checkpoint_dir(spark)}/stores/{files.unique_name()}"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return files.create_temp_directory(
        spark, f"{get_checkpoint_dir(spark)}/intermediate"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to Parquet in a scratch directory and reading it back.

    The result survives executor loss, has size statistics and supports column pruning. The files
    are deleted on application exit.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
