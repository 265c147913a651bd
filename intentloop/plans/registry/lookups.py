"""Read-only queries over tracking runs and model versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.operators import promotion, registry, runs
from intentloop.sources.tables import read_table, read_tables

REPLAY_MARGIN = 0.015


def find_train_run(
    spark: SparkSession,
    source: str,
    scan: int = runs.RUNS_TO_SCAN,
    name_hint: str | None = None,
) -> DataFrame:
    """Find each data version's training run by parameter, falling back to recent run names."""
    tracking_runs = read_table(spark, source, "tracking_runs")
    return runs.find_training_runs(
        runs.named_data_versions(tracking_runs), tracking_runs, scan, name_hint
    )


def resolve_champion(
    spark: SparkSession,
    source: str,
    aliases: Sequence[str] = registry.CHAMPION_ALIASES,
    stages: Sequence[str] = registry.CHAMPION_STAGES,
    tag: str = registry.CHAMPION_TAG,
) -> DataFrame:
    """Resolve each model's champion by alias, then stage, then tag, with its URI and the reason."""
    versions = read_table(spark, source, "model_versions")
    return registry.champions(versions, aliases, stages, tag).drop("run_id")


def current_model_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return each model's serving version, Production version and baseline score for promotion."""
    return registry.get_current_versions(*_read_versions_and_runs(spark, source))


def model_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each registered version to its training run, data version and latest evaluation."""
    return runs.lineage(*_read_versions_and_runs(spark, source))


def replay_promotions(
    spark: SparkSession, source: str, margin: float = REPLAY_MARGIN
) -> DataFrame:
    """Replay promotion history, requiring each version to beat the champion by `margin`."""
    versions, tracking_runs = _read_versions_and_runs(spark, source)
    version_runs = versions.select("model_name", "version", "run_id")
    scores = registry.with_run_metrics(version_runs, tracking_runs, "f1_macro")
    return promotion.replay_promotion_history(
        scores.filter(F.col("f1_macro").isNotNull()), margin
    )


def _read_versions_and_runs(spark: SparkSession, source: str) -> list[DataFrame]:
    return read_tables(spark, source, "model_versions", "tracking_runs")
