"""Jobs that update the model registry. They write to the store's copy, never to the source."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.functions.times import timestamp_literal
from intentloop.operators import promotion, registry
from intentloop.scratch import materialize, get_or_create_store
from intentloop.settings import QUALITY_GATE, resolve_run_time
from intentloop.sources.batches import AppendTable
from intentloop.sources.tables import read_tables, get_or_bootstrap_tracker

logger = logging.getLogger(__name__)


def register_passing_runs(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    min_f1: float = QUALITY_GATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Register pending runs that pass the weighted-F1 quality gate as challengers in Staging.

    Every evaluated run is tagged with its result and returned. Tags are written first: if the job
    fails between the two writes, the runs stay pending and a retry assigns the same versions.
    """
    tracker = get_or_bootstrap_tracker(spark, source, get_or_create_store(spark, store))
    runs = tracker.runs.read()
    evaluated = materialize(
        promotion.apply_quality_gate(runs, tracker.versions.read(), min_f1)
    )
    tracker.runs.write(evaluated.select(*runs.columns))
    created_at = timestamp_literal(resolve_run_time(run_time))
    tracker.versions.write(
        promotion.build_challenger_rows(evaluated.filter("registered"), created_at)
    )
    stage = F.when(F.col("registered"), registry.STAGING).alias("stage")
    return evaluated.select(
        "run_id", "model_name", "f1_weighted", "registered", "version", stage
    )


def promote_challengers(
    spark: SparkSession, source: str, store: str | None = None, margin: float = 0.0
) -> DataFrame:
    """Promote each model's latest version if it beats the champion; return old and new stages."""
    tracker = get_or_bootstrap_tracker(spark, source, get_or_create_store(spark, store))
    versions = tracker.versions.read()
    updates = tracker.promote(versions, margin)
    join_keys = ["model_name", "version"]
    joined = versions.alias("old").join(updates.alias("new"), join_keys, "left")
    return joined.select(
        *join_keys,
        F.col("old.stage").alias("old_stage"),
        F.coalesce("new.stage", "old.stage").alias("new_stage"),
        F.coalesce("new.tags", "old.tags")["role"].alias("role"),
    )


def deployment_plan(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    aliases: Sequence[str] = registry.CHAMPION_ALIASES,
    stages: Sequence[str] = registry.CHAMPION_STAGES,
    tag: str = registry.CHAMPION_TAG,
    run_time: datetime | None = None,
) -> DataFrame:
    """Save and return the deployment plan: each champion's run name and sanitized resource names.

    Models without a champion are also saved, with the reason 'not_found', but are not returned.
    """
    versions, runs = read_tables(spark, source, "model_versions", "tracking_runs")
    champions = registry.champions(versions, aliases, stages, tag)
    plan = registry.deployments(
        champions, runs, timestamp_literal(resolve_run_time(run_time))
    )
    path = f"{get_or_create_store(spark, store)}/tracking/deployments"
    saved_plan = AppendTable(spark, path, plan.schema.toDDL()).write(plan)
    if unresolved_count := saved_plan.filter(F.isnull("version")).count():
        logger.warning(
            "%d model(s) have no champion; see 'not_found' in %s",
            unresolved_count,
            path,
        )
    return saved_plan.filter(F.col("version").isNotNull()).select(
        "model_name", "version", "model_uri", "run_name", "safe_run", "resource_name"
    )
