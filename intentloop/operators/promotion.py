"""Model registry updates: register runs and promote challengers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.functions.records import run_metric, with_tags
from intentloop.operators.joins import skew_join
from intentloop.operators.ordering import first_per_group, with_row_number
from intentloop.operators.registry import (
    ARCHIVED,
    PRODUCTION,
    STAGING,
    UNSTAGED,
    latest_in_stage,
    with_run_metrics,
)
from intentloop.scratch import materialize


def beats_champion(score: Column, champion_score: Column, margin: float) -> Column:
    """Return whether `score` beats `champion_score` by at least `margin`, or the latter is null."""
    return champion_score.isNull() | (score >= champion_score + margin)


def with_next_versions(candidates: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign each model's candidates its next `version` numbers, by `start_time` and `run_id`."""
    max_versions = versions.groupBy("model_name").agg(F.max("version").alias("highest"))
    joined = skew_join(candidates, max_versions, ["model_name"], "left")
    numbered = with_row_number(
        joined, ["model_name"], ["start_time", "run_id"], "place"
    )
    version = F.coalesce("highest", F.lit(0)) + F.col("place")
    return numbered.withColumn("version", version).drop("highest", "place")


def build_challenger_rows(candidates: DataFrame, created_at: Column) -> DataFrame:
    """Build Staging registry rows from candidates with a `model_name`, `version` and `run_id`."""
    return candidates.select(
        "model_name",
        "version",
        "run_id",
        F.lit(STAGING).alias("stage"),
        F.array().cast("array<string>").alias("aliases"),
        F.create_map(F.lit("role"), F.lit("challenger")).alias("tags"),
        created_at.alias("created_at"),
    )


def apply_quality_gate(
    runs: DataFrame, versions: DataFrame, min_f1: float
) -> DataFrame:
    """Return unregistered runs that have a weighted F1, with the gate result in columns and tags.

    A run that reaches `min_f1` is `registered` under its experiment's name and gets a `version`.
    """
    scored = runs.withColumns(
        {"model_name": F.col("experiment"), "f1_weighted": run_metric("f1_weighted")}
    ).filter(F.col("f1_weighted").isNotNull())
    unregistered = materialize(
        scored.join(versions.select("run_id").distinct(), "run_id", "left_anti")
    )
    passing = with_next_versions(
        unregistered.filter(F.col("f1_weighted") >= min_f1), versions
    )
    registration_tags = with_tags(
        model_name=F.col("model_name"), model_version=F.col("version").cast("string")
    )
    failing = unregistered.filter(F.col("f1_weighted") < min_f1)
    return passing.withColumns(
        {"registered": F.lit(True), "tags": registration_tags}
    ).unionByName(
        failing.withColumns(
            {"registered": F.lit(False), "tags": with_tags(candidate="false")}
        ),
        allowMissingColumns=True,
    )


def compute_promotion_changes(
    versions: DataFrame, runs: DataFrame, margin: float = 0.0
) -> DataFrame:
    """Compare each model's challenger with its champion and return the registry rows to update.

    The challenger is the highest version, if it has a macro F1 and is unstaged or in Staging. If it
    beats the champion, it moves to Production and the existing Production versions are archived;
    otherwise it moves to Staging.
    """
    registry_entries = versions.select("model_name", "version", "stage", "run_id")
    decisions = (
        with_run_metrics(registry_entries, runs, "f1_macro")
        .groupBy("model_name")
        .agg(
            F.max("version").alias("challenger"),
            F.max_by(F.col("stage").isin(UNSTAGED, STAGING), "version").alias(
                "is_waiting"
            ),
            F.max_by("f1_macro", "version").alias("score"),
            latest_in_stage(PRODUCTION, "f1_macro").alias("champion_score"),
        )
        .filter(F.col("is_waiting") & F.col("score").isNotNull())
        .withColumn(
            "won", beats_champion(F.col("score"), F.col("champion_score"), margin)
        )
        .select("model_name", "challenger", "won")
    )
    is_challenger = F.col("version") == F.col("challenger")
    should_promote = F.col("won")
    stage = (
        F.when(~is_challenger, ARCHIVED)
        .when(should_promote, PRODUCTION)
        .otherwise(STAGING)
    )
    tags = F.when(is_challenger & should_promote, with_tags(role="champion")).otherwise(
        F.col("tags")
    )
    return (
        skew_join(versions, decisions, ["model_name"])
        .filter(is_challenger | (should_promote & (F.col("stage") == PRODUCTION)))
        .withColumns({"stage": stage, "tags": tags})
        .select(*versions.columns)
    )


def replay_promotion_history(
    scores: DataFrame, margin: float, stretch: int = 1000
) -> DataFrame:
    """Replay each model's history of `version` and `f1_macro` under a promotion margin.

    Adds `promoted`, plus the resulting `champion_version` and `champion_f1` after each version.
    Each promotion raises the score by at least `margin`, so a model has at most 1/margin + 1
    champions.
    """
    if margin <= 0:
        raise ValueError("the promotion margin must be positive")
    scores = materialize(scores.select("model_name", "version", "f1_macro"))
    version = F.col("version")
    champion = F.col("champion")
    champions_as_of_version = F.filter(
        "champions", lambda entry: entry["version"] <= version
    )
    return (
        skew_join(
            scores, _compute_champion_history(scores, margin, stretch), ["model_name"]
        )
        .withColumn("champion", F.array_max(champions_as_of_version))
        .select(
            *scores.columns,
            (champion["version"] == version).alias("promoted"),
            champion["version"].alias("champion_version"),
            champion["f1_macro"].alias("champion_f1"),
        )
    )


def _compute_champion_history(
    scores: DataFrame, margin: float, stretch: int
) -> DataFrame:
    """Compute each model's `champions` in batches of at most `stretch` versions per model.

    Each iteration replays the next batch for every model and keeps only the later versions that
    beat the batch's final champion. The first of those is promoted in the next iteration, so the
    number of champions bounds the iterations, and one batch suffices if no history exceeds `stretch`.
    """

    def append_if_promoted(champions: Column, candidate: Column) -> Column:
        current_champion = F.try_element_at(champions, F.lit(-1))
        should_promote = beats_champion(
            candidate["f1_macro"], current_champion["f1_macro"], margin
        )
        return F.when(
            should_promote, F.concat(champions, F.array(candidate))
        ).otherwise(champions)

    sorted_versions = F.sort_array(F.collect_list(F.struct("version", "f1_macro")))
    empty_history = F.array().cast("array<struct<version:bigint,f1_macro:double>>")
    batch_results, candidates = [], scores
    while True:
        batch_result = materialize(
            first_per_group(candidates, ["model_name"], ["version"], stretch)
            .groupBy("model_name")
            .agg(
                F.aggregate(sorted_versions, empty_history, append_if_promoted).alias(
                    "champions"
                ),
                F.when(F.count("*") == stretch, F.max("version")).alias("paused_at"),
            )
        )
        batch_results.append(batch_result)
        champion_score = F.element_at("champions", -1)["f1_macro"].alias("bar")
        pending_models = batch_result.filter(F.col("paused_at").isNotNull()).select(
            "model_name", "paused_at", champion_score
        )
        if pending_models.isEmpty():
            break
        candidates = skew_join(scores, pending_models, ["model_name"]).filter(
            (F.col("version") > F.col("paused_at"))
            & beats_champion(F.col("f1_macro"), F.col("bar"), margin)
        )
    per_model = reduce(DataFrame.unionByName, batch_results).groupBy("model_name")
    return per_model.agg(F.flatten(F.collect_list("champions")).alias("champions"))
