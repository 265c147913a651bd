"""Model registry queries: current versions, champions and deployment candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from intentloop.functions.records import run_metric
from intentloop.functions.text import is_truthy, null_if_empty
from intentloop.operators.joins import skew_join
from intentloop.operators.ordering import last_per_key

UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"

# Champion selection rules in order of precedence, including the alternative spellings in use.
CHAMPION_ALIASES = ("champion", "chempion")
CHAMPION_STAGES = ("Production", "Prod")
CHAMPION_TAG = "champion"

# Leaves room in a resource name for the version and a unique suffix.
MAX_RUN_NAME_LENGTH = 48


def with_run_metrics(versions: DataFrame, runs: DataFrame, *metrics: str) -> DataFrame:
    """Add the named metrics of each row's run; null if the run or the metric is missing."""
    scores = runs.select("run_id", *[run_metric(name).alias(name) for name in metrics])
    return skew_join(versions, scores, ["run_id"], "left")


def latest_in_stage(stage: str, value_col: str) -> Column:
    """Return an aggregate that selects `value_col` from the highest version in `stage`."""
    return F.max_by(value_col, F.when(F.col("stage") == stage, F.col("version")))


def get_current_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's latest overall, unstaged and Production versions, and Production F1."""
    models = versions.groupBy("model_name").agg(
        F.count("*").alias("n_versions"),
        F.max("version").alias("latest_version"),
        F.max_by("stage", "version").alias("latest_stage"),
        latest_in_stage(UNSTAGED, "version").alias("unstaged_version"),
        latest_in_stage(PRODUCTION, "version").alias("production_version"),
        latest_in_stage(PRODUCTION, "run_id").alias("run_id"),
    )
    with_metrics = with_run_metrics(models, runs, "f1_macro")
    return with_metrics.withColumnRenamed("f1_macro", "production_f1").drop("run_id")


def champions(
    versions: DataFrame,
    aliases: Sequence[str] = CHAMPION_ALIASES,
    stages: Sequence[str] = CHAMPION_STAGES,
    tag: str = CHAMPION_TAG,
) -> DataFrame:
    """Return each model's champion `version`, `run_id`, `model_uri` and selection `reason`.

    Rules are checked in order: each alias, each stage, then the tag. The first rule that matches
    any version applies. Ties go to the highest version, except that the tag rule prefers the most
    recently created one.
    """
    version = F.col("version")
    rules = [
        (F.array_contains("aliases", name), f"alias:{name}", f"@{name}")
        for name in aliases
    ]
    rules += [(F.col("stage") == name, f"stage:{name}", f"/{name}") for name in stages]
    version_suffix = F.concat(F.lit("/"), version)
    rules.append((is_truthy(F.col("tags")[tag]), f"tag:{tag}=true", version_suffix))
    priorities = range(len(rules), 0, -1)
    best_match = F.coalesce(
        *[
            F.when(condition, _champion_match_struct(priority, rule, uri_suffix))
            for priority, (condition, rule, uri_suffix) in zip(priorities, rules)
        ]
    )
    match = F.col("mark")
    candidates = versions.select(
        "model_name", version, "run_id", "created_at", best_match.alias("mark")
    )
    created_if_tagged = F.when(match["strength"] == priorities[-1], F.col("created_at"))
    selected = last_per_key(
        candidates, ["model_name"], [match["strength"], created_if_tagged, version]
    )
    reason = F.concat(match["rule"], F.lit(" -> v"), version)
    return selected.select(
        "model_name",
        F.when(match.isNotNull(), version).alias("version"),
        F.when(match.isNotNull(), F.col("run_id")).alias("run_id"),
        F.concat(F.lit("models:/"), "model_name", match["address"]).alias("model_uri"),
        F.coalesce(reason, F.lit("not_found")).alias("reason"),
    )


def _champion_match_struct(
    priority: int, rule: str, uri_suffix: Column | str
) -> Column:
    return F.struct(
        F.lit(priority).alias("strength"),
        F.lit(rule).alias("rule"),
        F.lit(uri_suffix).alias("address"),
    )
