"""Experiment tracking (runs and artifacts) and the model registry, backed by a store."""

from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from intentloop import schemas
from intentloop.files import unique_name
from intentloop.operators.promotion import compute_promotion_changes
from intentloop.operators.registry import UNSTAGED
from intentloop.sources.batches import KeyedTable
from intentloop.sources.formats import create_df


@dataclass
class Run:
    """One execution of a training or evaluation job."""

    experiment: str
    run_name: str | None
    params: dict[str, object] = field(default_factory=dict)
    tags: dict[str, object] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    run_id: str = field(default_factory=unique_name)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))


class Tracker:
    """Manages the `runs` and `versions` tables and run artifacts under `<store>/tracking`."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.root = f"{store}/tracking"
        self.runs = KeyedTable(
            spark,
            f"{self.root}/runs",
            schemas.TABLE_SCHEMAS["tracking_runs"],
            ["run_id"],
        )
        self.versions = KeyedTable(
            spark,
            f"{self.root}/versions",
            schemas.TABLE_SCHEMAS["model_versions"],
            ["model_name", "version"],
        )

    def artifact(self, run_id: str, name: str) -> str:
        """Return the path of a run's named artifact, such as a model, predictions or a report."""
        return f"{self.root}/artifacts/{run_id}/{name}"

    def record(self, *runs: Run) -> None:
        """Upsert runs by `run_id`."""
        rows = [
            asdict(run)
            | {
                "params": _stringify_values(run.params),
                "tags": _stringify_values(run.tags),
            }
            for run in runs
        ]
        self.runs.write(create_df(self.spark, rows, self.runs.schema))

    def newest_run(self, condition: Column) -> Run | None:
        """Return the most recently started run matching `condition`, or None."""
        latest = (
            self.runs.read()
            .filter(condition)
            .orderBy(F.desc("start_time"), "run_id")
            .first()
        )
        if latest is None:
            return None
        maps = {name: latest[name] or {} for name in ("params", "tags", "metrics")}
        return Run(
            **latest.asDict() | maps | {"start_time": latest.start_time.astimezone(UTC)}
        )

    def highest_version(self, model_name: str, run_id: str | None = None) -> Row | None:
        """Return a model's highest version in any stage, optionally filtered by `run_id`."""
        versions = self.versions.read().filter(F.col("model_name") == model_name)
        if run_id:
            versions = versions.filter(F.col("run_id") == run_id)
        return versions.orderBy(F.desc("version")).first()

    def register(
        self, model_name: str, run: Run, stage: str = UNSTAGED, **tags: object
    ) -> int:
        """Register a run's model as the next version of `model_name` and return that version."""
        latest = self.highest_version(model_name)
        entry = {
            "model_name": model_name,
            "version": latest.version + 1 if latest else 1,
            "run_id": run.run_id,
            "stage": stage,
            "aliases": [],
            "tags": _stringify_values(tags),
            "created_at": datetime.now(UTC),
        }
        self.versions.write(create_df(self.spark, [entry], self.versions.schema))
        return entry["version"]

    def promote(self, entries: DataFrame, margin: float) -> DataFrame:
        """Run champion/challenger promotion and return the changed registry rows.

        `entries` must contain every version of each model it covers. Changes are written in one
        batch, so a promotion and the resulting archival become visible together.
        """
        return self.versions.write(
            compute_promotion_changes(entries, self.runs.read(), margin)
        )


def _stringify_values(mapping: dict[str, object]) -> dict[str, str]:
    return {name: str(value) for name, value in mapping.items() if value is not None}
