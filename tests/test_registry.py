import math
import random
from datetime import timedelta

import pytest

from intentloop.operators import promotion
from intentloop.plans.registry import changes, lookups
from intentloop.sources.formats import create_df
from intentloop.sources.tracking import Tracker
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    append_rows,
    collect_rows,
)

START = at("2025-05-01")


def version(model_name, version_number, stage="None", **fields):
    return {
        "model_name": model_name,
        "version": version_number,
        "stage": stage,
        **fields,
    }


def run(run_id, offset_minutes=0, **fields):
    start_time = START + timedelta(minutes=offset_minutes)
    return {"run_id": run_id, "experiment": "team", "start_time": start_time, **fields}


def test_champion_precedence(spark, source):
    versions = [
        version("alias", 1, aliases=["champion"]),
        version("alias", 2, "Production", aliases=["chempion"]),
        version("misspelt", 1, aliases=[None, "chempion"]),
        version("misspelt", 2, "Production", aliases=["Champion"]),
        version("stage", 9, "Production"),
        version("stage", 10, "Production"),
        version("stage", 11, "Prod", tags={"champion": "true"}),
        version("tag", 1, tags={"champion": " Yes "}, created_at=START),
        version("tag", 2, tags={"champion": "1"}),
        version(
            "tag", 3, tags={"champion": "no", "best": "y"}, created_at=at("2025-06-01")
        ),
        version("none", 1, tags={"role": "champion"}),
    ]
    append_rows(source, "model_versions", versions)

    def get_reasons(*criteria):
        champions_df = lookups.resolve_champion(spark, str(source), *criteria)
        return dict(champions_df.select("model_name", "reason").collect())

    assert get_reasons() == {
        "alias": "alias:champion -> v1",
        "misspelt": "alias:chempion -> v1",
        "stage": "stage:Production -> v10",
        "tag": "tag:champion=true -> v1",
        "none": "not_found",
    }
    custom = get_reasons([], ["Prod"], "best")
    assert (custom["stage"], custom["tag"]) == (
        "stage:Prod -> v11",
        "tag:best=true -> v3",
    )


def test_deployments_have_valid_resource_names_and_are_recorded(
    spark, sample, store, caplog
):
    plan_df = changes.deployment_plan(spark, sample, store)
    assert_matches_reference_sql(
        plan_df.drop("resource_name"), sample, "champion_run_names"
    )
    pattern_sql = "concat('^', rtrim('-', safe_run), '-v', version, '-[0-9a-f]{8}$')"
    assert plan_df.filter(
        f"resource_name not rlike {pattern_sql} or length(resource_name) > 63"
    ).isEmpty()
    deployments_df = spark.read.parquet(
        f"{store}/tracking/deployments", recursiveFileLookup=True
    )
    assert deployments_df.filter("deployed_at is not null").count() > plan_df.count()
    assert "have no champion" in caplog.text


def test_search_by_name_scans_only_latest_runs(spark, source):
    key = "2025-04-05-18-26-27-49a6"
    runs = [
        run("asks", 3, tags={"data_version": f"prep-{key}"}),
        run("newer", 2, run_name=f"eval-{key}00"),
        run("older", 1, run_name=f"train-{key}"),
    ]
    append_rows(source, "tracking_runs", runs)

    def find_match(**options):
        row = lookups.find_train_run(spark, str(source), **options).first()
        return row.matched_by, row.run_id

    assert find_match() == ("name", "newer")
    assert find_match(name_hint="train") == ("name", "older")
    assert find_match(name_hint="train", scan=2) == ("not_found", None)
    append_rows(
        source,
        "tracking_runs",
        [run("exact", 0, params={"data_version": f"prep-{key}"})],
    )
    assert find_match(scan=1) == ("param", "exact")


def test_registration_tags_runs_and_is_idempotent(spark, source, store):
    scores = {"at-gate": 0.8, "below": 0.799, "undefined": math.nan, "known": 0.9}
    runs = [run(run_id, metrics={"f1_weighted": f1}) for run_id, f1 in scores.items()]
    append_rows(source, "tracking_runs", runs)
    append_rows(source, "model_versions", [version("team", 9, run_id="known")])
    result_df = changes.register_passing_runs(spark, str(source), store)
    assert dict(result_df.select("run_id", "version").collect()) == {
        "at-gate": 10,
        "below": None,
    }
    assert (
        changes.register_passing_runs(spark, str(source), store)
        .filter("registered")
        .isEmpty()
    )

    tracker = Tracker(spark, store)
    tags = dict(tracker.runs.read().select("run_id", "tags").collect())
    assert tags["at-gate"] == {"model_name": "team", "model_version": "10"}
    assert tags["below"] == {"candidate": "false"}
    versions_df = tracker.versions.read().select("version", "tags")
    assert dict(versions_df.collect()) == {9: None, 10: {"role": "challenger"}}


@pytest.mark.parametrize(
    "margin, stages",
    [
        (0.0, ["Archived", "Archived", "Production"]),
        (0.01, ["Production", "Production", "Staging"]),
    ],
)
def test_tied_challenger_is_promoted_unless_margin_is_set(
    spark, source, store, margin, stages
):
    append_rows(source, "tracking_runs", [run("r", metrics={"f1_macro": 0.7})])
    challenger = version("m", 3, run_id="r", aliases=["next"], tags={"owner": "a"})
    champions = [version("m", number, "Production", run_id="r") for number in (1, 2)]
    append_rows(source, "model_versions", [*champions, challenger])
    result_df = changes.promote_challengers(spark, str(source), store, margin)
    assert [row.new_stage for row in result_df.orderBy("version").collect()] == stages
    rerun_df = changes.promote_challengers(spark, str(source), store, margin)
    assert rerun_df.filter("old_stage != new_stage").isEmpty()
    stored = Tracker(spark, store).highest_version("m")
    assert (stored.stage, stored.aliases, stored.tags["owner"]) == (
        stages[-1],
        ["next"],
        "a",
    )


def test_promotion_replay_handles_histories_longer_than_one_chunk(spark):
    rng = random.Random(5)
    histories = {
        "creeping": [0.5 + n / 2000 for n in range(150)],
        "noisy": [rng.uniform(0.6, 0.9) for _ in range(150)],
        "one stretch": [0.5 + n / 100 for n in range(20)],
        "single": [0.0],
    }
    expected = []
    for model, scores in histories.items():
        champion = None
        for version_number, score in enumerate(scores, 1):
            promoted = champion is None or score >= champion["champion_f1"] + 0.015
            if promoted:
                champion = {"champion_version": version_number, "champion_f1": score}
            row = {
                "model_name": model,
                "version": version_number,
                "f1_macro": score,
                "promoted": promoted,
            }
            expected.append(row | champion)
    scores = create_df(
        spark, expected, "model_name string, version bigint, f1_macro double"
    )
    assert_same_rows(
        collect_rows(promotion.replay_promotion_history(scores, 0.015, stretch=20)),
        expected,
    )
