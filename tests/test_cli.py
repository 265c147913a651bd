import pytest

from intentloop import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_parses_list_arguments_and_saves_result(spark, tiny, store):
    cli.main(
        [
            "resolve_champion",
            tiny,
            "--aliases",
            "--stages",
            "Staging",
            "--result",
            store,
        ]
    )
    reasons = {row.reason.split(" ")[0] for row in spark.read.parquet(store).collect()}
    assert "stage:Staging" in reasons and not any(
        reason.startswith("alias") for reason in reasons
    )
