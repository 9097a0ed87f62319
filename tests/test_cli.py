"""The command line runs a named job and writes its rows."""

import uuid

from playrec import cli
from playrec.workspace import work_path


def test_lists_jobs(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "recommend_games" in names and "player_features" in names


def test_runs_a_job_to_parquet(spark, sf0001):
    out = work_path(spark, "tests", "cli", uuid.uuid4().hex)
    cli.main(["player_count", sf0001, "--output", out])
    assert spark.read.parquet(out).first()["n_players"] > 0
