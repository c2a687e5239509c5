"""The command line finds every named job without starting Spark."""

from __future__ import annotations

from labelwise import cli


def test_lists_named_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    for job in ["class_distribution", "roc_auc_by_eval", "prepare_scaled_split", "merge_collisions_by_event", "compare_models_sample"]:
        assert job in names
    assert len(names) >= 80


def test_unknown_path_is_refused(capsys):
    assert cli.main(["train_full_light", "/nowhere", "--path", "report_path=/x"]) == 2
    assert "prepared_path, log_path" in capsys.readouterr().err


def test_unknown_job_is_refused(capsys):
    assert cli.main(["no_such_job", "/nowhere"]) == 2
