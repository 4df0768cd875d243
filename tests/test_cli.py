"""The command line lists every job and rejects unknown ones."""

import pytest

from telcomart.__main__ import main


def test_list_names_the_jobs(capsys):
    assert main(["list"]) == 0
    names = set(capsys.readouterr().out.split())
    assert {"full_refresh_run", "qualifying_subscriber_fact", "weekly_qualification_flow"} <= names
    # Only library jobs taking (spark, source_dir) are listed.
    assert "number_rows" not in names


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
