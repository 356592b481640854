"""The migration run: gates, publishing, reruns and restarts."""

from __future__ import annotations

import pytest
from legacyshift.session import work_dir


def test_cli_migrate_and_reconcile(spark, sf_tiny, capsys):
    from legacyshift import cli
    root = work_dir(spark, "store-test")
    assert cli.main(["migrate", "--sources", sf_tiny, "--store", root, "--skip-extract"]) == 0
    assert cli.main(["reconcile", "--values", "--sources", sf_tiny, "--store", root]) == 0
    out = capsys.readouterr().out
    assert "VERIFIED: 11/11" in out
    empty = work_dir(spark, "store-test")
    assert cli.main(["reconcile", "--sources", sf_tiny, "--store", empty]) == 1
