"""The command-line entry point runs a job in its own process."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from tests.conftest import tables

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_saves_a_job_result():
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "status")
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "examforge", "status_counts", tables("sf0.01"), "--save", out],
                          env=env, cwd=REPO, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert set(table.column_names) == {"is_correct_str", "n"} and table.num_rows == 2


def test_cli_rejects_unknown_jobs():
    from examforge.__main__ import find_job
    assert find_job("accuracy_report") is not None
    assert find_job("read_table") is None and find_job("no_such_job") is None
