"""The command-line runner finds the batch jobs and writes a result folder."""

from __future__ import annotations

import os
import subprocess
import sys

from rillet.__main__ import jobs
from rillet.session import new_run_dir
from tests.conftest import table_folder


def test_every_batch_job_is_listed():
    names = set(jobs())
    assert {"area_counts", "keyed_command_replay", "offset_ranges", "address_pair_counts", "tokenize_lines"} <= names
    assert "run_area_job" not in names and "word_count_folder" not in names


def test_runs_a_job_into_a_new_folder(spark):
    out = new_run_dir(spark, "test-cli") + "/offsets"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    subprocess.run([sys.executable, "-m", "rillet", "offset_ranges", table_folder("sf0.01"),
                    "--output", out, "--master", "local[2]"], check=True, env=env, cwd=root,
                   capture_output=True, timeout=600)
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{table_folder('sf0.01')}/topic_records.parquet").select("topic", "part_id").distinct().count()
