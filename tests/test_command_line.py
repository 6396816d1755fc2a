"""The command line publishes a report as a snapshot."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import SparkSession

from salesdeck.sources.snapshots import read_published


def test_report_command_publishes_snapshot(spark: SparkSession, data_root):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(scratch, "trend")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf = [
        "spark.master=local[2]",
        "spark.ui.enabled=false",
        "spark.ui.showConsoleProgress=false",
        f"spark.checkpoint.dir={os.path.join(scratch, 'checkpoints')}",
    ]
    args = [sys.executable, "-m", "salesdeck"]
    for c in conf:
        args += ["--conf", c]
    args += ["report", "kpi_trend_yearly", "--source", os.path.join(data_root, "sf0.001"), "--out", out]
    done = subprocess.run(args, cwd=repo, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.startswith("kpi_trend_yearly\t2\t")
    assert read_published(spark, out).count() == 2
