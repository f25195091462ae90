"""The library in a session that sets nothing."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from threadhouse.plans import reports, warehouse

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
density = reports.score_density_job(spark, sys.argv[1])
counts = warehouse.load_month(spark, sys.argv[1], sys.argv[2], "2017-06")
assert density.count() > 0 and counts["submission"] > 0
"""


def test_jobs_run_without_a_checkpoint_setting(data_root, tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "SPARK_CONF_DIR"}
    env["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), env.get("PYTHONPATH", "")])
    run = subprocess.run([sys.executable, "-c", SCRIPT, os.path.join(data_root, "sf0.001"), str(tmp_path / "warehouse")],
                         env=env, capture_output=True, text=True, timeout=300, cwd=tmp_path)
    assert run.returncode == 0, run.stderr[-2000:]
