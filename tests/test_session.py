"""Work folders live below the shared checkpoint folder and are fresh per call."""

from __future__ import annotations

import os
import subprocess
import sys
import time

from petrolake.session import shared_dir, work_dir

# Stores a table in the shared folder given as argument and ends.
_SHORT_RUN = """
import os, sys
from pyspark.sql import SparkSession
from petrolake.session import stored
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
assert stored(spark.range(3), "numbers").count() == 3
assert os.listdir(sys.argv[1] + "/petrolake")
"""


def test_work_dirs_are_fresh_and_below_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = work_dir(spark, "lake"), work_dir(spark, "lake")
    assert a != b
    assert a.startswith(root + "/") and b.startswith(root + "/")
    assert spark.sparkContext.getCheckpointDir()


def test_shared_folder_follows_the_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert shared_dir(spark) == configured.rstrip("/")


def test_work_folders_go_when_the_application_ends(scratch):
    kept = f"{scratch}/petrolake/of-another-run"
    os.makedirs(kept)
    run = subprocess.Popen([sys.executable, "-c", _SHORT_RUN, scratch], env={**os.environ, "PYTHONPATH": os.getcwd()}, start_new_session=True)
    assert run.wait(120) == 0
    for _ in range(60):
        if os.listdir(f"{scratch}/petrolake") == ["of-another-run"]:
            break
        time.sleep(0.5)
    assert os.listdir(f"{scratch}/petrolake") == ["of-another-run"]
