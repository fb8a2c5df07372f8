"""The library in a session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

FRESH_SESSION = """
import sys
from pyspark.sql import SparkSession
from casavista.plans import loading, reports
spark = SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
assert reports.top_regions(spark, sys.argv[1]).columns
assert loading.load_listings(spark, sys.argv[1]).count() > 0
"""


def test_medians_and_loads_need_no_checkpoint_setting(sf0001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", FRESH_SESSION, sf0001], cwd=tmp_path, text=True,
                          env=os.environ | {"PYTHONPATH": root, "SPARK_CONF_DIR": str(tmp_path)}, capture_output=True)
    assert done.returncode == 0, done.stderr[-2000:]
