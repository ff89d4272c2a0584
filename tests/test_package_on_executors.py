"""Python workers get the package from the driver, wherever that was started."""

import os
import subprocess
import sys

SCRIPT = """
import sys, tempfile
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.range(4).rdd.map(lambda row: row.id).count()  # a worker starts before the package is known
sys.path.insert(0, sys.argv[1])
from tidemark.config import ship_package
from tidemark.functions.timefmt import MS_PER_DAY

ship_package(spark)

def days(batches):
    from tidemark.functions import timefmt
    for batch in batches:
        yield batch * 0 + timefmt.MS_PER_DAY

assert {row.id for row in spark.range(4).mapInPandas(days, "id long").collect()} == {MS_PER_DAY}
"""


def test_workers_import_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    settings = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env=settings, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
