"""The command line lists and runs published results."""

import os
import subprocess
import sys

from cohortwise.__main__ import published
from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_published_result_is_listed():
    names = set(published())
    assert {"cohort_retention", "attribution_comparison", "stream_daily_revenue", "churn_scores"} <= names
    assert not any(n.startswith("_") for n in names)


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "retention")
    subprocess.run(
        [sys.executable, "-m", "cohortwise", "run", "cohort_retention", data_dir("sf0.001"),
         "--output", out, "--master", "local[2]"],
        cwd=ROOT, check=True, capture_output=True, timeout=300,
    )
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert written.columns[:3] == ["cohort_month", "months_since_signup", "plan_tier"]
