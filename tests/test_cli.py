"""The command-line runner writes a job's full result."""

from __future__ import annotations

from riftstats.__main__ import main
from riftstats.plans import landing


def test_runner_writes_the_result(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/scores"
    main(["plans.landing.parse_scores", sf0001, "--out", out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, landing.parse_scores(spark, sf0001).collect()))
