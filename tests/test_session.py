"""The shared checkpoint folder comes from the session."""

from __future__ import annotations

from storepulse.session import checkpoint_root, run_folder


def test_checkpoint_root_reads_the_session(spark):
    root = checkpoint_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/storepulse/job-")
