"""Where writing jobs keep their output."""

from __future__ import annotations

from playlytics.workdir import new_run_dir, shared_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(base + "/playlytics/job-") and b.startswith(base + "/playlytics/job-")
