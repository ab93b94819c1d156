"""Job folders come from the session's checkpoint directory."""

from switchboard.session import checkpoint_root, new_run_dir


def test_job_folders_live_under_the_checkpoint_directory(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root + "/switchboard/job/") and a != b
