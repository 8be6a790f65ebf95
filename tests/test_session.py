"""Session settings and scratch folders."""

from logweave.session import RUNTIME_SETTINGS, checkpoint_root, configure, scratch_dir


def test_configure_sets_runtime_settings(spark):
    configure(spark)
    for key, value in RUNTIME_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")
