"""Session helpers: the shared checkpoint folder and cluster settings."""

from tidewater.session import checkpoint_root, run_folder, scale_settings


def test_checkpoint_root_reads_the_session_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(root.rstrip("/") + "/job/") and first != second


def test_scale_settings_bound_shuffle_partitions():
    assert scale_settings(10 * 1024**3)["spark.sql.shuffle.partitions"] == "200"
    assert scale_settings(100 * 1024**4)["spark.sql.shuffle.partitions"] == "32768"
    assert scale_settings(1024**4)["spark.sql.adaptive.skewJoin.enabled"] == "true"
