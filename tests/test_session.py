from tessera.session import DEFAULT_CONF, checkpoint_root, scratch_path


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root and not root.endswith("/")
    assert root.replace("file:", "").startswith(
        spark.conf.get("spark.checkpoint.dir").replace("file:", ""))


def test_scratch_paths_are_fresh(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark))


def test_defaults_keep_utc_and_adaptive_execution():
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
