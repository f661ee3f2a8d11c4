"""Session helpers: size settings, checkpoint and scratch folders."""

from __future__ import annotations

from logtally import session


def test_size_settings_in_any_unit(spark):
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    try:
        for text, size in [("134217728b", 134217728), ("64m", 64 << 20), ("1g", 1 << 30),
                           ("32k", 32 << 10), ("2048", 2048)]:
            spark.conf.set(key, text)
            assert session.bytes_setting(spark, key) == size
    finally:
        spark.conf.set(key, old)


def test_scratch_folders_are_new_and_below_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.scratch_dir(spark, "x"), session.scratch_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_paths_are_qualified_consistently(spark, workdir):
    assert session.path_component(spark, workdir) == session.path_component(spark, "file:" + workdir)
    session.make_dirs(spark, f"{workdir}/a/b")
    import os

    assert os.path.isdir(f"{workdir}/a/b")
