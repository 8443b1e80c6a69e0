from types import SimpleNamespace

import pytest

from filmstrata.session import (
    build_session,
    run_concurrently,
    scratch_folder,
    shared_folder,
)


def make_session_without_shared_dir(master):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_explicit_config_overrides_recommended_default(spark, setting):
    codec_key = "spark.sql.parquet.compression.codec"

    with setting(codec_key, "gzip"):
        assert build_session().conf.get(codec_key) == "gzip"
    assert spark.conf.get(codec_key) == "zstd"


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = scratch_folder(spark, "work")
    second_dir = scratch_folder(spark, "work")

    assert first_dir != second_dir
    assert first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session_without_shared_dir("yarn"))


def test_cluster_uses_configured_checkpoint_dir():
    session = make_session_without_shared_dir("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs://cluster/shared/"

    assert (
        shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs://cluster/shared"
    )


def test_local_mode_reuses_one_temp_dir():
    session = make_session_without_shared_dir("local[2]")

    assert shared_folder(session) == shared_folder(session)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )

    assert counts == [5]
    assert run_concurrently(spark, lambda: "a", lambda: "b") == ["a", "b"]
