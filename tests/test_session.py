"""Output folders come from the session's shared checkpoint folder, never from local temporary space."""

from __future__ import annotations

import pytest

from examforge.session import new_output_folder, shared_folder


def test_output_folders_live_under_the_checkpoint_folder(spark):
    base = shared_folder(spark)
    first, second = new_output_folder(spark, "job"), new_output_folder(spark, "job")
    assert first.startswith(base + "/examforge/job-") and first != second


def _session(setting, context_folder):
    """A stand-in session exposing only the two places a checkpoint folder is read from."""

    class Conf:
        @staticmethod
        def get(key, default=None):
            return setting if key == "spark.checkpoint.dir" and setting else default

    class Context:
        @staticmethod
        def getCheckpointDir():
            return context_folder

    class Session:
        conf = Conf
        sparkContext = Context

    return Session()


def test_setting_wins_over_the_context_folder():
    assert shared_folder(_session("/shared/ckpt/", "file:/other")) == "/shared/ckpt"
    assert shared_folder(_session(None, "hdfs://nn/ckpt/abc")) == "hdfs://nn/ckpt/abc"


def test_no_folder_is_an_error():
    with pytest.raises(ValueError):
        shared_folder(_session(None, None))
