"""The shared working folder comes from the session, never from local disk."""

from __future__ import annotations

import pytest

from eventweave.sources.workspace import new_run_dir, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, value):
        self.value = value

    def getConf(self):
        return _Conf(self.value)


class _Session:
    """Stands in for a session whose settings name (or lack) a shared folder."""

    def __init__(self, session_value, context_value=None):
        self.conf = _Conf(session_value)
        self.sparkContext = _Context(context_value)


def test_unset_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, None))


def test_shared_folder_from_session_or_context():
    assert shared_dir(_Session("s3a://bucket/work/")) == "s3a://bucket/work"
    assert shared_dir(_Session(None, "hdfs:///shared")) == "hdfs:///shared"


def test_run_folders_are_fresh():
    session = _Session("s3a://bucket/work")
    first, second = new_run_dir(session, "job"), new_run_dir(session, "job")
    assert first != second and first.startswith("s3a://bucket/work/eventweave/job-")
