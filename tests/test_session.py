from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from millrace.session import materialize, shared_folder, temporary_intermediates


def get_input_files(df):
    return [Path(urlsplit(uri).path) for uri in df.inputFiles()]


def test_intermediates_use_checkpoint_dir_and_only_temporary_files_are_removed(spark):
    retained_files = get_input_files(materialize(spark.range(1)))
    with temporary_intermediates(spark):
        temp_files = get_input_files(materialize(spark.range(1)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in retained_files
    )
    assert retained_files[0].exists() and not temp_files[0].exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
